"""Tests for token files against reference tokenization of the full texts."""

import os
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from curbline.llm import encoding, queries
from curbline.llm.token_files import TokenFile, read_token_files, write_token_files
from curbline.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir

END_TOKEN_ID = queries.END_ID


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 100_000)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,-1é漢🙂“",
        "  ",
        "\n\n",
        "the",
        "s",
        "ll",
        "42",
    ]
    rng = random.Random(3)
    encoder = encoding.Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), END_TOKEN_ID
    )
    for choices in [fragments, fragments, [*fragments, "<|endoftext|>"], fragments]:
        texts = [
            "".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


@pytest.fixture(scope="module")
def data_set(spark, tmp_path_factory):
    """Write a multi-file dataset of short sequences and return its rows, directory and manifest."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((-n, generate_text(n, 40 * n)) for n in range(1, 40)),
    ]
    rows += [(50, "twice"), (50, "twice"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "text_hash", "origin")
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            docs, str(output_dir), get_tokenizer_path(), END_TOKEN_ID, sequence_length=8
        )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return rows, output_dir, manifest.orderBy("part").collect()


def test_round_trip_preserves_order_and_ignores_orphan_files(spark, data_set):
    rows, output_dir, manifest = data_set
    # Simulate a partial file left by a task attempt whose executor was lost.
    (output_dir / "tokens-000000-unfinished.arrow").write_bytes(b"ARROW1")
    encoded = reference_token_ids(text for _, text in rows)
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert len(manifest) > 1
    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)


def test_sequences_have_fixed_length_and_masks_mark_padding_and_end_tokens(data_set):
    rows, _, manifest = data_set
    ids, end_ids = [], []
    for entry in manifest:
        with TokenFile(entry.uri) as file:
            assert len(file) == entry.n_sequences
            for sequence in file:
                assert len(sequence["input_ids"]) == 8
                ids += (
                    sequence["input_ids"].filter(sequence["attention_mask"]).to_pylist()
                )
                end_ids += (
                    sequence["input_ids"].filter(sequence["end_mask"]).to_pylist()
                )
    assert ids == list(
        chain.from_iterable(reference_token_ids(text for _, text in rows))
    )
    assert end_ids == [END_TOKEN_ID] * len(rows)


def test_random_access_is_zero_copy(data_set):
    with TokenFile(data_set[2][0].uri) as file:
        allocated = pa.total_allocated_bytes()
        views = [
            file[index]["input_ids"].to_numpy() for index in (-1, 0, len(file) // 2)
        ]
        assert pa.total_allocated_bytes() <= allocated
        assert all(view.dtype == np.uint16 and not view.flags.owndata for view in views)


def test_write_fails_if_dataset_exists(spark, data_set):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, [(1, "new")]),
            str(data_set[1]),
            get_tokenizer_path(),
            END_TOKEN_ID,
        )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert queries.export_tokens(documents(spark, []), str(tmp_path)).isEmpty()


def test_token_export_matches_reference_tokenizer(spark):
    data_dir = get_data_dir("sf0.001")
    rows = queries.read_corpus_table(spark, data_dir).orderBy("doc_id").collect()
    encoded = reference_token_ids(row.text for row in rows)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert_rows_equal(queries.token_export(spark, data_dir), expected)
