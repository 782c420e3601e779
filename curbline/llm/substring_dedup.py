"""Exact substring deduplication across documents, using one FM-index per shard.

Each shard indexes document segments (``stretches``) and queries the index with those segments. A
window is a duplicate if its matching statistic against earlier documents reaches the window length.

Searching every shard for every document would be quadratic, so segments are partitioned. A window's
*anchor* is its minimizer, the smallest hash of its word n-grams, so equal windows share an anchor.
An anchor's *home* is its region in the earliest document containing it. Windows with the same home
go to the same shard, and adjacent windows usually share a home, so they are shuffled as one
segment. Anchors only partition the data and prune unique windows; the index verifies every match.

To handle skew, a hot home is salted into bounded partitions (``lanes``), each with a replica of the
home region. Even a passage found in a third of the corpus is thus spread across tasks. Windows with
no match in their salted partition go to a second pass, which uses whole-window hashes as anchors so
that the home region contains their first occurrence. Only a hash collision requires a third pass.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from curbline.llm.arrays import (
    HASH_MULTIPLIER,
    Parts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    split_words,
)
from curbline.llm.columns import document_key, bind_once, with_lookup
from curbline.llm.fm_index import FMIndex
from curbline.llm.tasks import map_shards, map_slices, shard_count, make_arrow_udf
from curbline.operators.joins import broadcast_if_small, union_all
from curbline.storage import materialize, scratch_folder

WINDOW_WORDS = 50

_WORD_PATTERN = re.compile(rb"\S+")
# A passage is a whole document, or a part of one starting at word position ``offset``.
_PASSAGE_KEY = ["doc_id", "text_hash", "offset"]
_DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_ANCHOR_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, offset bigint, start bigint, end bigint, anchor bigint"
)
_MATCH_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, start bigint, end bigint, state string, text string"
)
# States of a run of windows: confirmed duplicate, unresolved, or possible source of a duplicate.
_REPEATED = "repeated"
_OPEN = "open"
_SOURCE = "source"
# Home regions are replicated in two steps separated by a shuffle. This caps the second fan-out.
_SALTS_PER_STEP = 4096


@dataclass(frozen=True)
class PartitionConfig:
    """Size limits that bound the work per task. They do not affect the result."""

    region_windows: int = 256
    lane_windows: int = 1 << 14
    shard_words: int = 1 << 19


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER + right
    return mixed ^ (mixed >> 29)


def _window_positions(words: Parts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the passage index of every window."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return ranges(words.bounds[:-1], window_counts), offsets_to_parent_indices(
        lengths_to_offsets(window_counts)
    )


def _find_anchor_runs(
    passages: pa.RecordBatch, window: int, anchor_words: int, region: int, seed: int
) -> pa.RecordBatch:
    """Find the ``[start, end)`` runs of consecutive windows that share an anchor and a region."""
    words = split_words(passages["text"])
    codes, hashes = words.hash_distinct(seed)
    hashes = _sliding_reduce(hashes[codes], anchor_words, _combine_hashes)
    window_starts, passage_idx = _window_positions(words, window)
    anchors = _sliding_reduce(hashes, window - anchor_words + 1, np.minimum)[
        window_starts
    ].view(np.int64)
    positions = (
        window_starts + (passages["offset"].to_numpy() - words.bounds[:-1])[passage_idx]
    )
    run_offsets = find_run_offsets(passage_idx, anchors, positions // region)
    run_starts = run_offsets[:-1]
    columns = {
        name: passages[name].take(passage_idx[run_starts]) for name in _PASSAGE_KEY
    }
    bounds = {
        "start": positions[run_starts],
        "end": positions[run_starts] + np.diff(run_offsets),
    }
    return pa.record_batch(columns | bounds | {"anchor": anchors[run_starts]})


def _find_duplicates_in_shard(stretches: pa.Table, window: int) -> pa.Table:
    """Return duplicate window runs, plus runs (with text) that may match under another salt."""
    texts = stretches["text"].combine_chunks().cast(pa.string())
    doc_ids = stretches["doc_id"].to_numpy()
    words = split_words(texts)
    codes, vocab = words.encode()
    symbols = codes + 1
    starts = words.bounds[:-1]
    ends = words.bounds[1:]

    doc_order = np.argsort(doc_ids)
    _, first_seen = np.unique(
        texts.dictionary_encode().indices.to_numpy()[doc_order], return_index=True
    )
    unique_idx = doc_order[first_seen]
    sizes = words.counts[doc_order[first_seen]]
    content = symbols[ranges(starts[unique_idx], sizes)]
    index = FMIndex(
        content, lengths_to_offsets(sizes), doc_ids[unique_idx], len(vocab) + 1
    )
    is_later_doc = doc_ids > stretches["first_doc"].to_numpy()
    match_lengths = index.matching_statistics(
        symbols, starts[is_later_doc], ends[is_later_doc], doc_ids[is_later_doc]
    )

    window_starts, segment_idx = _window_positions(words, window)
    is_duplicate = match_lengths[window_starts] >= window
    run_offsets = find_run_offsets(segment_idx, is_duplicate)
    run_starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    first_word = window_starts[run_starts]
    segment_idx = segment_idx[run_starts]
    is_duplicate_run = is_duplicate[run_starts]
    is_pending = ~is_duplicate_run & stretches["goes_on"].to_numpy()[segment_idx]
    pending_word_counts = np.where(is_pending, run_lengths + window - 1, 0)
    start = (
        first_word - starts[segment_idx] + stretches["start"].to_numpy()[segment_idx]
    )
    columns = {
        "doc_id": doc_ids[segment_idx],
        "text_hash": stretches["text_hash"].take(segment_idx),
        "start": start,
        "end": start + run_lengths,
        "state": np.select(
            [is_duplicate_run, is_later_doc[segment_idx]], [_REPEATED, _OPEN], _SOURCE
        ),
        "text": words.join(first_word, pending_word_counts),
    }
    return pa.table(columns).filter(is_duplicate_run | is_pending)


def _merge_runs(runs: Column, can_merge: Callable[[Column, Column], Column]) -> Column:
    """Sort an array of runs and merge consecutive ones that satisfy ``can_merge``."""

    def merge(sorted_runs: Column) -> Column:
        def is_boundary(prev: Column, curr: Column) -> Column:
            return ~coalesce(can_merge(prev, curr), lit(False))

        first_runs = F.filter(
            sorted_runs, lambda run, i: is_boundary(get(sorted_runs, i - 1), run)
        )
        last_runs = F.filter(
            sorted_runs, lambda run, i: is_boundary(run, get(sorted_runs, i + 1))
        )
        return zip_with(
            first_runs,
            last_runs,
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind_once(sort_array(runs), merge)


def _region_key(routing: PartitionConfig) -> Column:
    return xxhash64("doc_id", "text_hash", floor(col("start") / routing.region_windows))


def _assign_partitions(
    passages: DataFrame,
    window: int,
    routing: PartitionConfig,
    pass_no: int,
    location: str,
) -> DataFrame:
    """Return each candidate passage's segments, with their home regions and salt counts."""
    region = routing.region_windows
    anchor_words = window if pass_no else max(1, window * 2 // 5)
    find_runs = partial(
        _find_anchor_runs,
        window=window,
        anchor_words=anchor_words,
        region=region,
        seed=pass_no,
    )

    def can_merge(prev: Column, curr: Column) -> Column:
        adjacent_in_region = (prev["end"] == curr["start"]) & (
            curr["start"] % region != 0
        )
        return adjacent_in_region & (prev["home"] == curr["home"])

    with scratch_folder(passages.sparkSession, "anchors") as scratch:
        runs_df = materialize(
            map_slices(passages, find_runs, _ANCHOR_SCHEMA), scratch / "runs"
        )
        anchors_df = runs_df.groupBy("anchor").agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            min_by(_region_key(routing), "doc_id").alias("home"),
            F.sum(col("end") - col("start")).alias("windows"),
        )
        shared_df = materialize(
            anchors_df.filter("first_doc < last_doc"), scratch / "shared"
        )
        num_salts = ceil(F.sum("windows") / routing.lane_windows).alias("lanes")
        hot_keys_df = shared_df.groupBy("home").agg(num_salts).filter("lanes > 1")
        hot_keys_df = broadcast_if_small(materialize(hot_keys_df, scratch / "crowded"))
        routed_df = (
            runs_df.join(shared_df, "anchor")
            .join(hot_keys_df, "home", "left")
            .fillna({"lanes": 1})
        )
        run = struct("start", "end", "home", "lanes", "first_doc")
        segments = _merge_runs(collect_set(run), can_merge).alias("stretches")
        return materialize(routed_df.groupBy(_PASSAGE_KEY).agg(segments), location)


def _extract_segments(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Explode passages into one row per segment, with the text its windows cover."""
    words = split_words(passages["text"])
    segments = passages["stretches"].flatten()
    passage_idx = pc.list_parent_indices(passages["stretches"]).to_numpy()
    start, end = (segments.field(name).to_numpy() for name in ("start", "end"))
    first_word = (
        start + (words.bounds[:-1] - passages["offset"].to_numpy())[passage_idx]
    )
    columns = {
        name: passages[name].take(passage_idx) for name in ("doc_id", "text_hash")
    }
    columns |= {
        name: segments.field(name) for name in ("start", "home", "lanes", "first_doc")
    }
    return pa.record_batch(
        columns | {"text": words.join(first_word, end - start + window - 1)}
    )


def _salt_segments(stretches: DataFrame, routing: PartitionConfig) -> DataFrame:
    """Assign each distinct segment a salt (``lane``), replicating the home region to all salts."""
    salt = col("lane")
    num_salts = col("lanes")
    is_home = _region_key(routing) == col("home")
    hashed_salt = array(pmod(xxhash64("doc_id", "text_hash", "start"), num_salts))
    first_salts = when(is_home, sequence(lit(0), num_salts - 1, lit(_SALTS_PER_STEP)))
    last_salt = when(is_home, least(salt + _SALTS_PER_STEP, num_salts) - 1).otherwise(
        salt
    )
    return (
        stretches.withColumn("lane", explode(first_salts.otherwise(hashed_salt)))
        .distinct()
        .withColumn("lane", explode(sequence(salt, last_salt)))
        .withColumn("goes_on", (num_salts > 1) & (~is_home | (salt == 0)))
    )


def _search(
    passages: DataFrame, routes: DataFrame, window: int, routing: PartitionConfig
) -> DataFrame:
    """Shuffle segments to their assigned shards and search each shard for duplicates."""
    word_count = F.sum(col("end") - col("start") + window - 1)
    total_words = routes.select(inline("stretches")).agg(word_count).first()[0] or 0
    num_shards = shard_count(passages.sparkSession, total_words, routing.shard_words)
    schema = f"{_DOCUMENT_KEY_SCHEMA}, start bigint, home bigint, lanes bigint, first_doc bigint, text string"
    routed_df = passages.join(broadcast_if_small(routes), _PASSAGE_KEY)
    segments_df = map_slices(
        routed_df, partial(_extract_segments, window=window), schema
    )
    salted_df = _salt_segments(segments_df, routing)
    search = partial(_find_duplicates_in_shard, window=window)
    return map_shards(
        salted_df, struct("home", "lane"), num_shards, search, _MATCH_SCHEMA
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, routing: PartitionConfig
) -> DataFrame:
    """Return the ``key`` and duplicated word ``spans`` of each document that has duplicates."""
    passages = docs.dropna(subset="doc_id").select(document_key().alias("key"), "text")
    passages = passages.select("key.*", lit(0).cast("bigint").alias("offset"), "text")
    state, duplicate_dfs = col("state"), []
    with scratch_folder(docs.sparkSession, "repeats") as scratch:
        for pass_no in count():
            routes = _assign_partitions(
                passages, window, routing, pass_no, scratch / f"routes-{pass_no}"
            )
            matches_df = _search(passages, routes, window, routing)
            matches_df = materialize(matches_df, scratch / f"found-{pass_no}")
            duplicate_dfs.append(matches_df.filter(state == _REPEATED))
            if matches_df.filter(state == _OPEN).isEmpty():
                break
            passages = matches_df.filter(state != _REPEATED).withColumnRenamed(
                "start", "offset"
            )
            passages = passages.select(*_PASSAGE_KEY, "text")
        word_ranges = collect_set(
            struct("start", (col("end") + window - 1).alias("end"))
        )
        spans = _merge_runs(
            word_ranges, lambda prev, curr: curr["start"] <= prev["end"]
        )
        by_document = union_all(duplicate_dfs).groupBy(
            struct("doc_id", "text_hash").alias("key")
        )
        return materialize(by_document.agg(spans.alias("spans")))


def _iter_retained_parts(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    word_offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    cursor = 0
    for span in spans:
        yield text[cursor : word_offsets[span["start"]]]
        cursor = word_offsets[span["end"]]
    yield text[cursor:]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()), spans.to_pylist())
    kept_texts = [
        row_spans and b"".join(_iter_retained_parts(text.as_py(), row_spans))
        for text, row_spans in rows
    ]
    return pa.array(kept_texts, pa.string())


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    routing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Add ``removed_spans``, ``n_removed`` and ``kept_text`` to rows of ``doc_id`` and ``text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id, ignoring whitespace differences. All windows are matched against the original
    input. Spans are zero-based ``[start, end)`` word ranges. ``kept_text`` omits those words and
    their trailing whitespace, and is otherwise unchanged.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicates
    within a document, or among rows with the same id, are not removed. Rows with a null id are
    neither deduplicated nor used as a match source. Empty input yields empty output.
    """
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _remove_spans, "string")

    def build_result(entry: Column) -> Column:
        spans = coalesce(entry["spans"], array())
        zero = lit(0).cast("bigint")
        num_removed = aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        )
        deduped_text = remove_spans_udf(
            when(entry.isNotNull(), col("text")), entry["spans"]
        )
        kept_text = coalesce(deduped_text, "text").alias("kept_text")
        return struct(
            spans.alias("removed_spans"), num_removed.alias("n_removed"), kept_text
        )

    return with_lookup(
        docs, document_key(), _find_duplicate_spans(docs, window, routing), build_result
    )
