"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from curbline.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def write_corpus(spark, folder, doc_rows, benchmark_rows):
    docs = with_conflicting_columns(
        documents(spark, doc_rows), "size", "kept", "n_words"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 50), "en", ("a", "b", None)[n % 3]) for n in range(1, 30)
    ]
    clean.append((None, generate_text(30, 50), None, "a"))
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (110, generate_text(110, 50).replace(" ", "$$$ "), "en", "a"),
    ]
    duplicates = [
        (200, generate_text(1, 50).replace(" ", "\n", 1), "en", "b"),
        clean[1],
    ]
    contaminated = [
        (300, f"{generate_text(300, 30)} {generate_text(999, 12)}", "en", "a")
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        [(1, generate_text(999, 20))],
    )

    docs = source = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, id_counts = [], []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        columns.append(docs.columns)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert columns[:4] == [source.columns] * 4
    expected_by_stage = (clean + duplicates + contaminated, clean + contaminated, clean)
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert id_counts[3].total() == 1.5 * len(clean) and set(id_counts[3]) < set(
        id_counts[2]
    )
    assert id_counts[4] == id_counts[3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
