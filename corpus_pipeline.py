"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage consumes the output of the previous one. Intermediate results are materialized, so a stage
can scan its input several times and executor loss never triggers recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.llm.decontamination import drop_contaminated
from curbline.llm.mixing import cyclic_weights, mix_sources
from curbline.llm.quality_rules import drop_low_quality
from curbline.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_COPIES,
    MIX_WEIGHTS,
    export_tokens,
    read_corpus_table,
)
from curbline.llm.simhash import drop_near_duplicates
from curbline.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers within their group."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their original ID."""
    return mix_sources(docs, cyclic_weights(*MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position in them."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
