"""Queries that run the operators with production settings on the tables in a data directory.

Each query reports its operator's per-row results as counts and digests that are cheap to store and
to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from curbline.llm.chat import DEFAULT_TEMPLATE, expand_conversations, masked_text
from curbline.llm.columns import with_lookup, words
from curbline.llm.cross_entropy import cross_entropy_difference
from curbline.llm.decontamination import find_contamination
from curbline.llm.mixing import cyclic_weights, plan_mix
from curbline.llm.quality_classifier import score_quality, train_quality_model
from curbline.llm.quality_rules import evaluate_document_quality
from curbline.llm.simhash import near_duplicate_groups
from curbline.llm.substring_dedup import remove_duplicate_substrings
from curbline.llm.token_files import read_token_files, write_token_files
from curbline.llm.url_filter import classify_urls
from curbline.storage import materialize, new_folder

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
GOOD_QUALITY_SCORE = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _digest(separator: str, parts: Column | str) -> Column:
    return sha2(concat_ws(separator, parts), 256)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir)
    planned = plan_mix(docs, cyclic_weights(*MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then reconstruct their turns and trainable text.

    The turns are parsed from the last example, which contains them all. The trainable text is the
    text selected by each example's loss mask, concatenated in order.
    """
    examples = expand_conversations(turns, keep_unanswered=True)
    replies = collect_list(struct("example_no", masked_text().alias("reply")))
    conversations = examples.groupBy("conv_id").agg(
        DEFAULT_TEMPLATE.parse(max_by("text", "example_no")).alias("turns"),
        concat_ws("", sort_array(replies)["reply"]).alias("trainable"),
        F.sum(length("text")).alias("formatted_chars"),
        count_if("has_reply").alias("n_examples"),
    )
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _digest("", lines).alias("turns_sha256"),
        length("trainable").cast("bigint").alias("loss_chars"),
        sha2("trainable", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's position, length and checksum.

    By default, files are written to a new directory under ``spark.checkpoint.dir`` and the
    tokenizer is loaded from ``TOKENIZER_DIR``. The ``location`` column holds the output directory.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, END_ID)
    audit_cols = {"ids_crc32": crc32("ids"), "location": lit(output_dir)}
    return read_token_files(spark, output_dir).withColumns(audit_cols).drop("ids")


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token files; see ``export_tokens``."""
    return export_tokens(read_corpus_table(spark, data_dir)).drop("location")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against those labelled good and not toxic.

    Lower scores are closer to that target set.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    target_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    target_ids = target_labels.select(
        col("doc_id").alias("key"), lit(True).alias("wanted")
    ).distinct()
    docs = with_lookup(
        read_corpus_table(spark, data_dir), col("doc_id"), materialize(target_ids)
    )
    return cross_entropy_difference(docs, col("wanted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and group fences."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_document_quality(read_corpus_table(spark, data_dir))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the ids held out, then score every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(",", "item_ids").alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the rest."""
    deduplicated = remove_duplicate_substrings(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_removed", words("kept_text").alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        _digest(" ", "kept").alias("kept_sha256"),
    )
