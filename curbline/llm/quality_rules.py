"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

Typical word length and symbol frequency vary by language and source, so no global threshold works.
Each signal gets a quantile sketch per group, and its Tukey fences are set well outside that group's
quartiles. Quartiles are robust to outliers, and unlike a percentile cutoff, a fence rejects nothing
in a clean group. The fences are then joined back to the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from curbline.llm import sketches
from curbline.llm.columns import (
    document_key,
    unused_column_name,
    bind_once,
    null_to_empty,
    with_fields,
    with_lookup,
    words,
)
from curbline.operators.joins import broadcast_if_small
from curbline.storage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
GROUP_COLUMNS = ("lang", "source")
# Tukey's threshold for extreme outliers, in interquartile ranges.
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics that is flagged when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the interquartile range. Without it, a group with nearly
    constant values would reject the slightest deviation.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.07),
    Signal("non_letters", "n_non_letters", "word_chars", 0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.09),
)


def _window_hashes(parts: Column, width: int = 1) -> Column:
    """Hash the n-gram starting at each word by recursively pairing hashes of shorter n-grams."""
    if width == REPEAT_WINDOW:
        return parts
    step = min(width, REPEAT_WINDOW - width)

    def combine_hashes(hashes: Column) -> Column:
        shifted = F.slice(hashes, step + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    return _window_hashes(bind_once(parts, combine_hashes), width + step)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in ``tokens``.

    Hashes are only a prefilter to skip texts with no repeats. For the rest, the n-grams themselves
    are sorted, and duplicates are found by comparing adjacent entries.
    """
    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, idx + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(get(positions, idx + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(positions, count_new_words), lit(0), lambda acc, n: acc + n
        )

    ngrams = transform(
        starts, lambda i: struct(get_ngram(i).alias("window"), i.alias("start"))
    )
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(_window_hashes(tokens))) == size(tokens), 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. They are computed per row, without a shuffle.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_non_letters``: counts by character class.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once in the text.
    """
    text = null_to_empty("text")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_metrics(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    split_text = struct(words(text).alias("words"), non_blank_lines.alias("lines"))
    return with_fields(
        docs, bind_once(split_text, lambda x: compute_metrics(x["words"], x["lines"]))
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def sketch_signals(
    metrics: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal``; results can be unioned across batches."""
    signal_cols = (signal.value.alias(signal.name) for signal in signals)
    wide = metrics.select(_group_key(group_cols).alias("group"), *signal_cols)
    unpivoted = wide.unpivot("group", None, "signal", "value")
    return sketches.build_quantile_sketches(unpivoted, ["group", "signal"], "value")


def fit_fences(
    signal_sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``fences`` per group ``key``: a map from signal to ``low`` and ``high`` bounds.

    A group with fewer than ``min_documents`` falls back to the merged sketches of its parent group:
    from source to language, and from language to the whole corpus.
    """
    group = col("group")
    depths = sequence(lit(0), size(group))
    rollup_key = explode(
        transform(depths, lambda depth: F.slice(group, 1, depth))
    ).alias("pool")
    merged = sketches.merge(signal_sketches.select("*", rollup_key), ["pool", "signal"])
    quartiles = sketches.estimate_quantiles(
        merged, ["pool", "signal"], {"lower": 0.25, "upper": 0.75}
    )

    def build_fence(signal: Signal) -> Column:
        q1, q3 = col("lower"), col("upper")
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        limits = struct(low.alias("low"), (q3 + margin).alias("high"))
        return when(
            col("signal") == signal.name, struct("signal", limits.alias("limits"))
        )

    rollup_fences = quartiles.groupBy(col("pool").alias("key")).agg(
        F.max("count").alias("documents"),
        map_from_entries(collect_list(coalesce(*map(build_fence, signals)))).alias(
            "fences"
        ),
    )
    candidates = signal_sketches.select("group").distinct().select("group", rollup_key)
    return (
        with_lookup(candidates, col("pool"), materialize(rollup_fences))
        .filter((col("documents") >= min_documents) | (size("pool") == 0))
        .groupBy(group.alias("key"))
        .agg(max_by("fences", size("pool")).alias("fences"))
    )


def evaluate_document_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return each row's id, group columns, ``measure`` metrics and quality rule results.

    ``base_failed`` flags texts with under 20 words or over 30% repeated words, which are unusable
    in any group. ``outliers`` lists the signals outside the group's fences. ``kept`` is true if the
    row passes both checks. ``key`` is the row's ``document_key``, including its group columns.

    Null or blank text has all-zero metrics, fails the base rules and does not affect the fences.
    Long texts are not truncated. A null language or source forms a separate group. Ids are only
    passed through, and duplicate rows are each counted and get the same result. Fence bounds are
    inclusive. Other columns are ignored, and empty input gives empty output.
    """
    keyed = docs.select(document_key(*group_cols).alias("key"), "text")
    metrics = (
        materialize(measure(keyed).drop("text")).select("key.*", "*").drop("text_hash")
    )
    signal_sketches = materialize(sketch_signals(metrics, group_cols, signals))
    fences = materialize(
        fit_fences(signal_sketches, signals, iqr_multiplier, min_documents)
    )

    def apply_rules(lookup_row: Column) -> Column:
        def flag_outlier(signal: Signal) -> Column:
            limits = lookup_row["fences"][signal.name]
            return when(
                ~signal.value.between(limits["low"], limits["high"]), signal.name
            )

        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        outliers = array_compact(array(*map(flag_outlier, signals)))
        passed = ~base_failed & (size(outliers) == 0)
        return struct(
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            outliers.alias("outliers"),
        )

    return with_lookup(metrics, _group_key(group_cols), fences, apply_rules)


def drop_low_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, **fit_kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_document_quality``, unchanged."""
    join_key = unused_column_name(docs)
    rejected = evaluate_document_quality(docs, group_cols, **fit_kwargs).filter(
        ~col("kept")
    )
    rejected = materialize(rejected.select(col("key").alias(join_key)).distinct())
    return docs.join(
        broadcast_if_small(rejected), document_key(*group_cols) == col(join_key), "anti"
    )
