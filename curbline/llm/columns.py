"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from curbline.operators.joins import broadcast_if_small

# In Java, \s matches only the space character and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, as defined by ``words``."""
    return size(words(text)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each array element wherever a lambda references it.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def document_key(*extra_columns: str) -> Column:
    """Build a null-safe key that distinguishes documents even with null or duplicate ``doc_id``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"), *extra_columns)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_helper{suffix}") not in existing_names
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = unused_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_fields: Callable[[Column], Column] = lambda entry: entry.dropFields("key"),
) -> DataFrame:
    """Left join a lookup table on its unique ``key`` and add the fields from ``derive_fields``.

    ``derive_fields`` receives the matching row as a struct, or null if there is no match. A small
    table is broadcast. A large one is joined from storage, so that adaptive query execution can
    split skewed partitions.
    """
    temp_name = unused_column_name(df)
    entries = broadcast_if_small(lookup_df).select(struct("*").alias(temp_name))
    joined = df.join(entries, join_key == col(temp_name)["key"], "left")
    return with_fields(joined, derive_fields(col(temp_name))).drop(temp_name)
