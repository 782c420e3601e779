"""Schema inference and parsing for JSON records whose keys are not known in advance.

A records DataFrame has a ``payload`` column with one JSON object per row. Other columns, such as
``load_no`` and ``record_no``, pass through unchanged.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    schema_of_variant_agg,
    struct,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType

from curbline.functions.columns import evaluate_once, snake_case
from curbline.functions.json_text import parse_object
from curbline.schemas import Schema, to_struct_type

# Column type for each inferred JSON type. Arrays, objects and mixed types are kept as strings.
_COLUMN_TYPES = {
    "boolean": "boolean",
    "long": "bigint",
    "decimal": "double",
    "double": "double",
}
_UNQUOTED_OBJECT_PATTERN = re.compile("(`[^`]*`)|OBJECT<")
_STRING_MAP_TYPE = "MAP<STRING, STRING>"
# Column names reserved for load and table metadata.
_RESERVED_COLUMNS = frozenset(
    "load_no record_no from_load to_load is_current slice stored_in _load _place _changed".split()
)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files. ``record_no`` sorts by file name, then by line."""
    record_no = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )
    lines = spark.read.text(path).filter(trim("value") != "")
    return lines.select(record_no.alias("record_no"), col("value").alias("payload"))


def infer_schema(records: DataFrame) -> Schema:
    """Infer a common type for each top-level key that is non-null in at least one record."""
    return _parse_variant_schema(records.agg(_merged_object_type()).first()[0])


def infer_schema_per_load(records: DataFrame) -> dict[int, Schema]:
    """Infer the schema of each ``load_no`` in a single pass; see ``infer_schema``."""
    schemas_df = records.groupBy("load_no").agg(_merged_object_type())
    return {
        load_no: _parse_variant_schema(ddl) for load_no, ddl in schemas_df.collect()
    }


def _merged_object_type() -> Column:
    payload = col("payload")
    return schema_of_variant_agg(
        when(payload.rlike(r"^\s*\{"), try_parse_json(payload))
    )


def _parse_variant_schema(ddl: str) -> Schema:
    if not ddl.startswith("OBJECT<"):
        return {}
    fields = DataType.fromDDL(
        _UNQUOTED_OBJECT_PATTERN.sub(lambda match: match[1] or "STRUCT<", ddl)
    )
    dtypes = {field.name: field.dataType.typeName() for field in fields}
    return {
        key: _COLUMN_TYPES.get(dtype, "string")
        for key, dtype in dtypes.items()
        if dtype != "void"
    }


def discover_columns(
    records: DataFrame, declared_schema: Schema | None = None
) -> DataFrame:
    """Replace ``payload`` with a snake-case column for every key found in the records."""
    return expand_payload(records, declared_schema or {}, infer_schema(records))


def expand_payload(
    records: DataFrame, declared_schema: Schema, inferred_schema: Schema | None = None
) -> DataFrame:
    """Replace ``payload`` with a snake-case column for each declared or inferred key.

    Declared keys must match exactly in name and type. If the inferred type differs, mismatched
    values are kept in ``<column>__text``. Inferred keys that normalize to the same name, such as
    ``homeCity`` and ``home_city``, are coalesced into one column. A key that collides with a
    declared or reserved column is written to ``<column>__field`` instead.
    """
    inferred_schema = inferred_schema or {}
    merged_schema = {**inferred_schema, **declared_schema}
    passthrough = [name for name in records.columns if name != "payload"]
    if not merged_schema:
        return records.select(*passthrough)

    reserved = _RESERVED_COLUMNS.union(passthrough)
    declared_columns = set(map(snake_case, declared_schema))
    field_aliases = {key: f"_field_{index}" for index, key in enumerate(merged_schema)}
    fields_by_column = defaultdict(dict)
    for key, dtype in merged_schema.items():
        name = snake_case(key)
        has_collision = name in reserved or (
            name in declared_columns and key not in declared_schema
        )
        fields_by_column[f"{name}__field" if has_collision else name][
            field_aliases[key]
        ] = dtype
    columns = {}
    for name, field_types in fields_by_column.items():
        dtype = _common_type(field_types.values())
        columns[name] = coalesce(*(col(field).cast(dtype) for field in field_types))
    for key, dtype in declared_schema.items():
        if inferred_schema.get(key, dtype) != dtype:
            raw_value = parse_object("payload", to_struct_type({key: "string"}))[key]
            columns[f"{snake_case(key)}__text"] = when(
                isnull(field_aliases[key]), raw_value
            )

    values = inline(array(parse_object("payload", to_struct_type(merged_schema))))
    parsed_df = records.select(values, "*").toDF(
        *field_aliases.values(), *records.columns
    )
    return parsed_df.select(
        *(value.alias(name) for name, value in columns.items()), *passthrough
    )


def _common_type(dtypes: Iterable[str]) -> str:
    match sorted(set(dtypes)):
        case [dtype]:
            return dtype
        case ["bigint", "double"]:
            return "double"
    return "string"


def profile_keys_per_load(records: DataFrame) -> DataFrame:
    """Return the record count, null count and first-seen load for each ``load_no`` and key.

    There are few distinct key sets, so records are aggregated by key set before exploding the keys.
    Each key set also emits a null-key row, which is used to count the total records in its load.
    """
    entries = col("entries")
    keys = coalesce(array_distinct(map_keys(entries)), array())
    null_keys = F.filter(keys, lambda key: entries[key].isNull())
    key_set_counts = (
        records.select(
            "load_no", evaluate_once(parse_object("payload", _STRING_MAP_TYPE))
        )
        .toDF("load_no", "entries")
        .groupBy("load_no", keys.alias("keys"), null_keys.alias("null_keys"))
        .count()
    )
    has_null_value = array_contains("null_keys", col("field_name"))
    key_counts = (
        key_set_counts.withColumn(
            "field_name", explode(concat("keys", array(lit(None))))
        )
        .groupBy("load_no", "field_name")
        .agg(
            F.sum("count").alias("present"),
            F.sum(when(has_null_value, col("count")).otherwise(0)).alias("null_values"),
        )
    )
    return key_counts.select(
        "load_no",
        "field_name",
        F.max("present").over(Window.partitionBy("load_no")).alias("load_records"),
        "present",
        "null_values",
        F.min("load_no").over(Window.partitionBy("field_name")).alias("first_load_no"),
    ).filter(isnotnull("field_name"))
