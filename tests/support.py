"""Helpers for building small inputs and comparing results."""

import gzip
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from curbline.schemas import TABLE_SCHEMAS, Schema, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_dir(name: str) -> str:
    """Return the path to a test data directory, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def create_arrow_table(schema: Schema, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from tuples or dicts.

    Dicts may omit columns. Timestamps and dates may be ISO 8601 strings.
    """
    parsers = {"timestamp_ntz": datetime.fromisoformat, "date": date.fromisoformat}
    records = []
    for row in rows:
        record = dict(
            row if isinstance(row, Mapping) else zip(schema, row, strict=True)
        )
        for name, value in record.items():
            if isinstance(value, str) and schema[name] in parsers:
                record[name] = parsers[schema[name]](value)
        records.append(record)
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: Schema | str, rows: Iterable) -> DataFrame:
    """Create a small DataFrame. The schema may be a DDL string like ``"a bigint, b string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    """Write a text file, gzip-compressed if its name ends in ``.gz``, and return its path."""
    content = "".join(line + line_end for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files under ``folder``."""
    return {path for path in folder.rglob("*.parquet") if path.is_file()}


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails, to simulate a job interrupted mid-write."""
    failing_df = df.repartition(1).filter(
        assert_true(spark_partition_id() < 0).isNull()
    )
    return df.union(failing_df)


def _sort_key(row: Sequence) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    _assert_same_rows(
        _to_sorted_tuples(actual.toArrow()), sorted(map(tuple, expected), key=_sort_key)
    )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(query))
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    _assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
