"""Database sinks that replace a set of tables atomically."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from curbline.sinks.warehouse import TableVersion, Warehouse
from curbline.storage import unique_name

log = logging.getLogger(__name__)

BATCH_ROWS = 100_000
JDBC_URL_SETTING = "spark.curbline.jdbc.url"

_LOAD_ATTEMPTS = 3


def _incoming(name: str) -> str:
    return f"{name}_incoming"


class Database(ABC):
    """Base class for reading and replacing tables in a single database schema."""

    def replace_tables(
        self, tables: Mapping[str, DataFrame], batch_rows: int = BATCH_ROWS
    ) -> None:
        """Replace several tables, creating the schema if it is missing.

        Each DataFrame is loaded in batches into an empty staging table. The staging tables are
        swapped in only after all loads succeed, so a failed load leaves existing tables unchanged.
        """
        for name, df in tables.items():
            self._load(name, df, batch_rows)
        self._swap_in(tables)

    @abstractmethod
    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table. ``split_by`` names an integer column that can partition the read."""

    @abstractmethod
    def _load(self, name: str, df: DataFrame, batch_rows: int) -> None:
        """Create an empty staging table for ``name`` and append ``df`` to it."""

    @abstractmethod
    def _swap_in(self, names: Iterable[str]) -> None:
        """Promote each staging table to its final name."""


class CatalogDatabase(Database):
    """A Spark catalog database, for data too large for a single database server.

    A staging table is a staged version in the warehouse, and a batch is one Parquet row group.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._staged: dict[str, TableVersion] = {}

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        return self._warehouse.table(name)

    def _load(self, name: str, df: DataFrame, batch_rows: int) -> None:
        self._staged[name] = version = self._warehouse.stage(name, df.limit(0))
        writer = df.write.option("parquet.block.row.count.limit", batch_rows)
        writer.parquet(self._warehouse.folder / version.folder, mode="append")

    def _swap_in(self, names: Iterable[str]) -> None:
        self._warehouse.publish({name: self._staged.pop(name) for name in names})


class JdbcDatabase(Database):
    """A JDBC database with transactional DDL, such as PostgreSQL or Derby.

    ``properties``, such as ``user`` and ``password``, are passed to every connection. At most
    ``max_connections`` tasks access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._schema = _validate_identifier(schema)
        self._properties = dict(properties or {})
        self._connections = max_connections

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        table = self._qualified(name)
        reader = self._reader().option("dbtable", table)
        if split_by:
            column = f'"{_validate_identifier(split_by)}"'
            lower, upper = self._first_row(
                f"SELECT MIN({column}) a, MAX({column}) b FROM {table}"
            )
            if lower is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self._connections,
                )
        return reader.load()

    def _load(self, name: str, df: DataFrame, batch_rows: int) -> None:
        # Each task commits independently. A task that fails just after committing is retried and
        # inserts duplicates, which the row count check detects.
        self._create_schema()
        table = self._qualified(_incoming(name))
        expected_count = df.count()
        write_options = {
            "batchsize": str(batch_rows),
            "numPartitions": str(self._connections),
        }
        for _ in range(_LOAD_ATTEMPTS):
            df.limit(0).write.jdbc(self._url, table, "overwrite", self._properties)
            df.write.jdbc(
                self._url, table, "append", {**self._properties, **write_options}
            )
            (actual_count,) = self._first_row(f"SELECT COUNT(*) n FROM {table}")
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d.", table, actual_count, expected_count
            )
        raise RuntimeError(f"{table} could not be loaded exactly once.")

    def _swap_in(self, names: Iterable[str]) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = connection.getMetaData()
            schema = self._stored_spelling(metadata, self._schema)
            existing_tables = _read_column_values(
                metadata.getTables(None, schema, "%", None), "TABLE_NAME"
            )
            for name in names:
                if self._stored_spelling(metadata, name) in existing_tables:
                    statement.execute(f"DROP TABLE {self._qualified(name)}")
                statement.execute(
                    rename_sql.format(self._qualified(_incoming(name)), name)
                )

    def _create_schema(self) -> None:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = connection.getMetaData()
            existing_schemas = _read_column_values(metadata.getSchemas(), "TABLE_SCHEM")
            if self._stored_spelling(metadata, self._schema) not in existing_schemas:
                statement.execute(f"CREATE SCHEMA {self._schema}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a transactional connection, opened via Spark so it finds the same JDBC drivers."""
        jvm = self._spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self._properties)
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(self._url, self._schema, scala_properties)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self._url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @property
    def _is_derby(self) -> bool:
        return self._url.startswith("jdbc:derby:")

    @staticmethod
    def _stored_spelling(metadata, name: str) -> str:
        return name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()

    def _qualified(self, name: str) -> str:
        return f"{self._schema}.{_validate_identifier(name)}"

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            **self._properties,
            url=self._url,
            preferTimestampNTZ=True,
            fetchsize=BATCH_ROWS,
            # Derby stores Spark strings as CLOBs, which it cannot compare.
            pushDownPredicate=not self._is_derby,
        )

    def _first_row(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain SQL name: {name!r}.")
    return name


def _read_column_values(result_set, column: str) -> set[str]:
    with closing(result_set):
        return {result_set.getString(column) for _ in iter(result_set.next, False)}


def database_for_run(spark: SparkSession, job_name: str) -> Database:
    """Return a database with a new schema, at ``spark.curbline.jdbc.url`` or else in the catalog."""
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return JdbcDatabase(spark, url, unique_name(job_name))
    return CatalogDatabase(Warehouse.for_run(spark, job_name))
