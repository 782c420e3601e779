"""Message topics backed by Kafka or a file-based substitute."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from curbline.functions.times import to_utc_timestamp_ntz
from curbline.schemas import MESSAGE_SCHEMA, to_ddl
from curbline.sources.tables import stream_files
from curbline.storage import Folder

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """An append-only log of messages."""

    def publish(self, df: DataFrame) -> None:
        """Publish each ``msg_value`` as a message with no key, blocking until all are delivered."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, using ``MESSAGE_SCHEMA``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; task retries may send duplicate messages."""

    servers: str
    name: str

    def publish(self, df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        df.select("msg_value").toDF("value").write.format("kafka").options(
            **options
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE_SCHEMA``, with message timestamps in UTC."""
    return kafka_df.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        to_utc_timestamp_ntz("timestamp"),
        "timestampType",
    ).toDF(*MESSAGE_SCHEMA)


@dataclass(frozen=True)
class FolderTopic:
    """A single-producer topic stored as Parquet files. Each write task is one topic partition."""

    location: str
    name: str

    def publish(self, df: DataFrame) -> None:
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages_df = df.select(
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            lit(self.name).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            (row_index + self._next_offset(df.sparkSession)).alias("msg_offset"),
            to_utc_timestamp_ntz(current_timestamp()).alias("msg_timestamp"),
            lit(0).alias("timestamp_type"),
        )
        messages_df.write.parquet(self.location, mode="append")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.location, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.location)

    def _next_offset(self, spark: SparkSession) -> int:
        if not Folder(spark, self.location).find("*.parquet"):
            return 0
        (max_offset,) = self.read(spark).agg(F.max("msg_offset")).first()
        return 0 if max_offset is None else max_offset + 1
