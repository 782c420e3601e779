"""Monthly pipeline that publishes CSV trips to a topic and consumes them to rank destinations."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from curbline.sinks.appends import AppendTable
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.topics import Topic
from curbline.sinks.warehouse import Warehouse
from curbline.sources.csv_files import CsvFiles
from curbline.sources.messages import decode_trips
from curbline.streaming.messages import overall_ranking, publish_trips
from curbline.streaming.runner import merge_batch_totals, foreach_batch_job

log = logging.getLogger(__name__)

DESTINATION_TOTALS = "destination_totals"
MONTHLY_RANKINGS = "monthly_rankings"
_RANKING_SCHEMA = (
    "delivery_month string, dolocationid int, total_count bigint, place int"
)


def process_month(
    trip_files: CsvFiles, month: str, topic: Topic, warehouse: Warehouse
) -> None:
    """Publish a month's trips, consume the pending messages, and store the cumulative ranking.

    ``month`` is formatted as ``yyyy-MM``. The consumer reads only from the topic and resumes from
    its checkpoint. No ranking is stored for a month without trips.
    """
    spark = warehouse.spark
    totals_table = SnapshotTable(warehouse, DESTINATION_TOTALS)

    def get_consumed_count() -> int:
        return (
            totals_table.exists
            and totals_table.read().agg(F.sum("total_count")).first()[0]
            or 0
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_destination = decode_trips(batch_df, ["DOLocationID"]).groupBy(
            "dolocationid"
        )
        counts = by_destination.agg(count("*").alias("total_count"))
        merge_batch_totals(totals_table, counts, ["dolocationid"], batch_id)

    consumed_before = get_consumed_count()
    published_count = publish_trips(spark, trip_files, topic).messages
    if published_count:
        messages = topic.subscribe(spark).select("msg_value")
        foreach_batch_job(
            messages, warehouse, DESTINATION_TOTALS, process_batch
        ).drain()
        ranking = overall_ranking(totals_table.read()).select(
            lit(month).alias("delivery_month"), "*"
        )
        AppendTable(warehouse, MONTHLY_RANKINGS).append(
            ranking, int(month.replace("-", ""))
        )
    log.info(
        "%s: %d messages published, %d consumed.",
        month,
        published_count,
        get_consumed_count() - consumed_before,
    )


def read_monthly_rankings(warehouse: Warehouse) -> DataFrame:
    """Read the cumulative ranking as of each delivery month."""
    if warehouse.has_table(MONTHLY_RANKINGS):
        return warehouse.table(MONTHLY_RANKINGS)
    return warehouse.spark.createDataFrame([], _RANKING_SCHEMA)
