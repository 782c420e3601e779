"""Reconcile refunds with the charges they reverse, across all monthly files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from curbline.functions.numbers import AMOUNT_TYPE
from curbline.operators.joins import union_all
from curbline.plans.staging import TRIP_KEY, clean_taxi_trips
from curbline.schemas import LOCATION_COLUMNS
from curbline.sinks.warehouse import Warehouse
from curbline.storage import materialize

NET_TRIPS = "net_trips"
UNMATCHED_REFUNDS = "unmatched_refunds"

_REFUND_MATCH_KEY = (
    "service_type",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    *LOCATION_COLUMNS,
)


def match_refunds(trips: DataFrame) -> DataFrame:
    """Deduplicate taxi trips and match refunds to charges, adding ``amount`` and ``partner_month``.

    Rows that differ only in ``file_month`` are duplicates, and the earliest is kept. For each trip
    and absolute amount, the n-th refund is matched to the n-th charge. Records with a null pickup
    time or a null or zero amount cannot be matched and are not ranked.
    """
    cleaned_trips = clean_taxi_trips(trips)
    dedup_columns = [name for name in cleaned_trips.columns if name != "file_month"]
    amount = col("amount")
    records = (
        cleaned_trips.groupBy(dedup_columns)
        .agg(F.min("file_month").alias("file_month"))
        .withColumn(
            "amount", col("total_amount").try_cast("decimal(31,2)").cast(AMOUNT_TYPE)
        )
    )
    is_matchable = isnotnull("pickup_datetime") & isnotnull("amount") & (amount != 0)
    match_key = [*TRIP_KEY, "dropoff_datetime", *LOCATION_COLUMNS, F.abs(amount)]
    running_window = (
        Window.partitionBy(match_key)
        .orderBy("file_month", xxhash64(*dedup_columns))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pair_window = Window.partitionBy(*match_key, "turn")
    is_refund = amount < 0
    refund_rank, charge_rank = (
        count_if(condition).over(running_window)
        for condition in (is_refund, ~is_refund)
    )
    refund_month, charge_month = (
        F.max(when(condition, col("file_month"))).over(pair_window)
        for condition in (is_refund, ~is_refund)
    )
    ranked_records = (
        records.filter(is_matchable)
        .withColumn("turn", when(is_refund, refund_rank).otherwise(charge_rank))
        .withColumn(
            "partner_month", when(is_refund, charge_month).otherwise(refund_month)
        )
    )
    return union_all([ranked_records.drop("turn"), records.filter(~is_matchable)])


def settle_refunds(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite ``net_trips`` and ``unmatched_refunds`` together, and return all refunds.

    Net trips exclude refunds and the charges they reverse. ``charge_month`` is null for an
    unmatched refund.
    """
    records = materialize(match_refunds(trips))
    is_refund = coalesce(col("amount") < 0, lit(False))
    unmatched_df = records.filter(isnull("partner_month")).drop("partner_month")
    tables = {
        NET_TRIPS: unmatched_df.filter(~is_refund),
        UNMATCHED_REFUNDS: unmatched_df.filter(is_refund),
    }
    warehouse.publish({name: warehouse.stage(name, df) for name, df in tables.items()})
    renames = {"file_month": "refund_month", "partner_month": "charge_month"}
    return (
        records.filter(is_refund)
        .select(*_REFUND_MATCH_KEY, "amount", *renames)
        .withColumnsRenamed(renames)
    )
