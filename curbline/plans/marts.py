"""Monthly aggregates of the fact tables, with incremental refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, lit, month, year

from curbline.functions.numbers import exact_sum
from curbline.functions.times import in_months, month_of, month_start
from curbline.operators.joins import union_all
from curbline.plans.facts import get_raw_fact_rows
from curbline.plans.staging import CHARGES
from curbline.sinks.snapshots import Partitions, SnapshotTable
from curbline.sinks.warehouse import Warehouse

REVENUE_MART = "dm_monthly_zone_revenue"

_REVENUE_COLUMNS = {
    amount: f"revenue_monthly_{'fare' if amount == 'fare_amount' else amount}"
    for amount in (*CHARGES, "total_amount")
}


def zone_revenue_by_month(facts: DataFrame) -> DataFrame:
    """Aggregate exact revenue, trip counts and averages by pickup zone name, month and service.

    ``facts`` is the fact table or the output of ``get_raw_fact_rows``; both give the same result.
    """
    sum_fn = exact_sum if dict(facts.dtypes)["total_amount"] == "double" else F.sum
    mean_distance = sum_fn("trip_distance").cast("double") / count("trip_distance")
    return facts.groupBy(
        col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *(sum_fn(amount).alias(name) for amount, name in _REVENUE_COLUMNS.items()),
        count("*").alias("total_monthly_trips"),
        avg("passenger_count").alias("avg_monthly_passenger_count"),
        mean_distance.alias("avg_monthly_trip_distance"),
    )


def count_trips_by_month(*facts: DataFrame) -> DataFrame:
    """Count trips by pickup month and service. Each fact table must include ``service_type``."""
    return (
        union_all(table.select("pickup_datetime", "service_type") for table in facts)
        .groupBy(month_start("pickup_datetime").alias("trip_month"), "service_type")
        .agg(count("*").alias("trips"))
    )


def _service_month_key(time_col: str) -> Column:
    return concat_ws("_", "service_type", year(time_col), month(time_col))


class RevenueMart:
    """Persisted revenue mart that refreshes incrementally, skipping unchanged months.

    The ``refreshed`` column is true for rows written by a refresh and false for those written by
    the last rebuild.
    """

    def __init__(self, warehouse: Warehouse, name: str = f"{REVENUE_MART}_incremental"):
        self.table = SnapshotTable(
            warehouse, name, slice_by=_service_month_key("revenue_month")
        )

    def rebuild(self, trips: DataFrame, zones: DataFrame) -> None:
        """Recompute all months from raw trips."""
        self._store(trips, zones, months=None)

    def refresh(self, trips: DataFrame, new_trips: DataFrame, zones: DataFrame) -> None:
        """Recompute the pickup months in ``new_trips``, the newly delivered subset of ``trips``.

        A new row can supersede an older duplicate and change the trip's zone, so each affected
        month is overwritten rather than appended to. Duplicates share their pickup time, so no
        other month is affected.
        """
        affected_partitions = (
            new_trips.select("service_type", month_of("pickup_datetime").alias("month"))
            .distinct()
            .withColumn("slice", _service_month_key("month"))
            .collect()
        )
        is_affected = lit(False)
        for service in {row.service_type for row in affected_partitions}:
            months = [
                row.month for row in affected_partitions if row.service_type == service
            ]
            is_affected |= (col("service_type") == service) & in_months(
                "pickup_datetime", months
            )
        self._store(
            trips.filter(is_affected), zones, {row.slice for row in affected_partitions}
        )

    def _store(self, trips: DataFrame, zones: DataFrame, months: Partitions) -> None:
        mart = zone_revenue_by_month(get_raw_fact_rows(trips, zones))
        self.table.replace(
            mart.withColumn("refreshed", lit(months is not None)), months
        )
