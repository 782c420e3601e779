"""Helpers for unions, size-aware broadcasts, and joins between trips and zones."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from curbline.storage import estimated_bytes, is_file_scan, materialize

BROADCAST_LIMIT_BYTES = 8 << 20
UNKNOWN_BOROUGH = "Unknown"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``limit_bytes``.

    Spark estimates an aggregate of a large table to be about as large as the table itself, so such
    a DataFrame is materialized first to get its actual size. If it still exceeds the limit, the
    join remains a shuffle join, where adaptive execution splits skewed keys.
    """
    if estimated_bytes(df) <= limit_bytes:
        return broadcast(df)
    return df if is_file_scan(df) else broadcast_if_small(materialize(df), limit_bytes)


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Keep zones whose borough is neither null nor the ``UNKNOWN_BOROUGH`` placeholder."""
    return zones.filter(col("borough") != UNKNOWN_BOROUGH)


def join_zones(
    trips: DataFrame, zones: DataFrame, how: str = "inner", **roles: str
) -> DataFrame:
    """Add ``<role>_borough`` and ``<role>_zone`` for each ``role=location_column``.

    For example ``join_zones(trips, zones, "left", pickup="pulocationid")``.
    """
    zones = broadcast_if_small(zones.select("locationid", "borough", "zone"))
    for role, location_col in roles.items():
        role_zones = zones.toDF("_zone_id", f"{role}_borough", f"{role}_zone")
        trips = trips.join(role_zones, col(location_col) == col("_zone_id"), how).drop(
            "_zone_id"
        )
    return trips


def filter_by_zones(
    trips: DataFrame, zones: DataFrame, *location_cols: str
) -> DataFrame:
    """Keep trips where every given location column matches an ID in ``zones``."""
    zone_ids = broadcast_if_small(zones.select("locationid").toDF("_zone_id"))
    for location_col in location_cols:
        trips = trips.join(zone_ids, col(location_col) == col("_zone_id"), "left_semi")
    return trips
