"""Reports on the bases that dispatch for-hire vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
)

from curbline.functions.codes import clean_base, licensed_base
from curbline.functions.numbers import to_amount
from curbline.functions.times import month_start
from curbline.operators.graphs import connected_components
from curbline.storage import materialize

_BASE_CODE_COLUMNS = ("dispatching_base_num", "affiliated_base_number")


def aggregate_monthly_activity(trips: DataFrame) -> DataFrame:
    """Count trips, shared rides, other-base trips, zones and active days per dispatching base and month.

    Two distinct aggregates would triple the rows before the shuffle. Pre-aggregating by location,
    with active days encoded as a bitmask, gives both exact counts without expanding the rows.
    """
    base, affiliate = map(clean_base, _BASE_CODE_COLUMNS)
    is_other_base = (col("affiliate") != col("base")) & licensed_base(
        "affiliate"
    ).isNotNull()
    location_stats = (
        trips.withColumns({"base": base, "affiliate": affiliate})
        .groupBy(
            "base", month_start("pickup_datetime").alias("trip_month"), "pulocationid"
        )
        .agg(
            count("*").alias("trips"),
            count_if(to_amount("sr_flag") == 1).alias("shared"),
            count_if(is_other_base).alias("borrowed"),
            bit_or(expr("shiftleft(1L, day(pickup_datetime))")).alias("days"),
        )
    )
    return (
        location_stats.dropna(subset=["base", "trip_month"])
        .groupBy("base", "trip_month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("shared").alias("shared_trips"),
            F.sum("borrowed").alias("other_base_trips"),
            count("pulocationid").alias("pickup_locations"),
            bit_count(bit_or("days")).cast("bigint").alias("active_days"),
        )
    )


def find_affiliation_groups(trips: DataFrame) -> DataFrame:
    """Label each base with the lowest base code and size of its vehicle-sharing connected component."""
    base_cols = [licensed_base(clean_base(col_name)) for col_name in _BASE_CODE_COLUMNS]
    edges = materialize(
        trips.select(*_BASE_CODE_COLUMNS)
        .distinct()
        .select(base_cols)
        .toDF("src", "dst")
    )
    nodes = edges.select(explode(array("src", "dst")).alias("node")).dropna()
    members = materialize(
        connected_components(edges)
        .union(nodes.select("node", "node"))
        .groupBy(col("node").alias("base"))
        .agg(F.min("component").alias("group_base"))
    )
    # AQE skew join handling can split the largest group only if both join inputs are materialized.
    group_sizes = materialize(
        members.groupBy("group_base").agg(count("*").alias("group_size"))
    )
    return members.join(group_sizes, "group_base").select(
        "base", "group_base", "group_size"
    )
