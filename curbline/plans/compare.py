"""Row-level diffs between builds, for reviewing a model change before it is merged."""

import logging
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from curbline.functions.columns import quoted
from curbline.operators.joins import filter_known_zones, filter_by_zones
from curbline.operators.ranking import deduplicate_by_key
from curbline.plans.facts import build_taxi_facts
from curbline.plans.staging import TRIP_KEY, select_staging_columns, clean_taxi_trips
from curbline.schemas import LOCATION_COLUMNS
from curbline.storage import materialize

log = logging.getLogger(__name__)

CHANGE_TYPES = ("added", "removed", "changed", "equal")
_SIDES = ("old", "new")


def build_latest_valid_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a proposed fact table from the latest valid record per trip key, by ``file_month``.

    Trips outside known zones or with dropoff before pickup are filtered out before deduplication.
    """
    clean_df = clean_taxi_trips(trips).filter(isnotnull("vendorid"))
    ends_before_start = coalesce(
        col("dropoff_datetime") < col("pickup_datetime"), lit(False)
    )
    valid_df = filter_by_zones(
        clean_df.filter(~ends_before_start),
        filter_known_zones(zones),
        *LOCATION_COLUMNS,
    )
    tiebreakers = [
        name for name in clean_df.columns if name not in (*TRIP_KEY, "file_month")
    ]
    return build_taxi_facts(
        select_staging_columns(
            deduplicate_by_key(valid_df, TRIP_KEY, [desc("file_month"), *tiebreakers])
        ),
        zones,
    )


def _join_builds(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two builds into ``key``, ``old`` and ``new`` structs; a missing side is null.

    Spark ignores bucketing in null-safe joins, so only keys containing a null are joined that way.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    key_names = old.select(*keys).columns
    key_struct = struct(
        *(
            col(alias).alias(name)
            for alias, name in zip(key_aliases, key_names, strict=True)
        )
    )
    has_null_key = reduce(or_, map(isnull, key_aliases))
    old, new = (
        df.select(*keys, struct(*map(quoted, value_cols))).toDF(*key_aliases, side)
        for df, side in zip((old, new), _SIDES, strict=True)
    )
    non_null_df = old.filter(~has_null_key).join(
        new.filter(~has_null_key), key_aliases, "full"
    )
    old, new = (
        df.filter(has_null_key).withColumn("key", key_struct).drop(*key_aliases)
        for df in (old, new)
    )
    return non_null_df.select(key_struct.alias("key"), *_SIDES).union(
        old.join(new, "key", "full")
    )


def compare_builds(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ignored: Collection[str] = (),
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that differs between two builds, comparing keys and values null-safely.

    ``change_type`` is added, removed or changed. ``changed_columns`` lists the differing columns in
    sorted order, excluding ``ignored``. A column missing from a build is treated as null. Each
    ``shown`` column is output as ``old_<name>`` and ``new_<name>``. Logs row counts by change type.

    Builds bucketed on the key with the same ``BucketSpec`` are compared bucket by bucket. Otherwise
    they are shuffled, after pruning columns that are neither compared nor shown.
    """
    old = old.unionByName(new.limit(0), allowMissingColumns=True)
    new = old.limit(0).unionByName(new, allowMissingColumns=True)
    old_row, new_row = col("old"), col("new")
    compared_cols = sorted({*old.columns} - {*keys, *ignored})
    unused_cols = old.drop(*compared_cols, *shown).columns
    diff_exprs = (
        when(~old_row[name].eqNullSafe(new_row[name]), name) for name in compared_cols
    )
    change_type_expr = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(col("differing") != "", "changed")
        .otherwise("equal")
    )
    change_type = col("change_type")
    observation = Observation()
    changes = materialize(
        _join_builds(
            old, new, keys, [name for name in old.columns if name not in unused_cols]
        )
        .withColumn("differing", concat_ws(",", *diff_exprs))
        .withColumn("change_type", change_type_expr)
        .observe(
            observation,
            *(count_if(change_type == name).alias(name) for name in CHANGE_TYPES),
        )
        .filter(change_type != "equal")
        .select(
            "key.*",
            change_type,
            when(change_type == "changed", col("differing")).alias("changed_columns"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in shown
                for side in _SIDES
            ),
        )
    )
    log.info("Rows of the two builds: %s.", observation.get)
    return changes
