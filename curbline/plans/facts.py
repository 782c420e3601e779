"""Zone dimension and fact tables for trips with known pickup and dropoff zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace

from curbline.functions.numbers import to_integer
from curbline.operators.joins import join_zones, filter_known_zones
from curbline.plans.staging import CHARGES, deduplicate_taxi_trips
from curbline.schemas import ZONE_SCHEMA

_PICKUP_DROPOFF_COLUMNS = (
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
)


def typed_zone_lookup(lookup: DataFrame) -> DataFrame:
    """Cast the zone lookup to its declared schema, regardless of source format."""
    return lookup.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in ZONE_SCHEMA.items())
    )


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, relabeling service zone "Boro" (served by green cabs) as "Green"."""
    service_zone = replace("service_zone", lit("Boro"), lit("Green"))
    return lookup.select(
        "locationid", "borough", "zone", service_zone.alias("service_zone")
    )


def _join_known_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zones(
        staged,
        filter_known_zones(zones),
        pickup="pickup_locationid",
        dropoff="dropoff_locationid",
    )


def build_taxi_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the trip fact table from staged taxi trips, which must include ``service_type``."""
    return _join_known_zones(staged, zones).select(
        "tripid",
        "vendorid",
        "service_type",
        "ratecodeid",
        *_PICKUP_DROPOFF_COLUMNS,
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_type",
        *CHARGES,
        "total_amount",
        "payment_type",
        "payment_type_description",
    )


def for_hire_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the for-hire fact table. ``is_shared`` defaults to 0 for trips not marked as shared."""
    return _join_known_zones(staged, zones).select(
        "tripid",
        "dispatching_base_num",
        coalesce(to_integer("is_shared"), lit(0)).alias("is_shared"),
        "affiliated_base_number",
        *_PICKUP_DROPOFF_COLUMNS,
    )


def get_raw_fact_rows(
    trips: DataFrame, zones: DataFrame, through: str = "total_amount"
) -> DataFrame:
    """Return the same trips as ``build_taxi_facts`` directly from raw data, for aggregate reports.

    Columns keep their raw names and types and end at ``through``, as in ``deduplicate_taxi_trips``.
    This avoids nine decimal casts per trip.
    """
    return join_zones(
        deduplicate_taxi_trips(trips, through),
        filter_known_zones(zones),
        pickup="pulocationid",
        dropoff="dolocationid",
    )
