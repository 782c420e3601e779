"""Staging transformations that turn raw trips into one clean, typed row per trip.

The taxi functions take the output of ``normalize_trips`` or ``read_trips``, for one service or both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from curbline.functions.codes import payment_description, trip_key
from curbline.functions.numbers import finite_or_null, to_amount, to_integer
from curbline.functions.times import in_year
from curbline.operators.ranking import deduplicate_by_key
from curbline.schemas import GREEN_TRIP_SCHEMA, YELLOW, Schema

TAXI_COLUMNS: Schema = {
    name.removeprefix("lpep_"): dtype for name, dtype in GREEN_TRIP_SCHEMA.items()
}
TRIP_KEY = ("pickup_datetime", "vendorid", "service_type")
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
)
FHV_YEAR = 2019

# Yellow cab trips are always street hails, so their records omit these columns.
YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0.0}


def clean_taxi_trips(trips: DataFrame, through: str = "file_month") -> DataFrame:
    """Select ``service_type`` and the taxi columns up to and including ``through``.

    Column order and types follow ``TAXI_COLUMNS``. Non-finite numbers and non-numeric codes
    become null.
    """
    raw_dtypes = {name.lower(): dtype for name, dtype in trips.dtypes}
    columns = list(TAXI_COLUMNS)[: list(TAXI_COLUMNS).index(through) + 1]
    cleaned = trips.select(
        "service_type", *(_clean_column(name, raw_dtypes.get(name)) for name in columns)
    )
    return cleaned.toDF("service_type", *columns)


def _clean_column(name: str, raw_dtype: str | None) -> Column:
    dtype = TAXI_COLUMNS[name]
    value = col(name) if raw_dtype else lit(None)
    if dtype == "bigint" and raw_dtype not in (None, "int", "bigint"):
        value = to_integer(value)
    elif raw_dtype != dtype:
        value = value.try_cast(dtype)
    if dtype == "double":
        value = finite_or_null(value)
    if name in YELLOW_CONSTANTS:
        is_yellow = col("service_type") == YELLOW.label
        value = when(is_yellow, YELLOW_CONSTANTS[name]).otherwise(value)
    return value


def deduplicate_taxi_trips(trips: DataFrame, through: str = "file_month") -> DataFrame:
    """Clean trips, drop those without a vendor, and deduplicate by service, vendor and pickup time.

    Keeps the first row when sorted by all columns in schema order, so the result is deterministic.
    Later columns only break ties on the earlier ones, so a caller that needs no columns after
    ``through`` gets the same values without reading or sorting the rest.
    """
    cleaned = clean_taxi_trips(trips, through).filter(isnotnull("vendorid"))
    return deduplicate_by_key(
        cleaned, TRIP_KEY, [name for name in cleaned.columns if name not in TRIP_KEY]
    )


def stage_taxi_trips(trips: DataFrame) -> DataFrame:
    """Return deduplicated trips with a trip key, decimal amounts and a payment type description."""
    return select_staging_columns(deduplicate_taxi_trips(trips, through="trip_type"))


def select_staging_columns(cleaned: DataFrame) -> DataFrame:
    """Project cleaned taxi trips to the staging model schema."""
    return cleaned.select(
        trip_key("pickup_datetime", "vendorid").alias("tripid"),
        "vendorid",
        "ratecodeid",
        col("pulocationid").alias("pickup_locationid"),
        col("dolocationid").alias("dropoff_locationid"),
        "pickup_datetime",
        "dropoff_datetime",
        "store_and_fwd_flag",
        "passenger_count",
        to_amount("trip_distance").alias("trip_distance"),
        "trip_type",
        *(to_amount(name).alias(name) for name in (*CHARGES, "total_amount")),
        coalesce("payment_type", lit(0)).alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
        "service_type",
    )


def stage_for_hire_trips(raw: DataFrame, year: int = FHV_YEAR) -> DataFrame:
    """Select the for-hire trips picked up in ``year`` and add a trip key.

    Rows are not deduplicated: dispatching bases round their timestamps, so distinct trips often
    share a key.
    """
    return raw.filter(in_year("pickup_datetime", year)).select(
        trip_key("pickup_datetime", "dispatching_base_num").alias("tripid"),
        "dispatching_base_num",
        to_amount("sr_flag").alias("is_shared"),
        "affiliated_base_number",
        col("pulocationid").try_cast("bigint").alias("pickup_locationid"),
        col("dolocationid").try_cast("bigint").alias("dropoff_locationid"),
        "pickup_datetime",
        "dropoff_datetime",
    )
