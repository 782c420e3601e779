"""Trip service definitions and schemas for all input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

from curbline.functions.columns import quoted

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


@dataclass(frozen=True)
class Service:
    """A trip service type and the names of its raw pickup and dropoff timestamp columns."""

    name: str
    label: str
    pickup_column: str
    dropoff_column: str

    @property
    def table(self) -> str:
        """The raw table name, also used as the prefix of monthly file names."""
        return f"{self.name}_tripdata"


GREEN = Service("green", "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW = Service("yellow", "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
FHV = Service("fhv", "FHV", "pickup_datetime", "dropoff_datetime")
TAXIS = (GREEN, YELLOW)
SERVICES = (GREEN, YELLOW, FHV)

# The origin and destination zone IDs of a trip, in that order.
LOCATION_COLUMNS = ("pulocationid", "dolocationid")

# The partition column for trip tables partitioned by day.
PARTITION_DATE = "pickup_date"

# Green trip CSV columns, with names exactly as they appear in the header.
GREEN_CSV_SCHEMA: Schema = {
    "VendorID": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "RatecodeID": "bigint",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
}

FHV_CSV_SCHEMA: Schema = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "int",
    "dolocationid": "int",
    "sr_flag": "string",
    "affiliated_base_number": "string",
}

# The fields of a trip message's JSON payload.
TRIP_PAYLOAD_SCHEMA: Schema = {
    "lpep_pickup_datetime": "string",
    "lpep_dropoff_datetime": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "passenger_count": "double",
    "trip_distance": "double",
    "tip_amount": "double",
}

# The primary key and full schema of a person record.
PERSON_KEY_SCHEMA: Schema = {"ID": "bigint"}
PERSON_SCHEMA: Schema = {
    **PERSON_KEY_SCHEMA,
    "Name": "string",
    "Age": "bigint",
    "City": "string",
    "Occupation": "string",
}

ZONE_SCHEMA: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

GREEN_TRIP_SCHEMA: Schema = {
    **{name.lower(): dtype for name, dtype in GREEN_CSV_SCHEMA.items()},
    "file_month": "date",
}

YELLOW_TRIP_SCHEMA: Schema = {
    name.replace("lpep_", "tpep_"): dtype
    for name, dtype in GREEN_TRIP_SCHEMA.items()
    if name not in ("ehail_fee", "trip_type")
}

FHV_TRIP_SCHEMA: Schema = {
    **FHV_CSV_SCHEMA,
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "file_month": "date",
}

CSV_LINE_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

MESSAGE_SCHEMA: Schema = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp_ntz",
    "timestamp_type": "int",
}

FEED_SCHEMA: Schema = {
    "received_at": "timestamp_ntz",
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "total_amount": "double",
}

JSON_RECORD_SCHEMA: Schema = {
    "record_no": "bigint",
    "load_no": "int",
    "payload": "string",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "zone_lookup": ZONE_SCHEMA,
    "green_tripdata": GREEN_TRIP_SCHEMA,
    "yellow_tripdata": YELLOW_TRIP_SCHEMA,
    "fhv_tripdata": FHV_TRIP_SCHEMA,
    "green_csv_lines": CSV_LINE_SCHEMA,
    "fhv_csv_lines": CSV_LINE_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "yellow_feed": FEED_SCHEMA,
    "people_records": JSON_RECORD_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Convert a schema to a SQL ``STRUCT`` type string."""
    return f"STRUCT<{to_ddl(schema)}>"
