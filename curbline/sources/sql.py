"""DuckDB SQL equivalents of the readers over the raw tables, used as reference queries in tests."""

from curbline.schemas import (
    FHV_CSV_SCHEMA,
    GREEN_CSV_SCHEMA,
    GREEN_TRIP_SCHEMA,
    YELLOW_TRIP_SCHEMA,
    Schema,
)


def finite_columns_sql(schema: Schema) -> str:
    """Build a select list for the schema that replaces NaN and infinity with null."""
    return ", ".join(
        (
            f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in schema.items()
    )


def cast_text_sql(expr: str, dtype: str) -> str:
    """Build an expression that casts raw text to ``dtype``, or returns null if it is malformed."""
    patterns = {
        "bigint": r"-?\d+(\.0*)?",
        "int": r"-?\d+(\.0*)?",
        "double": r"-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
        "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
        "string": "(?s).+",
    }
    dtype = dtype.removesuffix("_ntz")
    matches_pattern = f"regexp_full_match({expr}, '{patterns[dtype]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {dtype}) END"


TAXI_TRIPS = f"""
SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM (SELECT 'Green' AS service_type, {finite_columns_sql(GREEN_TRIP_SCHEMA)} FROM green_tripdata)
UNION ALL BY NAME
SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM (SELECT 'Yellow' AS service_type, {finite_columns_sql(YELLOW_TRIP_SCHEMA)} FROM yellow_tripdata)
"""

ALL_TRIPS = f"""
SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS seconds
FROM ({TAXI_TRIPS} UNION ALL BY NAME SELECT 'FHV' AS service_type, * FROM fhv_tripdata)
"""

KNOWN_ZONES = "SELECT * FROM zone_lookup WHERE borough != 'Unknown'"


def csv_lines_sql(table: str) -> str:
    """Build a query that joins each file's header to its remaining lines and splits both."""
    return f"""
    SELECT l.*, h.line_text AS header,
           string_split(h.line_text, ',') AS names, string_split(l.line_text, ',') AS fields
    FROM {table} l JOIN {table} h ON l.file_name = h.file_name AND h.line_no = 1
    WHERE l.line_no > 1
    """


def csv_records_sql(table: str) -> str:
    """Build a query for the CSV data rows, excluding empty lines and repeated headers."""
    return f"SELECT * FROM ({csv_lines_sql(table)}) WHERE line_text NOT IN ('', header)"


def _field_by_name_sql(name: str) -> str:
    return f"fields[list_position(string_split(lower(header), ','), '{name.lower()}')]"


_GREEN_FIELDS = ", ".join(
    f"{cast_text_sql(_field_by_name_sql(name), dtype)} AS {name.lower()}"
    for name, dtype in GREEN_CSV_SCHEMA.items()
)
_FHV_FIELDS = ", ".join(
    f"{cast_text_sql(f'fields[{position}]', dtype)} AS {name}"
    for position, (name, dtype) in enumerate(FHV_CSV_SCHEMA.items(), 1)
)

GREEN_CSV_TRIPS = (
    f"SELECT {_GREEN_FIELDS}, file_name FROM ({csv_records_sql('green_csv_lines')})"
)
FHV_CSV_TRIPS = f"SELECT {_FHV_FIELDS} FROM ({csv_records_sql('fhv_csv_lines')})"

PEOPLE = """
SELECT (payload ->> 'ID')::BIGINT AS id, payload ->> 'Name' AS name,
       (payload ->> 'Age')::BIGINT AS age, payload ->> 'City' AS city,
       payload ->> 'Occupation' AS occupation, load_no, record_no
FROM people_records
"""


def _json_number_sql(key: str, dtype: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if dtype == "DOUBLE" else "")
    cast_expr = f"try_cast(body ->> '{key}' AS {dtype})"
    return f"CASE WHEN json_type(body, '{key}') IN ({json_types}) THEN {cast_expr} END AS {key.lower()}"


DECODED_MESSAGES = f"""
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM trip_messages),
bodies AS (
    SELECT *, CASE WHEN json_valid(text) AND ltrim(text) LIKE '{{%' THEN text END AS body FROM texts
)
SELECT *,
       body ->> 'lpep_pickup_datetime' AS lpep_pickup_datetime,
       body ->> 'lpep_dropoff_datetime' AS lpep_dropoff_datetime,
       {_json_number_sql("PULocationID", "INTEGER")}, {_json_number_sql("DOLocationID", "INTEGER")},
       {_json_number_sql("passenger_count", "DOUBLE")}, {_json_number_sql("trip_distance", "DOUBLE")},
       {_json_number_sql("tip_amount", "DOUBLE")}
FROM bodies
"""
