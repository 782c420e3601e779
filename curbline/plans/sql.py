"""What each model query returns, stated independently in DuckDB SQL. Tests compare the two."""

from curbline.schemas import GREEN_TRIP_SCHEMA, SERVICES
from curbline.sources.sql import KNOWN_ZONES, TAXI_TRIPS

_TABLE_ORDER = ", ".join(name.removeprefix("lpep_") for name in GREEN_TRIP_SCHEMA)
_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

PAYMENT_DESCRIPTION = """
CASE WHEN payment_type BETWEEN 1 AND 6
     THEN ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type]
     ELSE 'EMPTY' END
"""

NUMBERED_TRIPS = f"""
SELECT *, row_number() OVER (
    PARTITION BY service_type, vendorid, pickup_datetime ORDER BY {_TABLE_ORDER}) AS copy_no
FROM ({TAXI_TRIPS})
"""

STAGED_TRIPS = f"""
SELECT concat(pickup_datetime, '|', vendorid) AS tripid,
       vendorid, ratecodeid, pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count,
       trip_distance::DECIMAL(38,9) AS trip_distance, trip_type,
       {", ".join(f"{name}::DECIMAL(38,9) AS {name}" for name in _AMOUNT_COLUMNS)},
       coalesce(payment_type, 0) AS payment_type,
       {PAYMENT_DESCRIPTION} AS payment_type_description, service_type
FROM (SELECT * REPLACE (if(service_type = 'Yellow', 1, trip_type) AS trip_type,
                        if(service_type = 'Yellow', 0, ehail_fee) AS ehail_fee)
      FROM ({NUMBERED_TRIPS}))
WHERE vendorid IS NOT NULL AND copy_no = 1
"""

_STAGED_SERVICE = (
    f"SELECT * EXCLUDE (service_type) FROM ({STAGED_TRIPS}) WHERE service_type = "
)
STAGE_GREEN_TRIPS = _STAGED_SERVICE + "'Green'"
STAGE_YELLOW_TRIPS = _STAGED_SERVICE + "'Yellow'"

STAGE_FHV_TRIPS = """
SELECT concat(pickup_datetime, '|' || dispatching_base_num) AS tripid, dispatching_base_num,
       try_cast(sr_flag AS DECIMAL(38,9)) AS is_shared, affiliated_base_number,
       pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       pickup_datetime, dropoff_datetime
FROM fhv_tripdata WHERE year(pickup_datetime) = 2019
"""

STAGING_TEST_RUN = f"""
SELECT model, row_cap::BIGINT AS row_cap, least(row_cap, full_count) AS row_count
FROM (VALUES ('stg_green_tripdata', 100, (SELECT count(*) FROM ({STAGE_GREEN_TRIPS}))),
             ('stg_yellow_tripdata', 100, (SELECT count(*) FROM ({STAGE_YELLOW_TRIPS}))),
             ('stg_fhv_tripdata', 10000, (SELECT count(*) FROM ({STAGE_FHV_TRIPS})))
) AS models (model, row_cap, full_count)
"""

DIM_ZONES = """
SELECT * REPLACE (regexp_replace(service_zone, 'Boro', 'Green', 'g') AS service_zone)
FROM zone_lookup
"""

_ZONE_JOINS = f"""
JOIN ({KNOWN_ZONES}) AS origin (pickup_locationid, pickup_borough, pickup_zone)
    USING (pickup_locationid)
JOIN ({KNOWN_ZONES}) AS target (dropoff_locationid, dropoff_borough, dropoff_zone)
    USING (dropoff_locationid)
"""
_PICKUP_DROPOFF_COLUMNS = """
pickup_locationid, pickup_borough, pickup_zone, dropoff_locationid, dropoff_borough, dropoff_zone,
pickup_datetime, dropoff_datetime
"""

FACT_TRIPS = f"""
SELECT tripid, vendorid, service_type, ratecodeid, {_PICKUP_DROPOFF_COLUMNS}, store_and_fwd_flag, passenger_count,
       trip_distance, trip_type, {", ".join(_AMOUNT_COLUMNS)}, payment_type, payment_type_description
FROM ({STAGED_TRIPS}) {_ZONE_JOINS}
"""

FACT_FHV_TRIPS = f"""
SELECT tripid, dispatching_base_num, ifnull(round(is_shared), 0)::BIGINT AS is_shared,
       affiliated_base_number, {_PICKUP_DROPOFF_COLUMNS}
FROM ({STAGE_FHV_TRIPS}) {_ZONE_JOINS}
"""

_REVENUE_AGGREGATES = ", ".join(
    f"sum({name}) AS revenue_monthly_{name.replace('fare_amount', 'fare')}"
    for name in _AMOUNT_COLUMNS
)

MONTHLY_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service_type, {_REVENUE_AGGREGATES}, count(*) AS total_monthly_trips,
       mean(passenger_count) AS avg_monthly_passenger_count,
       mean(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS}) GROUP BY ALL
"""

MONTHLY_TRIPS_BY_SERVICE = f"""
SELECT date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month, service_type,
       count(*) AS trips
FROM (SELECT pickup_datetime, service_type FROM ({FACT_TRIPS})
      UNION ALL SELECT pickup_datetime, 'FHV' FROM ({FACT_FHV_TRIPS}))
GROUP BY ALL
"""

_MODELS = {
    "taxi_zone_lookup": "SELECT * FROM zone_lookup",
    "stg_green_tripdata": STAGE_GREEN_TRIPS,
    "stg_yellow_tripdata": STAGE_YELLOW_TRIPS,
    "stg_fhv_tripdata": STAGE_FHV_TRIPS,
    "dim_zones": DIM_ZONES,
    "fact_trips": FACT_TRIPS,
    "fact_fhv_trips": FACT_FHV_TRIPS,
    "dm_monthly_zone_revenue": MONTHLY_ZONE_REVENUE,
}

BUILD_ALL_MODELS = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, if(model LIKE 'stg%', 'view', 'table') AS "materialized",
               count(*) AS row_count FROM ({query})"""
    for name, query in _MODELS.items()
)

_FAILURE_QUERIES = {
    "unique": "SELECT {column} FROM {model} GROUP BY ALL HAVING count({column}) > 1",
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "relationships": "FROM {model} WHERE {column} NOT IN (SELECT locationid FROM zone_lookup)",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} NOT BETWEEN 1 AND 6",
}
_TESTS = (
    ("stg_green_tripdata", "tripid", "unique", "warn"),
    ("stg_green_tripdata", "tripid", "not_null", "warn"),
    ("stg_green_tripdata", "pickup_locationid", "relationships", "warn"),
    ("stg_green_tripdata", "dropoff_locationid", "relationships", "error"),
    ("stg_green_tripdata", "payment_type", "accepted_values", "warn"),
    ("stg_yellow_tripdata", "tripid", "unique", "warn"),
    ("stg_yellow_tripdata", "tripid", "not_null", "warn"),
    ("stg_yellow_tripdata", "pickup_locationid", "relationships", "warn"),
    ("stg_yellow_tripdata", "dropoff_locationid", "relationships", "warn"),
    ("stg_yellow_tripdata", "payment_type", "accepted_values", "warn"),
    ("stg_fhv_tripdata", "tripid", "unique", "warn"),
    ("stg_fhv_tripdata", "tripid", "not_null", "warn"),
    ("dm_monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
)
_TEST_COUNTS = " UNION ALL ".join(
    f"""SELECT '{model}', '{column}', '{test}', '{severity}', count(*)
        FROM ({_FAILURE_QUERIES[test].format(model=f"({_MODELS[model]})", column=column)})"""
    for model, column, test, severity in _TESTS
)

MODEL_TEST_REPORT = f"""
SELECT *, if(failures > 0, severity, 'pass') AS status
FROM ({_TEST_COUNTS}) AS tests (model, column_name, test_name, severity, failures)
"""

INCREMENTAL_REVENUE_REFRESH = f"""
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_total_amount, total_monthly_trips,
       EXISTS (FROM ({TAXI_TRIPS}) raw
               WHERE file_month >= DATE '2020-07-01' AND raw.service_type = mart.service_type
                 AND date_trunc('month', pickup_datetime) IS NOT DISTINCT FROM revenue_month
       ) AS refreshed
FROM ({MONTHLY_ZONE_REVENUE}) mart
"""

_STAGED_MONTHS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
               count(*) AS n,
               sum({"NULL::DECIMAL(38,9)" if "fhv" in model else "total_amount"}) AS total
        FROM ({query}) GROUP BY ALL"""
    for model, query in _MODELS.items()
    if model.startswith("stg")
)
_EARLIER_FILES = ", ".join(
    f"{service.table} AS (FROM main.{service.table} WHERE file_month < DATE '2019-07-01')"
    for service in SERVICES
)

STORE_STAGING_VIEWS = f"""
SELECT later.model, later.trip_month, coalesce(earlier.n, 0) AS rows_before, later.n AS rows_after,
       later.total::DECIMAL(38,9) AS total_amount
FROM ({_STAGED_MONTHS}) later LEFT JOIN (WITH {_EARLIER_FILES} {_STAGED_MONTHS}) earlier
  ON later.model = earlier.model AND later.trip_month IS NOT DISTINCT FROM earlier.trip_month
"""

_RANKED_VALID_TRIPS = f"""
SELECT *, row_number() OVER (PARTITION BY service_type, vendorid, pickup_datetime
                             ORDER BY file_month DESC, {_TABLE_ORDER}) AS copy_no
FROM ({TAXI_TRIPS})
WHERE pulocationid IN (SELECT locationid FROM ({KNOWN_ZONES}))
  AND dolocationid IN (SELECT locationid FROM ({KNOWN_ZONES}))
  AND (dropoff_datetime < pickup_datetime) IS NOT true
"""
_COMPARED_COLUMNS = (
    *_AMOUNT_COLUMNS,
    *_PICKUP_DROPOFF_COLUMNS.replace(",", " ").split(),
    *(
        "ratecodeid",
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_type",
    ),
    *("payment_type", "payment_type_description"),
)
_COLUMN_DIFFS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(_COMPARED_COLUMNS)
)

COMPARE_MODEL_BUILDS = f"""
SELECT * REPLACE (if(change_type = 'changed', changed_columns, NULL) AS changed_columns) FROM (
    SELECT service_type, coalesce(a.vendorid, b.vendorid) AS vendorid,
           coalesce(a.pickup_datetime, b.pickup_datetime) AS pickup_datetime,
           CASE WHEN a.vendorid IS NULL THEN 'added' WHEN b.vendorid IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',', {_COLUMN_DIFFS}) AS changed_columns,
           a.total_amount AS old_total_amount, b.total_amount AS new_total_amount
    FROM ({FACT_TRIPS}) a FULL JOIN ({FACT_TRIPS.replace(NUMBERED_TRIPS, _RANKED_VALID_TRIPS)}) b
    USING (service_type, tripid)
) WHERE change_type != 'changed' OR changed_columns != ''
"""
