"""Independent DuckDB reference SQL for the ingestion queries. Tests compare the two results."""

from curbline.schemas import GREEN_CSV_SCHEMA, YELLOW_TRIP_SCHEMA
from curbline.sources.sql import (
    ALL_TRIPS,
    FHV_CSV_TRIPS,
    GREEN_CSV_TRIPS,
    KNOWN_ZONES,
    PEOPLE,
    TAXI_TRIPS,
    finite_columns_sql,
)

LAND_MONTHLY_FILES = f"""
SELECT lower(service_type) AS service, file_month,
       lower(service_type) || strftime(file_month, '_tripdata_%Y-%m.parquet') AS file_name,
       count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({ALL_TRIPS}) GROUP BY ALL
"""

WAREHOUSE_YEAR_TABLES = """
SELECT unnest(['external', 'managed', 'partitioned']) AS table_kind, count(*) AS row_count,
       count(DISTINCT pulocationid) AS distinct_pickups,
       count(*) FILTER (fare_amount = 0) AS zero_fares,
       count(DISTINCT pulocationid) FILTER (strftime(lpep_pickup_datetime, '%Y-%m') = '2022-06')
           AS june_distinct_pickups
FROM green_tripdata WHERE year(file_month) = 2022
"""

EXPORT_TRIPS_CSV = """
SELECT nullif(dispatching_base_num, '') AS dispatching_base_num, pickup_datetime, dropoff_datetime,
       pulocationid, dolocationid, nullif(sr_flag, '') AS sr_flag,
       nullif(affiliated_base_number, '') AS affiliated_base_number,
       (SELECT nullif(zone, '') FROM zone_lookup WHERE locationid = pulocationid) AS pickup_zone,
       (SELECT nullif(zone, '') FROM zone_lookup WHERE locationid = dolocationid) AS dropoff_zone
FROM fhv_tripdata
"""

GREEN_LOAD_PREVIEW = rf"""
SELECT regexp_extract(file_name, '\d\d\d\d-\d\d') AS delivery_month, vendorid AS vendor_id,
       count(*) AS delivered_trips, count(*) FILTER (kept) AS kept_trips,
       count(DISTINCT lpep_pickup_datetime::DATE) FILTER (kept) AS pickup_dates
FROM (SELECT *, passenger_count > 0 AND trip_distance > 0 AS kept FROM ({GREEN_CSV_TRIPS}))
GROUP BY ALL
"""

ETL_RELOAD_MONTH = rf"""
SELECT lpep_pickup_datetime::DATE AS lpep_pickup_date,
       regexp_extract(file_name, '\d\d\d\d-\d\d') AS delivery_month,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers
FROM ({GREEN_CSV_TRIPS}) WHERE passenger_count > 0 AND trip_distance > 0 GROUP BY ALL
"""

INCREMENTAL_TRIP_MERGE = f"""
SELECT DISTINCT ON (vendorid, tpep_pickup_datetime)
       vendorid, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid, dolocationid, payment_type, tip_amount, total_amount, file_month
FROM (SELECT {finite_columns_sql(YELLOW_TRIP_SCHEMA)} FROM yellow_tripdata)
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
ORDER BY file_month DESC, {", ".join(YELLOW_TRIP_SCHEMA)}
"""

_PERSON_COLUMNS = "id, name, age, city, occupation"

PEOPLE_LOAD_APPEND = f"SELECT {_PERSON_COLUMNS} FROM ({PEOPLE})"

PEOPLE_LOAD_REPLACE = f"""
{PEOPLE_LOAD_APPEND} WHERE load_no = (SELECT max(load_no) FROM people_records)
"""

LATEST_PEOPLE = f"""
SELECT DISTINCT ON (id) * FROM ({PEOPLE}) WHERE id IS NOT NULL ORDER BY load_no DESC, record_no DESC
"""

PEOPLE_LOAD_MERGE = f"SELECT {_PERSON_COLUMNS} FROM ({LATEST_PEOPLE})"

_MERGE_ACTIONS = f"""
WITH ranked AS (
    SELECT *, json_array(name, age, city, occupation)::TEXT AS content,
           record_no = max(record_no) OVER (PARTITION BY id, load_no) AS wins
    FROM ({PEOPLE})
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY id, wins ORDER BY load_no) AS previous FROM ranked
)
SELECT *, CASE WHEN id IS NULL THEN 'rejected' WHEN NOT wins THEN 'superseded'
               WHEN previous IS NULL THEN 'inserted' WHEN previous = content THEN 'unchanged'
               ELSE 'updated' END AS effect
FROM compared
"""
_MERGE_ACTION_COUNTS = ", ".join(
    f"count(*) FILTER (effect = '{action}') AS {action}"
    for action in ("inserted", "updated", "unchanged", "superseded", "rejected")
)

PEOPLE_MERGE_CHANGES = f"""
SELECT load_no, {_MERGE_ACTION_COUNTS},
       (SELECT count(DISTINCT id) FROM ({PEOPLE}) p WHERE p.load_no <= e.load_no) AS table_rows
FROM ({_MERGE_ACTIONS}) e GROUP BY load_no
"""

PEOPLE_HISTORY = f"""
SELECT {_PERSON_COLUMNS}, load_no AS from_load,
       lead(load_no) OVER (PARTITION BY id ORDER BY load_no) AS to_load,
       to_load IS NULL AS is_current
FROM ({_MERGE_ACTIONS}) WHERE effect IN ('inserted', 'updated')
"""

PEOPLE_SCHEMA_EVOLUTION = """
WITH keys AS (
    SELECT load_no, payload, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM people_records WHERE json_valid(payload)
)
SELECT load_no, field_name,
       (SELECT count(*) FROM people_records r WHERE r.load_no = keys.load_no) AS load_records,
       count(*) AS present,
       count(*) FILTER (json_type(payload, field_name) = 'NULL') AS null_values,
       (SELECT min(load_no) FROM keys k WHERE k.field_name = keys.field_name) AS first_load_no
FROM keys GROUP BY load_no, field_name
"""

INGEST_TRIPS_TO_DATABASE = f"SELECT * EXCLUDE (file_name) FROM ({GREEN_CSV_TRIPS})"

GREEN_QUARTER_ETL = f"""
SELECT * RENAME (vendorid AS vendor_id, ratecodeid AS ratecode_id,
                 pulocationid AS pulocation_id, dolocationid AS dolocation_id),
       lpep_pickup_datetime::DATE AS lpep_pickup_date
FROM ({INGEST_TRIPS_TO_DATABASE}) WHERE passenger_count > 0 AND trip_distance > 0
"""

FHV_CSV_TO_PARQUET = FHV_CSV_TRIPS

CSV_TO_REVENUE_MART = f"""
WITH survivors AS (
    SELECT DISTINCT ON (vendorid, lpep_pickup_datetime) * FROM ({GREEN_CSV_TRIPS})
    WHERE vendorid IS NOT NULL ORDER BY {", ".join(GREEN_CSV_SCHEMA)}
)
SELECT zone AS revenue_zone, date_trunc('month', lpep_pickup_datetime)::TIMESTAMP AS revenue_month,
       sum(fare_amount::DECIMAL(38,9)) AS revenue_monthly_fare,
       sum(total_amount::DECIMAL(38,9)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips
FROM survivors JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
WHERE dolocationid IN (SELECT locationid FROM ({KNOWN_ZONES})) GROUP BY ALL
"""

_REFUND_MATCH_KEY = "service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"

SETTLE_TRIP_REFUNDS = f"""
WITH records AS (
    SELECT * EXCLUDE (file_month), min(file_month) AS month FROM ({TAXI_TRIPS}) GROUP BY ALL
), amounts AS (
    SELECT *, row({_REFUND_MATCH_KEY}) AS trip,
           round(total_amount::DECIMAL(38,9), 2)::DECIMAL(38,9) AS amount
    FROM records
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY trip, amount ORDER BY month) AS turn FROM amounts
)
SELECT {_REFUND_MATCH_KEY}, amount, month AS refund_month,
       (SELECT charge.month FROM turns charge
        WHERE charge.trip IS NOT DISTINCT FROM refund.trip AND charge.pickup_datetime IS NOT NULL
          AND charge.amount = -refund.amount AND charge.turn = refund.turn) AS charge_month
FROM turns refund WHERE amount < 0
"""
