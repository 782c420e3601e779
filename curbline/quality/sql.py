"""Independent DuckDB SQL reference queries that tests compare against the data quality queries."""

from curbline.plans.sql import NUMBERED_TRIPS, STAGED_TRIPS
from curbline.schemas import GREEN_CSV_SCHEMA, SERVICES, TABLE_SCHEMAS
from curbline.sources.sql import (
    ALL_TRIPS,
    GREEN_CSV_TRIPS,
    TAXI_TRIPS,
    csv_lines_sql,
    csv_records_sql,
    cast_text_sql,
)

CHECK_UNIQUE_TRIP_KEYS = """
SELECT dispatching_base_num, pickup_datetime, count(*) AS n_records
FROM fhv_tripdata WHERE year(pickup_datetime) = 2019 GROUP BY ALL HAVING n_records > 1
"""

CHECK_NOT_NULL_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{service.label}' AS service_type, file_month, '{name}' AS column_name,
               count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
               null_count = 0 AS passed
        FROM {service.table} GROUP BY file_month"""
    for service in SERVICES
    for name in TABLE_SCHEMAS[service.table]
    if name != "file_month"
)

CHECK_ZONE_RELATIONSHIPS = f"""
SELECT service_type, column_name, locationid, count(*) AS n_records
FROM (UNPIVOT ({ALL_TRIPS}) ON pulocationid, dolocationid INTO NAME column_name VALUE locationid)
ANTI JOIN zone_lookup USING (locationid) GROUP BY ALL
"""

CHECK_PAYMENT_TYPES = f"""
SELECT service_type, payment_type, count(*) AS n_records
FROM ({STAGED_TRIPS}) WHERE payment_type NOT BETWEEN 1 AND 6 GROUP BY ALL
"""

ASSERT_GREEN_TRIPS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS trips, count(*) FILTER ({predicate}) AS violations,
               violations = 0 AS passed FROM ({GREEN_CSV_TRIPS})"""
    for name, predicate in (
        ("vendor_allowed", "vendorid NOT IN (1, 2)"),
        ("passenger_count_not_zero", "passenger_count = 0"),
        ("trip_distance_not_zero", "trip_distance = 0"),
    )
)

CSV_INFER_SCHEMA = rf"""
WITH declared AS (
    SELECT file_name, generate_subscripts(string_split(line_text, ','), 1)::INT AS column_no,
           unnest(string_split(line_text, ',')) AS column_name
    FROM green_csv_lines WHERE line_no = 1
), cells AS (
    SELECT declared.*, nullif(fields[column_no], '') AS value
    FROM declared LEFT JOIN ({csv_records_sql("green_csv_lines")}) USING (file_name)
)
SELECT file_name, column_no, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(value AS BIGINT)) FILTER (value SIMILAR TO '-?\d+') THEN 'integer'
           WHEN count({cast_text_sql("value", "double")}) + count(*) FILTER (value = 'NaN')
               THEN 'double'
           WHEN count({cast_text_sql("value", "timestamp")}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(value) AS filled
FROM cells GROUP BY file_name, column_no, column_name
"""

_PARSE_FAILURE_CASES = " ".join(
    f"WHEN '{name.lower()}' THEN {cast_text_sql('fields[i]', dtype)} IS NULL"
    for name, dtype in GREEN_CSV_SCHEMA.items()
)

GREEN_CSV_QUARANTINE = f"""
WITH judged AS (
    SELECT *, list_filter(names, lambda name, i:
        fields[i] NOT IN ('', 'NaN') AND CASE lower(name) {_PARSE_FAILURE_CASES} END)[1] AS first_bad
    FROM ({csv_lines_sql("green_csv_lines")})
)
SELECT file_name, line_no,
       CASE WHEN line_text = '' THEN 'empty_line' WHEN line_text = header THEN 'repeated_header'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN first_bad IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', first_bad, NULL) AS bad_column, line_text
FROM judged WHERE reason IS NOT NULL
"""

FACT_ROW_RECONCILIATION = f"""
SELECT service_type, file_month,
       CASE WHEN service_type != 'FHV' AND vendorid IS NULL THEN 'no_vendor'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN service_type = 'FHV' AND year(pickup_datetime) IS DISTINCT FROM 2019
                THEN 'outside_year'
            WHEN a.locationid IS NULL OR b.locationid IS NULL THEN 'missing_zone'
            WHEN a.borough != 'Unknown' AND b.borough != 'Unknown' THEN 'kept'
            ELSE 'unknown_borough' END AS outcome,
       count(*) AS n_records
FROM ({NUMBERED_TRIPS} UNION ALL BY NAME SELECT 'FHV' AS service_type, * FROM fhv_tripdata)
LEFT JOIN zone_lookup a ON pulocationid = a.locationid
LEFT JOIN zone_lookup b ON dolocationid = b.locationid
GROUP BY ALL
"""

DUPLICATE_TRIP_CONFLICTS = f"""
SELECT service_type, vendorid, pickup_datetime, count(*) AS n_records,
       count(DISTINCT content) AS versions, count(DISTINCT file_month) AS deliveries,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (file_month))) AS content FROM ({TAXI_TRIPS}))
WHERE vendorid IS NOT NULL GROUP BY ALL HAVING versions > 1
"""

LATE_DELIVERY_AUDIT = f"""
SELECT service_type, file_month, count(*) AS row_count, count(*) FILTER (lag = 0) AS on_time,
       count(*) FILTER (lag > 0) AS late, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (pickup_datetime IS NULL) AS undated, max(lag)::INT AS max_lag_months,
       count(*) FILTER (dropoff_datetime < pickup_datetime) AS ends_before_start
FROM (SELECT *, date_diff('month', pickup_datetime, file_month) AS lag FROM ({ALL_TRIPS}))
GROUP BY ALL
"""

FARE_TOTAL_RECONCILIATION = f"""
SELECT service_type, file_month, vendorid, count(*) AS trips,
       count(*) FILTER (difference != 0) AS mismatched,
       sum(difference)::DECIMAL(38,9) AS net_difference,
       sum(abs(difference))::DECIMAL(38,9) AS gross_difference
FROM (SELECT *, total_amount::TEXT::DECIMAL(20,2) - coalesce(list_sum([
          fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
          congestion_surcharge]::TEXT[]::DECIMAL(20,2)[]), 0) AS difference
      FROM ({TAXI_TRIPS}) WHERE total_amount IS NOT NULL)
GROUP BY ALL
"""

FHV_CSV_COLUMN_PROFILE = f"""
WITH declared AS (
    SELECT file_name, generate_subscripts(string_split(line_text, ','), 1) AS column_no,
           lower(unnest(string_split(line_text, ','))) AS column_name
    FROM fhv_csv_lines WHERE line_no = 1
), cells AS (
    SELECT column_name, line_no, nullif(fields[column_no], '') AS value
    FROM declared LEFT JOIN ({csv_records_sql("fhv_csv_lines")}) USING (file_name)
)
SELECT column_name, count(line_no) - count(value) AS empty_count, count(value) AS filled_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY column_name
"""
