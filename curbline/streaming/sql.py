"""Batch DuckDB SQL equivalents of the streaming queries, used as reference results in tests."""

from curbline.ingest.sql import LATEST_PEOPLE
from curbline.schemas import FEED_SCHEMA
from curbline.sources.sql import (
    DECODED_MESSAGES,
    GREEN_CSV_TRIPS,
    KNOWN_ZONES,
    finite_columns_sql,
    cast_text_sql,
)

_TIME_AND_LOCATION_COLUMNS = (
    "lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid"
)

STREAM_PARSE_TRIPS = f"""
SELECT topic, msg_partition, msg_offset, {_TIME_AND_LOCATION_COLUMNS},
       passenger_count, trip_distance, tip_amount
FROM ({DECODED_MESSAGES})
"""

STREAM_DEAD_LETTERS = f"""
SELECT topic, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL OR msg_value = '' THEN 'no_value'
            WHEN body IS NULL THEN 'not_json'
            WHEN lpep_pickup_datetime || lpep_dropoff_datetime || (body ->> 'PULocationID')
                 || (body ->> 'DOLocationID') IS NULL THEN 'missing_field'
            WHEN {cast_text_sql("lpep_pickup_datetime", "timestamp")} IS NULL
              OR {cast_text_sql("lpep_dropoff_datetime", "timestamp")} IS NULL THEN 'bad_time'
            WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'bad_location' END AS reason,
       octet_length(msg_value)::INT AS value_bytes
FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL
"""

STREAM_DEDUP_MESSAGES = f"""
SELECT DISTINCT ON (msg_value) {_TIME_AND_LOCATION_COLUMNS},
       nullif(passenger_count, 'NaN') AS passenger_count,
       nullif(trip_distance, 'NaN') AS trip_distance, nullif(tip_amount, 'NaN') AS tip_amount
FROM ({DECODED_MESSAGES}) WHERE body IS NOT NULL
"""

STREAM_POPULAR_DESTINATIONS = f"""
SELECT dolocationid, count(*) AS total_count,
       row_number() OVER (ORDER BY total_count DESC, dolocationid)::INT AS place
FROM ({DECODED_MESSAGES}) GROUP BY dolocationid
"""

STREAM_DESTINATION_WINDOWS = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, msg_timestamp) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end, dolocationid, count(*) AS total_count
FROM ({DECODED_MESSAGES}) GROUP BY window_start, dolocationid
"""

STREAM_FEED_TO_TABLE = "FROM yellow_feed"

STREAM_ZONE_PAIR_STATS = """
SELECT a.zone AS pickup_zone, b.zone AS dropoff_zone, min(seconds) AS min_trip_seconds,
       max(seconds) AS max_trip_seconds, avg(seconds) AS avg_trip_seconds, count(*) AS count_trips
FROM (SELECT *, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds
      FROM yellow_feed)
JOIN zone_lookup a ON pulocationid = a.locationid JOIN zone_lookup b ON dolocationid = b.locationid
GROUP BY ALL
"""

STREAM_SLOWEST_ZONE_PAIR = f"""
FROM ({STREAM_ZONE_PAIR_STATS}) WHERE avg_trip_seconds IS NOT NULL
ORDER BY avg_trip_seconds DESC, pickup_zone, dropoff_zone LIMIT 1
"""

STREAM_DURATION_ANOMALIES = f"""
FROM ({STREAM_ZONE_PAIR_STATS})
WHERE avg_trip_seconds > 0 AND max_trip_seconds >= 10 * avg_trip_seconds
"""

STREAM_LATEST_DROPOFF_ZONES = """
SELECT zone AS taxi_zone, tpep_dropoff_datetime AS latest_dropoff_time
FROM (FROM yellow_feed QUALIFY tpep_dropoff_datetime = max(tpep_dropoff_datetime) OVER ())
JOIN zone_lookup ON dolocationid = locationid
"""

STREAM_BUSIEST_ZONES = """
SELECT zone AS pickup_zone, count(*) AS count_trips,
       row_number() OVER (ORDER BY count_trips DESC, zone)::INT AS place
FROM (FROM yellow_feed
      QUALIFY tpep_pickup_datetime + INTERVAL 17 HOURS > max(tpep_pickup_datetime) OVER ())
JOIN zone_lookup ON pulocationid = locationid GROUP BY zone
"""

STREAM_DROPOFF_WINDOWS_LATE_DATA = """
SELECT time_bucket(INTERVAL 5 MINUTES, tpep_dropoff_datetime) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end, dolocationid, count(*) AS trips
FROM yellow_feed
WHERE epoch_us(received_at) - epoch_us(tpep_dropoff_datetime) BETWEEN 0 AND 1800000000
GROUP BY window_start, dolocationid
"""

STREAM_SLIDING_BOROUGH_PICKUPS = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, borough, count(*) AS trips,
       sum(coalesce(passenger_count, 0))::BIGINT AS passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM yellow_feed)
JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY window_start, borough
"""

STREAM_HOURLY_ZONE_REVENUE = f"""
WITH survivors AS (
    SELECT DISTINCT ON (vendorid, tpep_pickup_datetime) *
    FROM (SELECT {finite_columns_sql(FEED_SCHEMA)} FROM yellow_feed)
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL ORDER BY {", ".join(FEED_SCHEMA)}
)
SELECT zone AS revenue_zone, date_trunc('hour', tpep_pickup_datetime) AS revenue_hour,
       count(*) AS trips, sum(total_amount::DECIMAL(38,9)) AS revenue
FROM survivors JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
WHERE dolocationid IN (SELECT locationid FROM ({KNOWN_ZONES})) GROUP BY ALL
"""

STREAM_ZONE_BUSY_SPELLS = """
WITH pickups AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) AS gap
    FROM yellow_feed WHERE pulocationid IS NOT NULL AND pickup IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES)
              OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
    FROM pickups
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY pulocationid, spell
"""

STREAM_PEOPLE_UPSERTS = LATEST_PEOPLE

PUBLISH_TRIP_MESSAGES = f"""
SELECT 'green-trips' AS topic, to_json(sent)::TEXT AS message_text,
       sent.* RENAME (PULocationID AS pulocationid, DOLocationID AS dolocationid)
FROM (SELECT lpep_pickup_datetime::TEXT AS lpep_pickup_datetime,
             lpep_dropoff_datetime::TEXT AS lpep_dropoff_datetime,
             pulocationid::INT AS PULocationID, dolocationid::INT AS DOLocationID,
             passenger_count::DOUBLE AS passenger_count, trip_distance, tip_amount
      FROM ({GREEN_CSV_TRIPS})) sent
"""

CSV_TO_LIVE_RANKING = f"""
WITH trips AS (
    SELECT regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}') AS month, dolocationid::INT AS zone
    FROM ({GREEN_CSV_TRIPS}) WHERE month != ''
)
SELECT delivery_month, zone AS dolocationid, count(*) AS total_count,
       row_number() OVER (PARTITION BY delivery_month ORDER BY total_count DESC, zone)::INT AS place
FROM (SELECT DISTINCT month AS delivery_month FROM trips) JOIN trips ON month <= delivery_month
GROUP BY delivery_month, zone
"""
