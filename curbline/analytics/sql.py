"""What each exact report returns, stated independently in DuckDB SQL. Tests compare the two."""

from curbline.plans.sql import FACT_TRIPS, MONTHLY_ZONE_REVENUE, PAYMENT_DESCRIPTION
from curbline.schemas import FHV_CSV_SCHEMA
from curbline.sources.sql import ALL_TRIPS, KNOWN_ZONES, TAXI_TRIPS

_GREEN = f"SELECT * FROM ({TAXI_TRIPS}) WHERE service_type = 'Green'"
_TRIPS_WITH_DURATION = f"""
SELECT * FROM ({ALL_TRIPS})
WHERE seconds > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
"""
_BASE_CODES = """
SELECT *, nullif(upper(trim(dispatching_base_num, ' ')), '') AS base,
       upper(trim(affiliated_base_number, ' ')) AS affiliate
FROM fhv_tripdata
"""

STRAY_MONTH_TRIPS = """
FROM green_tripdata
WHERE strftime(lpep_pickup_datetime, '%d') = '18'
  AND month(lpep_pickup_datetime) != month(file_month)
"""

SAME_DAY_TRIP_COUNT = f"""
SELECT count(*) FILTER (day(pickup_datetime) = 18 AND day(dropoff_datetime) = 18) AS trips
FROM ({_GREEN})
"""

LONGEST_DISTANCE_DAY = f"""
SELECT pickup_datetime::DATE AS pickup_day, trip_distance
FROM ({_GREEN}) QUALIFY trip_distance = max(trip_distance) OVER ()
"""

BOROUGH_REVENUE = f"""
SELECT borough, sum(total_amount::DECIMAL(38,9)) AS sum_total,
       row_number() OVER (ORDER BY sum_total DESC, borough)::INT AS place
FROM ({_GREEN}) LEFT JOIN zone_lookup ON pulocationid = locationid
WHERE day(pickup_datetime) = 18 GROUP BY borough
"""

BOROUGHS_OVER_THRESHOLD = f"""
SELECT service_type, year(pickup_datetime)::INT AS pickup_year, borough,
       sum(total_amount::DECIMAL(38,9)) AS sum_total
FROM ({TAXI_TRIPS}) JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
WHERE pickup_datetime IS NOT NULL GROUP BY ALL HAVING sum_total > 50000
"""

MAX_TIP_BY_DROPOFF = f"""
SELECT zone AS dropoff_zone, max(tip_amount) AS max_tip,
       row_number() OVER (ORDER BY max_tip DESC, zone)::INT AS place
FROM ({_GREEN}) LEFT JOIN zone_lookup ON dolocationid = locationid
WHERE pulocationid IN (SELECT locationid FROM zone_lookup WHERE zone = 'Larkmoor Quay')
GROUP BY zone
"""

ZERO_FARE_COUNT = (
    "SELECT count(*) FILTER (fare_amount = 0) AS zero_fares FROM green_tripdata"
)

PICKUP_LOCATIONS_IN_RANGE = f"""
SELECT DISTINCT pulocationid FROM ({_GREEN}) WHERE strftime(pickup_datetime, '%Y-%m') = '2022-06'
"""

TRIPS_ON_DATE = """
SELECT DATE '2019-10-15' AS pickup_date, count(*) AS trips
FROM fhv_tripdata WHERE pickup_datetime::DATE = DATE '2019-10-15'
"""

LONGEST_FHV_TRIPS = f"""
SELECT row_number() OVER (ORDER BY seconds DESC, {", ".join(FHV_CSV_SCHEMA)})::INT AS place,
       {", ".join(FHV_CSV_SCHEMA)}, seconds AS duration_seconds,
       date_sub('hour', pickup_datetime, dropoff_datetime) AS duration_hours
FROM ({ALL_TRIPS}) WHERE service_type = 'FHV' AND seconds IS NOT NULL QUALIFY place <= 10
"""

LEAST_FREQUENT_ZONE = """
SELECT zone AS pickup_zone, count(*) AS trips_num
FROM fhv_tripdata LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY zone QUALIFY row_number() OVER (ORDER BY trips_num, zone) = 1
"""

DAILY_LONGEST_TRIP = f"""
SELECT DISTINCT ON (service_type, pickup_day)
       service_type, pickup_datetime::DATE AS pickup_day, pickup_datetime, trip_distance,
       (SELECT zone FROM zone_lookup WHERE locationid = pulocationid) AS pickup_zone,
       (SELECT zone FROM zone_lookup WHERE locationid = dolocationid) AS dropoff_zone
FROM ({TAXI_TRIPS}) WHERE pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL
ORDER BY trip_distance DESC, pickup_datetime, pulocationid, dolocationid
"""

PAYMENT_MIX_BY_MONTH = f"""
WITH labelled AS (
    SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month,
           count(*) OVER (PARTITION BY service_type, trip_month) AS in_month
    FROM ({TAXI_TRIPS}) WHERE pickup_datetime IS NOT NULL
)
SELECT service_type, trip_month, {PAYMENT_DESCRIPTION} AS payment_type_description,
       count(*) AS trips, count(*) / max(in_month) AS trip_share,
       sum(tip_amount::DECIMAL(38,9)) AS tip_total
FROM labelled GROUP BY ALL
"""

ZONE_REVENUE_GROWTH = f"""
WITH months AS (
    SELECT revenue_zone, service_type, revenue_month, revenue_monthly_total_amount AS revenue
    FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month IS NOT NULL
)
SELECT this.*, (this.revenue - m.revenue) / m.revenue AS month_growth,
       (this.revenue - y.revenue) / y.revenue AS year_growth
FROM months this
LEFT JOIN months m ON m.revenue_zone IS NOT DISTINCT FROM this.revenue_zone AND m.revenue > 0
    AND m.service_type = this.service_type
    AND m.revenue_month + INTERVAL 1 MONTH = this.revenue_month
LEFT JOIN months y ON y.revenue_zone IS NOT DISTINCT FROM this.revenue_zone AND y.revenue > 0
    AND y.service_type = this.service_type
    AND y.revenue_month + INTERVAL 1 YEAR = this.revenue_month
"""

ZONE_SERVICE_SHARE = f"""
SELECT locationid, borough, zone,
       count(*) FILTER (service_type = 'Green') AS green_trips,
       count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
       count(*) FILTER (service_type = 'FHV') AS fhv_trips,
       avg((service_type = 'FHV')::INT) AS fhv_share,
       CASE WHEN fhv_share IS NULL THEN NULL
            WHEN fhv_trips >= green_trips AND fhv_trips >= yellow_trips THEN 'FHV'
            WHEN green_trips >= yellow_trips THEN 'Green' ELSE 'Yellow' END AS leading_service
FROM zone_lookup
LEFT JOIN (FROM ({ALL_TRIPS}) WHERE year(pickup_datetime) = 2019) ON pulocationid = locationid
GROUP BY locationid, borough, zone
"""

HOURLY_DEMAND_PROFILE = f"""
WITH counts AS (
    SELECT service_type, borough, isodow(pickup_datetime) AS weekday_no,
           hour(pickup_datetime) AS hour_no, count(*) AS n
    FROM ({ALL_TRIPS}) JOIN ({KNOWN_ZONES}) ON pulocationid = locationid
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), totals AS (SELECT service_type, borough, sum(n) AS total FROM counts GROUP BY ALL),
days AS (SELECT *, unnest(range(1, 8))::INT AS weekday_no FROM totals),
slots AS (SELECT *, unnest(range(24))::INT AS hour_no FROM days)
SELECT slots.* EXCLUDE (total), coalesce(n, 0) AS trips, trips / total AS trip_share
FROM slots LEFT JOIN counts USING (service_type, borough, weekday_no, hour_no)
"""

ROLLING_DAILY_TRIPS = f"""
WITH calendar AS (
    SELECT locationid, DATE '2019-01-01' + unnest(range(731))::INT AS pickup_day FROM zone_lookup
), spread AS (
    SELECT pulocationid AS locationid, pickup_datetime::DATE + later AS pickup_day, later
    FROM (SELECT *, unnest(range(7))::INT AS later FROM ({TAXI_TRIPS}))
)
SELECT locationid, pickup_day, count(*) FILTER (later = 0) AS trips, count(later) / 7 AS mean_7_days
FROM calendar LEFT JOIN spread USING (locationid, pickup_day) GROUP BY ALL
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH used AS (FROM ({ALL_TRIPS}) WHERE seconds BETWEEN 1 AND 86400),
events AS (
    SELECT service_type, pickup_datetime AS instant, 1 AS step FROM used
    UNION ALL SELECT service_type, dropoff_datetime, -1 FROM used
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service_type ORDER BY instant)::BIGINT AS level
    FROM events
)
SELECT DISTINCT ON (service_type, pickup_day)
       service_type, instant::DATE AS pickup_day, level AS peak_trips, instant AS peak_at
FROM levels WHERE step = 1 ORDER BY level DESC, instant
"""

TOP_ROUTES_PER_BOROUGH = f"""
SELECT service_type, pickup_borough,
       row_number() OVER (PARTITION BY service_type, pickup_borough
           ORDER BY count(*) DESC, pickup_locationid, dropoff_locationid)::INT AS place,
       pickup_locationid, dropoff_locationid, count(*) AS trips
FROM ({FACT_TRIPS})
GROUP BY service_type, pickup_borough, pickup_locationid, dropoff_locationid QUALIFY place <= 5
"""

ROUTE_DURATION_PERCENTILES = f"""
WITH ranked AS (
    SELECT *, 100 * count(*) OVER (route ORDER BY seconds) AS reached, count(*) OVER route AS n
    FROM ({_TRIPS_WITH_DURATION}) WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT pulocationid, dolocationid, count(*) AS trips,
       min(seconds) FILTER (reached >= 50 * n) AS p50_seconds,
       min(seconds) FILTER (reached >= 90 * n) AS p90_seconds,
       min(seconds) FILTER (reached >= 99 * n) AS p99_seconds
FROM ranked GROUP BY ALL
"""

TRIP_DURATION_OUTLIERS = f"""
SELECT service_type, pickup_datetime, pulocationid, dolocationid, seconds AS duration_seconds,
       count(*) OVER route AS route_trips, avg(seconds) OVER route AS route_mean_seconds
FROM ({_TRIPS_WITH_DURATION}) WHERE service_type != 'FHV'
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY seconds * route_trips >= 10 * sum(seconds) OVER route
"""

FHV_BASE_ACTIVITY = f"""
SELECT base, date_trunc('month', pickup_datetime)::TIMESTAMP AS trip_month, count(*) AS trips,
       count(*) FILTER (try_cast(sr_flag AS DOUBLE) = 1) AS shared_trips,
       count(*) FILTER (affiliate SIMILAR TO 'B[0-9]+' AND affiliate != base) AS other_base_trips,
       count(DISTINCT pulocationid) AS pickup_locations,
       count(DISTINCT pickup_datetime::DATE) AS active_days
FROM ({_BASE_CODES}) WHERE base IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL
"""

BASE_AFFILIATION_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT base AS a, affiliate AS b FROM ({_BASE_CODES})
    UNION SELECT affiliate, base FROM ({_BASE_CODES})
), reach AS (
    SELECT a AS base, a AS other FROM links WHERE a SIMILAR TO 'B[0-9]+'
    UNION SELECT base, b FROM reach JOIN links ON other = a WHERE b SIMILAR TO 'B[0-9]+'
)
SELECT base, min(other) AS group_base, count(DISTINCT other) AS group_size FROM reach GROUP BY base
"""

SQUARE_ROOT_SERIES = """
SELECT series_limit, sum(sqrt(n)) AS root_sum, sqrt(series_limit) AS last_root
FROM (SELECT series_limit, unnest(generate_series(1, series_limit)) AS n
      FROM (SELECT DISTINCT unnest([5, 13, count(*)]) AS series_limit FROM yellow_tripdata))
GROUP BY series_limit
"""
