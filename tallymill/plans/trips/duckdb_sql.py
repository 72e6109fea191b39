"""DuckDB SQL equivalents of the trip queries."""

_VALID_TRIPS_CTE = """
valid AS (
    SELECT *, tpep_pickup_datetime AS pickup FROM taxi_trips
    WHERE isfinite(fare_amount) AND fare_amount > 0 AND year(tpep_pickup_datetime) = 2024
)"""

_TOTAL_DISTANCE_EXPR = (
    "coalesce(sum(trip_distance) FILTER (isfinite(trip_distance)), 0)"
)

TRIP_TOTALS = f"""
WITH {_VALID_TRIPS_CTE}
SELECT count(*) AS trips, coalesce(sum(fare_amount), 0) AS total_fare,
       {_TOTAL_DISTANCE_EXPR} / greatest(count(*), 1) AS avg_distance
FROM valid"""

DAILY_SUMS = f"""
WITH {_VALID_TRIPS_CTE}
SELECT pickup::DATE AS pickup_date, count(*) AS trips, sum(fare_amount) AS total_fare,
       {_TOTAL_DISTANCE_EXPR} AS total_distance
FROM valid GROUP BY 1"""

DAILY_TRIPS_AND_FARE = f"SELECT pickup_date, trips, total_fare FROM ({DAILY_SUMS})"

VALIDATION_OUTCOMES = """
SELECT file_month,
       CASE WHEN fare_amount IS NULL OR NOT isfinite(fare_amount) THEN 'fare_missing'
            WHEN fare_amount <= 0 THEN 'fare_not_positive'
            WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
            WHEN year(tpep_pickup_datetime) <> 2024 THEN 'pickup_outside_year'
            ELSE 'valid' END AS outcome,
       count(*) AS n_rows,
       count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS other_month
FROM taxi_trips GROUP BY 1, 2"""

CLEAN_TRIPS_BY_DAY = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       sum(trip_distance) AS total_distance, sum(total_amount) AS total_charged
FROM taxi_trips
WHERE year(tpep_pickup_datetime) = 2024 AND year(tpep_dropoff_datetime) = 2024
  AND len(list_filter(
      [passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount],
      lambda x: isfinite(x) AND x >= 0)) = 6
GROUP BY 1"""

PAYMENT_MIX = f"""
WITH {_VALID_TRIPS_CTE},
named AS (
    SELECT strftime(pickup, '%Y-%m') AS pickup_month,
           ['card', 'cash', 'no_charge', 'dispute'][payment_type] AS payment,
           count(*) AS trips, sum(fare_amount) AS total_fare
    FROM valid WHERE payment_type BETWEEN 1 AND 4 GROUP BY 1, 2
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share FROM named"""

ZONE_TOP_FARES = f"""
WITH {_VALID_TRIPS_CTE},
kept AS (
    SELECT pulocationid,
           row_number() OVER (PARTITION BY pulocationid ORDER BY fare_amount DESC, pickup)::INT
               AS rank_no,
           fare_amount, tpep_pickup_datetime
    FROM valid WHERE pulocationid IS NOT NULL QUALIFY rank_no <= 5
)
SELECT *, avg(fare_amount) OVER (PARTITION BY pulocationid) AS top5_avg FROM kept"""

FARE_OUTLIERS = f"""
WITH {_VALID_TRIPS_CTE}
SELECT pulocationid, tpep_pickup_datetime, fare_amount,
       avg(fare_amount) OVER w + 2 * stddev_pop(fare_amount) OVER w AS threshold
FROM valid WHERE pulocationid IS NOT NULL
WINDOW w AS (PARTITION BY pulocationid)
QUALIFY fare_amount - threshold > 0.000001"""

_CLIPPING_PASSES = "".join(f""",
pass_{number} AS MATERIALIZED (
    SELECT * FROM pass_{number - 1} WINDOW w AS (PARTITION BY pickup_month)
    QUALIFY miles - (avg(miles) OVER w + 3 * stddev_pop(miles) OVER w) <= 0.000001
)""" for number in range(1, 11))
_ROW_COUNTS_PER_PASS = " UNION ALL ".join(
    f"SELECT pickup_month, count(*) AS n FROM pass_{number} GROUP BY 1"
    for number in range(11)
)

CLIPPED_DISTANCES = f"""
WITH {_VALID_TRIPS_CTE},
pass_0 AS (
    SELECT strftime(pickup, '%Y-%m') AS pickup_month, trip_distance AS miles
    FROM valid WHERE isfinite(trip_distance)
){_CLIPPING_PASSES},
sizes AS (
    SELECT pickup_month, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept,
           max(n) - min(n) AS removed
    FROM ({_ROW_COUNTS_PER_PASS}) GROUP BY 1
)
SELECT sizes.*, avg(miles) AS avg_distance, max(miles) AS max_distance
FROM sizes JOIN pass_10 USING (pickup_month) GROUP BY ALL"""

# Each coefficient is the slope of fare on one predictor's residuals after partialling out the other.
FARE_MODEL = f"""
WITH {_VALID_TRIPS_CTE},
training AS (
    SELECT fare_amount AS fare, trip_distance AS miles,
           date_diff('microsecond', pickup, tpep_dropoff_datetime) / 60e6 AS mins
    FROM valid WHERE miles > 0 AND miles <= 100 AND mins > 0 AND mins <= 180
),
partialled AS (
    SELECT *, miles - mins * regr_slope(miles, mins) OVER () AS own_miles,
           mins - miles * regr_slope(mins, miles) OVER () AS own_mins
    FROM training
),
fitted AS (
    SELECT regr_slope(fare, own_miles) OVER () AS per_mile,
           regr_slope(fare, own_mins) OVER () AS per_minute,
           fare - per_mile * miles - per_minute * mins AS rest
    FROM partialled
)
SELECT count(*) AS trips, avg(rest) AS intercept, min(per_mile) AS per_mile,
       min(per_minute) AS per_minute, stddev_pop(rest) AS rmse
FROM fitted"""
