"""DuckDB SQL equivalents of the profiling queries."""

from tallymill.plans.profiles.queries import TRIP_MEASURES
from tallymill.sources.tables import SCHEMAS


def _parse_schema_columns(table_name: str) -> list[list[str]]:
    return [column.split() for column in SCHEMAS[table_name].split(",")]


def build_column_statistics_sql(table_name: str) -> str:
    """Build SQL for the non-null count and summary statistics of each column in an input table."""
    selects = []
    for column_no, (name, data_type) in enumerate(
        _parse_schema_columns(table_name), start=1
    ):
        is_numeric = data_type in ("int", "bigint", "double")
        value_expr = (
            f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END"
            if is_numeric
            else "NULL"
        )
        non_null_expr = "x" if is_numeric else f"nullif({name}::VARCHAR, '')"
        selects.append(f"""
SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
       count(*) AS n_rows, count({non_null_expr}) AS non_null, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT *, ({value_expr})::DOUBLE AS x FROM {table_name})""")
    return " UNION ALL ".join(selects)


ORDER_LINE_STATISTICS = build_column_statistics_sql("lineitem")

REVIEW_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
       count(*) AS n_rows, count({name}) AS non_null
FROM app_reviews"""
    for column_no, (name, data_type) in enumerate(
        _parse_schema_columns("app_reviews"), start=1
    )
)

SUPPLIER_VALUES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n
FROM trade_suppliers GROUP BY 2"""
    for name, _ in _parse_schema_columns("trade_suppliers")
)

DISTINCT_COUNTS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct,
       count(*) - count({name}) AS n_null, n_distinct = 1 AS is_constant,
       CASE WHEN is_constant THEN min({name})::VARCHAR END AS only_value
FROM tweets""" for name, _ in _parse_schema_columns("tweets"))

HEAD_AND_TAIL = """
SELECT 'head' AS table_end, row_number() OVER (ORDER BY order_id)::INT AS row_no, *
FROM (SELECT * FROM trade_orders ORDER BY order_id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY order_id)::INT, *
FROM (SELECT * FROM trade_orders ORDER BY order_id DESC LIMIT 5)"""

ROUTE_COUNTS = """
SELECT pulocationid, dolocationid, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid) AS rank_no
FROM taxi_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2"""

PASSENGERS_BY_PAYMENT = """
SELECT passenger_count,
       count(*) FILTER (payment_type = 0) AS payment_0,
       count(*) FILTER (payment_type = 1) AS payment_1,
       count(*) FILTER (payment_type = 2) AS payment_2,
       count(*) FILTER (payment_type = 3) AS payment_3,
       count(*) FILTER (payment_type = 4) AS payment_4,
       count(*) FILTER (payment_type NOT BETWEEN 0 AND 4) AS payment_other
FROM taxi_trips WHERE passenger_count IS NOT NULL AND payment_type IS NOT NULL GROUP BY 1"""

_MEASURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM taxi_trips WHERE isfinite(x)"
    for name in TRIP_MEASURES
)

HISTOGRAMS = f"""
WITH measured AS ({_MEASURE_VALUES}),
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM measured GROUP BY 1),
counted AS (
    SELECT column_name,
           CASE WHEN lo = hi THEN 1 ELSE least(10, 1 + floor((x - lo) / (hi - lo) * 10)) END::INT
               AS bin_no,
           count(*) AS n
    FROM measured JOIN ranges USING (column_name) GROUP BY 1, 2
),
bins AS (
    SELECT *, unnest(generate_series(1, CASE WHEN lo = hi THEN 1 ELSE 10 END))::INT AS bin_no
    FROM ranges
)
SELECT column_name, bin_no, coalesce(n, 0) AS n, lo + (hi - lo) * (bin_no - 1) / 10 AS lower_edge,
       lo + (hi - lo) * bin_no / 10 AS upper_edge
FROM bins LEFT JOIN counted USING (column_name, bin_no)"""

CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
FROM taxi_trips WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a in TRIP_MEASURES
    for b in TRIP_MEASURES
)

DISTANCE_FARE_DENSITY = """
SELECT floor(trip_distance / 0.5)::BIGINT AS distance_cell,
       floor(fare_amount / 2)::BIGINT AS fare_cell, count(*) AS n
FROM taxi_trips WHERE abs(trip_distance) < 1e15 AND abs(fare_amount) < 1e15 GROUP BY 1, 2"""
