"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import profiling
from tallymill.operators.correlation import correlation_matrix
from tallymill.operators.ranking import head_and_tail
from tallymill.sources.tables import read_table

# Trip columns that hold numeric measures rather than categorical codes.
TRIP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)


def profile_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five orders by id.

    ``table_end`` is ``head`` or ``tail``, and ``row_no`` is ascending within each. This does not
    require a full sort of the table.
    """
    return head_and_tail(read_table(spark, data_dir, "trade_orders"), "order_id")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in ``app_reviews``."""
    return profiling.summarize_columns(read_table(spark, data_dir, "app_reviews"))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``lineitem`` column's non-null count, mean, stddev, exact quartiles and range.

    Statistics are null for non-numeric columns. Empty strings, NaN and infinite values count as
    missing.
    """
    return profiling.describe(read_table(spark, data_dir, "lineitem"))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each distinct value of each supplier column."""
    return profiling.count_column_values(read_table(spark, data_dir, "trade_suppliers"))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per tweet column, to reveal constant columns and duplicate ids.

    Columns: ``column_name``, ``n_distinct``, ``n_null``, ``is_constant``, ``only_value``. Counts
    are exact, and an empty string counts as a value.
    """
    return profiling.distinct_counts(read_table(spark, data_dir, "tweets"))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes (pickup zone to drop-off zone) by trip count.

    Each observed pair of zones has its trip count ``n`` and its ``rank_no``. Rows where either
    zone is null are excluded.
    """
    return profiling.value_counts(
        _read_trips(spark, data_dir), ["pulocationid", "dolocationid"]
    )


def profile_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trips by passenger count and payment type.

    The columns ``payment_0`` to ``payment_4`` and ``payment_other`` always exist, with zero in
    empty cells.
    """
    column_names = {code: f"payment_{code}" for code in range(5)}
    trips = _read_trips(spark, data_dir)
    return profiling.crosstab(
        trips, "passenger_count", "payment_type", column_names, "payment_other"
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each trip measure.

    Columns: ``column_name``, ``bin_no``, ``n``, ``lower_edge``, ``upper_edge``. Outliers are kept
    deliberately, since the resulting empty bins make them visible.
    """
    return profiling.histograms(_read_trips(spark, data_dir), TRIP_MEASURES)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the trip measures.

    Columns: ``column_a``, ``column_b``, ``n``, ``r``. Each pair uses the ``n`` rows in which both
    values are finite (pairwise deletion), so missing values in other columns do not affect it.
    """
    return correlation_matrix(_read_trips(spark, data_dir), TRIP_MEASURES)


def profile_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in 0.5-mile by $2 grid cells, as a scalable alternative to a scatter plot."""
    cell_sizes = {"trip_distance": 0.5, "fare_amount": 2}
    cell_counts = profiling.grid_density(_read_trips(spark, data_dir), cell_sizes)
    return cell_counts.toDF("distance_cell", "fare_cell", "n")


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")
