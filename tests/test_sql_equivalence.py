"""Compare every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tallymill.plans.gdp import duckdb_sql as gdp_sql
from tallymill.plans.gdp import queries as gdp
from tallymill.plans.profiles import duckdb_sql as profiles_sql
from tallymill.plans.profiles import queries as profiles
from tallymill.plans.reviews import duckdb_sql as reviews_sql
from tallymill.plans.reviews import queries as reviews
from tallymill.plans.runlog import duckdb_sql as runlog_sql
from tallymill.plans.runlog import queries as runlog
from tallymill.plans.trade import duckdb_sql as trade_sql
from tallymill.plans.trade import queries as trade
from tallymill.plans.trips import duckdb_sql as trips_sql
from tallymill.plans.trips import queries as trips
from tallymill.plans.tweets import duckdb_sql as tweets_sql
from tallymill.plans.tweets import queries as tweets
from tallymill.plans.words import duckdb_sql as words_sql
from tallymill.plans.words import queries as words
from tallymill.session import session_settings
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    trips.trip_metrics_job: trips_sql.DAILY_TRIPS_AND_FARE,
    trips.trip_totals: trips_sql.TRIP_TOTALS,
    trips.trip_daily_metrics: trips_sql.DAILY_SUMS,
    trips.trip_validation_report: trips_sql.VALIDATION_OUTCOMES,
    trips.trip_clean_by_day: trips_sql.CLEAN_TRIPS_BY_DAY,
    trips.trip_payment_mix: trips_sql.PAYMENT_MIX,
    trips.trip_zone_top5_fares: trips_sql.ZONE_TOP_FARES,
    trips.trip_fare_outliers: trips_sql.FARE_OUTLIERS,
    trips.trip_distance_sigma_clipping: trips_sql.CLIPPED_DISTANCES,
    trips.trip_fare_model: trips_sql.FARE_MODEL,
    gdp.gdp_staged_rows: gdp_sql.STAGED_ROWS,
    gdp.gdp_staged_nested: gdp_sql.NESTED_STAGED_ROWS,
    gdp.gdp_transform_staged: gdp_sql.CLEAN_STAGED_ROWS,
    gdp.gdp_staged_load_job: gdp_sql.CURRENT_WITH_LATEST_EXTRACTS,
    gdp.gdp_api_values: gdp_sql.API_VALUES,
    gdp.gdp_api_report_job: gdp_sql.API_YEAR_REPORT,
    gdp.gdp_archive_job: gdp_sql.ARCHIVED_HISTORY,
    gdp.gdp_backfill_job: gdp_sql.BACKFILLED_YEAR,
    gdp.gdp_history_add_missing: gdp_sql.PERIOD_WITH_MISSING_COUNTRIES,
    gdp.gdp_history_wide: gdp_sql.WIDE_HISTORY,
    gdp.gdp_period_catalog: gdp_sql.PERIOD_CATALOG,
    gdp.gdp_release_changes: gdp_sql.RELEASE_CHANGES,
    gdp.gdp_over_100_report: gdp_sql.LARGE_ECONOMIES,
    gdp.region_top5_countries: gdp_sql.REGION_TOP_ECONOMIES,
    gdp.region_top5_average: gdp_sql.REGION_AVERAGES,
    gdp.region_member_lists: gdp_sql.REGION_MEMBER_LISTS,
    gdp.region_unmatched_names: gdp_sql.UNMATCHED_NAMES,
    runlog.run_log_parse: runlog_sql.PARSED_LINES,
    runlog.run_log_freshness: runlog_sql.FRESHNESS,
    runlog.run_log_restart_points: runlog_sql.RESTART_POINTS,
    runlog.run_log_step_durations: runlog_sql.STEP_DURATIONS,
    tweets.tweet_exclusive_terms_job: tweets_sql.EXCLUSIVE_TOP_TERMS,
    tweets.tweet_csv_ingest: tweets_sql.TYPED_TWEETS,
    tweets.tweet_remove_stop_words: tweets_sql.TEXTS_WITHOUT_STOP_WORDS,
    tweets.tweet_clean_text: tweets_sql.CLEAN_TEXTS,
    tweets.tweet_emoticons: tweets_sql.EMOTICONS,
    tweets.tweet_term_weights: tweets_sql.TERM_WEIGHTS,
    tweets.tweet_top_terms: tweets_sql.TOP_TERMS,
    tweets.tweet_term_contrast: tweets_sql.SHARED_TERM_COMPARISON,
    tweets.tweet_term_lookup: tweets_sql.SELECTED_TERM_STATS,
    tweets.tweet_gap_statistics: tweets_sql.GAP_STATISTICS,
    tweets.tweet_terms_by_count_gap: tweets_sql.TOP_TERMS_BY_COUNT_GAP,
    tweets.custom_text_function: tweets_sql.COLLAPSED_REPEATED_CHARS,
    tweets.tweet_mentions: tweets_sql.MENTIONS,
    tweets.custom_map_reduce: tweets_sql.HASHTAG_STATISTICS,
    reviews.review_quota_sample: reviews_sql.QUOTA_SAMPLE,
    reviews.review_filter_tokens: reviews_sql.FILTERED_TOKENS,
    reviews.review_sentiment_by_version: reviews_sql.SENTIMENT_BY_VERSION,
    words.word_count: words_sql.WORD_COUNTS,
    profiles.profile_head_tail: profiles_sql.HEAD_AND_TAIL,
    profiles.profile_columns: profiles_sql.REVIEW_COLUMNS,
    profiles.profile_describe: profiles_sql.ORDER_LINE_STATISTICS,
    profiles.profile_distinct_values: profiles_sql.SUPPLIER_VALUES,
    profiles.profile_distinct_counts: profiles_sql.DISTINCT_COUNTS,
    profiles.profile_value_counts: profiles_sql.ROUTE_COUNTS,
    profiles.profile_crosstab: profiles_sql.PASSENGERS_BY_PAYMENT,
    profiles.profile_histograms: profiles_sql.HISTOGRAMS,
    profiles.profile_correlations: profiles_sql.CORRELATIONS,
    profiles.profile_pair_density: profiles_sql.DISTANCE_FARE_DENSITY,
    trade.trade_load_job: trade_sql.LOADED_COLUMNS,
    trade.constraint_report: trade_sql.CONSTRAINT_VIOLATIONS,
    trade.customer_maintenance_job: trade_sql.CUSTOMERS_AFTER_CHANGES,
    trade.customer_search: trade_sql.CUSTOMER_SEARCH_RESULTS,
    trade.customers_named_like: trade_sql.CUSTOMERS_NAMED_LIKE,
    trade.business_partners: trade_sql.BUSINESS_PARTNERS,
    trade.home_market_places: trade_sql.HOME_MARKET_LOCATIONS,
    trade.customer_city_view: trade_sql.LUNMERE_CUSTOMERS,
    trade.customer_country_copy: trade_sql.VELDORIA_CUSTOMERS,
    trade.customer_address_list: trade_sql.MAILING_LIST,
    trade.customer_city_peers: trade_sql.CITY_PEERS,
    trade.trade_cities_sorted: trade_sql.CITIES_IN_DICTIONARY_ORDER,
    trade.customers_per_country: trade_sql.COUNTRY_RANKING,
    trade.customer_orders_outer: trade_sql.CUSTOMER_ORDERS_FULL_JOIN,
    trade.customer_orders_inner: trade_sql.CUSTOMER_ORDERS_INNER_JOIN,
    trade.customer_orders_left: trade_sql.CUSTOMER_ORDERS_LEFT_JOIN,
    trade.customer_orders_right: trade_sql.CUSTOMER_ORDERS_RIGHT_JOIN,
    trade.orders_per_month_and_shipper: trade_sql.ORDERS_BY_MONTH_AND_SHIPPER,
    trade.customers_without_orders: trade_sql.CUSTOMERS_WITHOUT_ORDERS,
    trade.orders_per_customer_name: trade_sql.ORDERS_BY_NAME,
    trade.product_price_summary: trade_sql.PRICE_SUMMARY,
    trade.product_price_list: trade_sql.PRICE_LIST,
    trade.suppliers_with_cheap_products: trade_sql.SUPPLIERS_OF_CHEAP_PRODUCTS,
    trade.products_by_order_quantity: trade_sql.PRODUCTS_ORDERED_IN_TENS,
    trade.order_line_labels: trade_sql.LABELLED_ORDER_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


# Deliberately far from the usual config: no automatic broadcast joins, no AQE, tiny Arrow batches.
NON_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": "3",
}

# Queries with custom partitioning, size measurement or batching logic.
PARTITION_AWARE_QUERIES = [
    trips.trip_daily_metrics,
    gdp.gdp_backfill_job,
    runlog.run_log_step_durations,
    tweets.tweet_term_contrast,
    tweets.custom_map_reduce,
    profiles.profile_describe,
    profiles.profile_correlations,
    trade.customer_address_list,
    trade.customer_maintenance_job,
]


@pytest.mark.parametrize(
    "query", PARTITION_AWARE_QUERIES, ids=lambda query: query.__name__
)
def test_result_is_independent_of_session_config(spark, small_data_dir, query):
    with session_settings(spark, NON_DEFAULT_CONF):
        assert_matches_sql(
            query(spark, small_data_dir), SQL_BY_QUERY[query], small_data_dir
        )
