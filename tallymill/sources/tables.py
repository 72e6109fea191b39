"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "taxi_trips": """
        file_month string, vendorid bigint, tpep_pickup_datetime timestamp_ntz,
        tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double,
        ratecodeid bigint, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint,
        payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double,
        tolls_amount double, improvement_surcharge double, total_amount double,
        congestion_surcharge double, airport_fee double""",
    "tweets": """
        tweet_id bigint, polarity int, posted string, query_flag string, user_name string,
        tweet_text string""",
    "app_reviews": """
        review_id bigint, app_id bigint, review string, score int, app_version string,
        reviewed_at timestamp_ntz""",
    "topic_tweets": "tweet_id bigint, polarity int, tweet_text string",
    "prose_reviews": "review_id bigint, review string, reviewed_at timestamp_ntz",
    "stop_words": "word string, list_name string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "gdp_source_files": """
        file_id bigint, dataset_id bigint, file_kind string, saved_at timestamp_ntz,
        http_status int, body string""",
    "gdp_current": "dataset_id bigint, row_idx int, country string, gdp_usd_billion double",
    "gdp_past": "dataset_id bigint, country string, period_key string, gdp_usd_billion double",
    "region_members": "dataset_id bigint, region_name string, country string",
    "run_log": "line_id bigint, dataset_id bigint, log_line string",
    "trade_customers": """
        customer_id bigint, customer_name string, contact_name string, address string,
        city string, postal_code string, country string""",
    "trade_suppliers": """
        supplier_id bigint, supplier_name string, contact_name string, address string,
        city string, postal_code string, country string, phone string""",
    "trade_orders": """
        order_id bigint, customer_id bigint, employee_id bigint, order_date timestamp_ntz,
        shipper_id bigint""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return ``<data_dir>/<table_name>.parquet``, which may be a file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_table_schema(
        spark, get_table_path(data_dir, table_name), table_name
    )


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet from any path using the schema of the given input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small lookup DataFrame from in-memory rows.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and
    does not start a Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
