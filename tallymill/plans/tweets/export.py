"""Read and write tweet exports: headerless CSV in the column order of the ``tweets`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif
from pyspark.sql.types import StructType

from tallymill.functions.sentiment import polarity_sentiment
from tallymill.functions.times import parse_post_time
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text_files import (
    validate_csv_headerless,
    read_csv_headerless,
    write_csv,
)

TYPED_SCHEMA = """
    tweet_id bigint, sentiment string, posted_at timestamp_ntz, user_name string,
    tweet_text string"""


def write_export(tweets: DataFrame, path: str) -> None:
    """Write tweets to a new directory as a CSV export."""
    write_csv(tweets.to(StructType.fromDDL(SCHEMAS["tweets"])), path)


def read_export(
    spark: SparkSession, path: str, multiline: bool = True, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the valid rows of an export. ``multiline`` may be false if no tweet has a line break."""
    return read_csv_headerless(spark, path, SCHEMAS["tweets"], multiline, encoding)


def get_quarantine_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table of malformed records from the latest export loaded into a tweet table."""
    return StoredTable(
        spark, f"{table_dir}/quarantine", "record string, reject_reason string"
    )


def load_export(
    spark: SparkSession, path: str, table_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Load an export's valid rows via ``load_typed``; overwrite the quarantine with the rest."""
    parsed_df = validate_csv_headerless(
        spark, path, SCHEMAS["tweets"], encoding=encoding
    )
    get_quarantine_table(spark, table_dir).replace(
        parsed_df.filter(isnotnull("reject_reason"))
    )
    return load_typed(parsed_df.filter(isnull("reject_reason")), table_dir)


def load_typed(tweets: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite and return the tweet table, with sentiment labels and parsed timestamps."""
    typed_tweets = tweets.select(
        "tweet_id",
        polarity_sentiment(col("polarity")).alias("sentiment"),
        parse_post_time(col("posted")).alias("posted_at"),
        *(
            nullif(col_name, lit("")).alias(col_name)
            for col_name in ("user_name", "tweet_text")
        ),
    )
    return StoredTable(tweets.sparkSession, table_dir, TYPED_SCHEMA).replace(
        typed_tweets
    )
