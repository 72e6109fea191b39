"""Read and select saved source files: web pages, API responses and extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    split_part,
    struct,
    xxhash64,
)

from tallymill.operators.joins import broadcast_if_small, anti_join

GDP_PAGE, REGION_PAGE = "gdp_page", "region_page"
API_VALUES = "api_values"
API_COUNTRIES = "api_countries"
STAGED_JSON = "staged_json"


def read_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a directory laid out as ``<dataset id>/<kind>/<any name>``, with one row per file.

    ``saved_at`` is the file's modification time, and ``file_id`` is a hash of its path.
    """
    files = spark.read.format("binaryFile").load(source_dir, recursiveFileLookup=True)
    return files.select(
        xxhash64("path").alias("file_id"),
        split_part("path", lit("/"), lit(-3)).cast("bigint").alias("dataset_id"),
        split_part("path", lit("/"), lit(-2)).alias("file_kind"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("saved_at"),
        lit(200).alias("http_status"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def filter_successful_downloads(files: DataFrame, file_kind: str) -> DataFrame:
    """Return the files of the given kind that have HTTP status 200 and a non-null body."""
    is_successful = (col("http_status") == 200) & isnotnull("body")
    downloads = files.filter((col("file_kind") == file_kind) & is_successful)
    return downloads.select("dataset_id", "file_id", "saved_at", "body")


def get_latest_downloads(
    files: DataFrame, file_kind: str, skipped: DataFrame | None = None
) -> DataFrame:
    """Return the latest successful ``file_kind`` download for each dataset not in ``skipped``."""
    return get_latest_files(filter_successful_downloads(files, file_kind), skipped)


def get_latest_files(files: DataFrame, skipped: DataFrame | None = None) -> DataFrame:
    """Return the latest file for each dataset not in ``skipped``, breaking ties by highest id.

    Selection uses only ids and timestamps, so file bodies are neither sorted nor parsed for it.
    There is therefore no fallback to an older file if the latest one fails to parse.
    """
    latest_file_id = max_by("file_id", struct("saved_at", "file_id")).alias("file_id")
    latest_ids = files.groupBy("dataset_id").agg(latest_file_id)
    if skipped is not None:
        latest_ids = anti_join(latest_ids, skipped, ["dataset_id"], is_unique=True)
    return files.join(
        broadcast_if_small(latest_ids), ["dataset_id", "file_id"], "left_semi"
    )
