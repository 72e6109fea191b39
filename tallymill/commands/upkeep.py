"""Table maintenance commands."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.stored import list_superseded_folders
from tallymill.sources.tables import create_local_table


def superseded(spark: SparkSession, table: str) -> DataFrame:
    """List the superseded directories of a stored table, such as STORE/current.

    Nothing is deleted. They are safe to remove once all jobs that started before the last write
    have finished.
    """
    return create_local_table(
        spark, zip(list_superseded_folders(spark, table)), "folder string"
    )
