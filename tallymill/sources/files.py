"""File helpers built on the Hadoop FileSystem API, for any file system that Spark supports."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Writer options that make Spark write a _SUCCESS marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def list_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return a folder's sorted non-hidden names that match a glob, or ``[]`` if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(path):
        return []
    glob_filter = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    names = (
        status.getPath().getName()
        for status in file_system.listStatus(path, glob_filter)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing a folder, based on its ``_SUCCESS`` marker."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker_path)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def has_file_larger_than(spark: SparkSession, location: str, size_bytes: int) -> bool:
    """Return whether any file at a file path, folder or glob is larger than ``size_bytes``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path) and get_total_bytes(spark, location) <= size_bytes:
        return False
    file_sizes = spark.read.format("binaryFile").load(location).select("length")
    return not file_sizes.filter(file_sizes.length > size_bytes).isEmpty()


def create_writer(df: DataFrame, path: str, replace: bool = False) -> DataFrameWriter:
    """Create a writer for a new path or, with ``replace``, one that overwrites previous output.

    Never overwrites a file, or a folder that contains anything other than Spark's part files.
    """
    if replace:
        file_system, target_path = _resolve_hadoop_path(df.sparkSession, path)
        partition_prefixes = tuple(f"{column}=" for column in df.columns)
        names = list_names(df.sparkSession, path)
        is_spark_output = all(
            name.startswith(("part-", *partition_prefixes)) for name in names
        )
        if file_system.isFile(target_path) or not is_spark_output:
            raise FileExistsError(f"{path} is not the output of an earlier run")
    return df.write.mode("overwrite" if replace else "errorifexists").option(
        "path", path
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a file or folder's size and modification time as a string, to detect rewrites."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return f"{get_total_bytes(spark, location)}@{file_system.getFileStatus(path).getModificationTime()}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
