"""Readers and writers for CSV, JSON Lines and plain text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tallymill.operators.partitioning import with_pushdown_barrier
from tallymill.sources.csv_records import (
    has_valid_quoting,
    read_records,
    split_fields,
    unquote_field,
)
from tallymill.sources.files import create_writer

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default name for a first column with a blank header.
_UNNAMED_FIRST_COLUMN = "_c0"
# Spark's CSV parser rejects records with more fields than this.
_MAX_FIELDS = 20480

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_IDS_PER_PARTITION = 2**33
_COUNT_LINE = r"\A[^\t]*+\t *[+-]?[0-9]++ *\z"


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    first_column: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header and infer the schema; ``first_column`` names a blank first header.

    Blank lines and repeated headers are skipped. If no field contains a line break, set
    ``multiline=False`` to avoid shuffles on large files.
    """
    records_df = read_records(
        spark, path, multiline, "UTF-8", header=True, allow_cut=True
    )
    if "is_cut" not in records_df.columns:
        df = _parse_csv_records(records_df)
    elif schema := _infer_schema_if_single_line(records_df):
        df = _parse_csv_records(records_df.filter(isnotnull("file")), schema)
    else:
        df = _parse_csv_records(
            read_records(spark, path, multiline, "UTF-8", header=True)
        )
    return (
        df.withColumnRenamed(_UNNAMED_FIRST_COLUMN, first_column)
        if first_column
        else df
    )


def read_csv_headerless(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Return the valid rows from ``validate_csv_headerless``, with only the schema's columns."""
    validated_df = validate_csv_headerless(spark, path, schema, multiline, encoding)
    return validated_df.filter(isnull("reject_reason")).drop("record", "reject_reason")


def validate_csv_headerless(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read and validate headerless CSV, applying the schema by position.

    Each row also has its raw ``record`` and a ``reject_reason``: ``bad_quotes``, ``field_count``,
    ``bad_value`` if a field cannot be cast to its type, or null if the row is valid. Empty fields
    are read as null. See ``read_csv_inferred`` for ``multiline``.
    """
    fields = StructType.fromDDL(schema)
    record = col("record")
    raw_values = [unquote_field(get("_fields", i)) for i in range(len(fields))]
    values = [
        raw.try_cast(f.dataType).alias(f.name) for raw, f in zip(raw_values, fields)
    ]
    reject_reason = when(~has_valid_quoting(record), "bad_quotes")
    reject_reason = reject_reason.when(size("_fields") != len(fields), "field_count")
    for raw, value, field in zip(raw_values, values, fields):
        if field.dataType != StringType():
            reject_reason = reject_reason.when(
                value.isNull() & raw.isNotNull(), "bad_value"
            )
    records_df = read_records(spark, path, multiline, encoding).select(record)
    split_df = with_pushdown_barrier(records_df, _fields=split_fields(record))
    return split_df.select(*values, record, reject_reason.alias("reject_reason"))


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV to a new folder, quoting every field so that any text round-trips."""
    options = {**_CSV_DIALECT, "header": header, "quoteAll": True, "lineSep": "\n"}
    create_writer(df, path).save(format="csv", **options)


def write_csv_report(report_df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a small aggregate as one sorted, headerless CSV file, overwriting existing output."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(*order_by)
    create_writer(sorted_df, path, replace=True).save(format="csv", **_CSV_DIALECT)


def write_json_report(report_df: DataFrame, path: str) -> None:
    """Write a small aggregate as one JSON Lines file, overwriting existing output."""
    create_writer(report_df.repartition(1), path, replace=True).save(format="json")


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a UTF-8 file, or a folder of them, with one row per line."""
    return spark.read.text(path).toDF(column)


def write_lines(df: DataFrame, line: Column, path: str, replace: bool = False) -> None:
    """Write ``line`` for each row as text that round-trips through ``read_lines``.

    Readers treat U+FEFF at the start of a file as a byte-order mark (BOM). If a file's first line
    starts with that character, an extra BOM is prepended to preserve it.
    """
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom = when(
        is_first_row & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines_df = df.select(line.alias("line")).select(concat_ws("", bom, "line"))
    create_writer(lines_df, path, replace).save(format="text")


def write_counts(counts_df: DataFrame, path: str) -> None:
    """Write ``word`` and ``n`` as tab-separated lines, overwriting existing output.

    The lines are globally sorted by word across the part files.
    """
    write_lines(
        counts_df.orderBy("word"), concat_ws("\t", "word", "n"), path, replace=True
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated ``word`` and ``n`` (bigint) pairs, skipping malformed lines."""
    lines_df = read_lines(spark, path).filter(col("line").rlike(_COUNT_LINE))
    counts_df = lines_df.select(
        substring_index("line", "\t", 1).alias("word"),
        substring_index("line", "\t", -1).try_cast("bigint").alias("n"),
    )
    return counts_df.filter(isnotnull("n"))


def _parse_csv_records(
    records_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Parse CSV records. Without ``schema``, the first is the header and a pass infers types."""
    spark = records_df.sparkSession
    text_df = records_df.select("record")
    reader = spark.read.options(**_CSV_DIALECT, dateFormat="yyyy-MM-dd")
    reader = (
        reader.schema(schema)
        if schema
        else reader.options(header=True, inferSchema=True)
    )
    # Only the JVM reader accepts a Dataset; the Python one would route rows through Python workers.
    jvm_dataset = getattr(text_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(reader._jreader.csv(jvm_dataset), spark)


def _infer_schema_if_single_line(lines_df: DataFrame) -> StructType | None:
    """Return the inferred schema, or None if any line may be part of a multiline record.

    A single pass does both. Each line gets a leading flag field that is empty unless the line may
    be a partial record, so the flag is inferred as boolean if and only if such a line exists.
    """
    record = col("record")
    # A line from inside a quoted field may have enough commas to exceed the parser's field limit.
    comma_count = when(
        octet_length(record) >= _MAX_FIELDS - 1, regexp_count(record, lit(","))
    )
    may_be_partial = col("is_cut") | (comma_count >= _MAX_FIELDS - 1)
    flagged_record = when(may_be_partial, "true").otherwise(concat(lit(","), record))
    flag_field, *fields = _parse_csv_records(
        lines_df.select(flagged_record.alias("record"))
    ).schema
    if flag_field.dataType == BooleanType():
        return None
    # Blank and duplicate column names are numbered by position, which the flag field would shift.
    column_names = _parse_csv_records(lines_df.filter(isnull("file"))).columns
    return StructType(
        [StructField(n, f.dataType) for n, f in zip(column_names, fields, strict=True)]
    )
