"""Record and field parsing for CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside quotes. Here each split computes its quote state transition, and a prefix scan
over the splits determines the initial state of each one.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.partitioning import estimated_bytes, limit_per_partition
from tallymill.session import session_settings
from tallymill.sources.files import has_file_larger_than
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import create_local_table

# Files up to this size are not worth splitting. Both read paths produce the same records.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# A quote is special only at the start of a field. Inside a quoted field it is escaped by doubling.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
_BLANK_LINES_PATTERN = r"(?:[\x00-\x09\x0b-\x20]*+\n)*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MAX_HEADER_VARIANTS = 100

# Lines sampled from the start of each split: enough to detect quoted line breaks if common.
_HEAD_LINES = 1000
# An open cost this high stops Spark from packing multiple splits into one task.
_ONE_SPLIT_PER_TASK = {"spark.sql.files.openCostInBytes": "16g"}


def read_records(
    spark: SparkSession,
    path: str,
    multiline: bool,
    encoding: str,
    header: bool = False,
    allow_cut: bool = False,
) -> DataFrame:
    """Read each non-blank ``record`` with its ``file`` and sort keys ``split`` and ``place``.

    A record ends at LF or CRLF. If ``multiline`` is true, both are treated as data inside quotes.
    UTF-16 and UTF-32 files are not splittable.

    With ``header``, the first row contains only the first file's header and has a null ``file``.
    All other records that match the header of any file are dropped.

    ``allow_cut`` skips the full scan for quoted line breaks in large files with a header. Their
    raw lines may then be returned with an ``is_cut`` column. If it is true for any line, the
    caller must read again without ``allow_cut``.
    """
    is_wide_encoding = encoding.upper().startswith(("UTF-16", "UTF-32"))
    if is_wide_encoding or (
        multiline and not has_file_larger_than(spark, path, MAX_WHOLE_FILE_BYTES)
    ):
        records, first_records = _extract_records_from_files(
            _read_whole_files(spark, path, encoding), multiline, header
        )
    else:
        records, first_records = _extract_records_from_lines(
            _lines(spark, path, encoding), multiline, header, allow_cut
        )
    records = _drop_blank_records(records)
    if not header:
        return records
    headers = [row.record for row in first_records]
    if len(headers) > _MAX_HEADER_VARIANTS:
        raise ValueError(f"The files in {path} do not share a header")
    header_df = create_local_table(spark, zip(headers[:1]), "record string")
    data_df = records.filter(~col("record").isin(headers))
    return header_df.unionByName(data_df, allowMissingColumns=True)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def unquote_field(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def has_valid_quoting(record: Column) -> Column:
    """Return whether every field that starts with a quote ends with its closing quote."""
    field_pattern = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)'
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def _decode_value(encoding: str) -> Column:
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value")
    return decode(col("value").cast("binary"), encoding)


def _has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted field.

    This requires its last quote to open a field or be escaped, so other lines skip the regex.
    """
    around_last_quote = substring_index(line, '"', -2)
    may_be_open = around_last_quote.startswith('"') | around_last_quote.contains(',"')
    return may_be_open & line.rlike(_ENDS_IN_QUOTES)


def _drop_blank_records(records: DataFrame) -> DataFrame:
    record = col("record")
    trimmed = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return records.filter(record.rlike(r"[^\x00-\x20]")).withColumn("record", trimmed)


def _collect_first_records(
    records: DataFrame, find_open_quotes: bool = False
) -> list[Row]:
    """Collect the first ``record`` of each file, deduplicated and ordered by file.

    With ``find_open_quotes``, the same pass checks whether the record ends inside quotes
    (``is_open``) and whether any line of its files does (``any_open``). ``n_at_start`` counts the
    files where the record is in the first split.
    """
    is_open = _has_unclosed_quote(col("record")) if find_open_quotes else lit(False)
    first_record = F.min(struct("split", "place", "record"))
    return (
        _drop_blank_records(records)
        .groupBy("file")
        .agg(first_record.alias("first"), bool_or(is_open).alias("any_open"))
        .groupBy("first.record")
        .agg(
            F.min("file").alias("file"),
            bool_or("any_open").alias("any_open"),
            count_if(col("first.split") == 0).alias("n_at_start"),
        )
        .withColumn("is_open", is_open)
        .orderBy("file")
        .take(_MAX_HEADER_VARIANTS + 1)
    )


def _read_whole_files(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(
        _decode_value(encoding).alias("text"), col("_metadata.file_path").alias("file")
    )


def _extract_records_from_files(
    texts: DataFrame, multiline: bool, header: bool
) -> tuple[DataFrame, list[Row]]:
    """Return the records and, if ``header`` is set, the result of ``_collect_first_records``."""
    text = col("text")
    bom_length = text.startswith(_BYTE_ORDER_MARK).cast("int")
    content = substring(
        text,
        bom_length + 1,
        length(text) - bom_length - text.endswith("\n").cast("int"),
    )

    def explode_matches(pattern: str) -> DataFrame:
        records = posexplode(regexp_extract_all(content, lit(pattern), 1))
        return texts.select(
            "file", lit(0).alias("split"), records.alias("place", "record")
        )

    record_pattern = _RECORD_PATTERN if multiline else r"[^\n]*+"
    first_records = (
        _collect_first_records(
            explode_matches(rf"\A{_BLANK_LINES_PATTERN}({record_pattern})")
        )
        if header
        else []
    )
    return explode_matches(rf"({record_pattern})\n?"), first_records


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        _decode_value(encoding).alias("record"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )


def _collect_first_lines(lines: DataFrame, find_open_quotes: bool) -> list[Row]:
    """Run ``_collect_first_records`` on each split's leading lines.

    Falls back to a full scan if that sample misses a header.
    """
    n_files = len(lines.inputFiles())
    # Skip sampling when the files are mostly small, as they are not worth one task each.
    if estimated_bytes(lines) > n_files * MAX_WHOLE_FILE_BYTES / 4:
        sampled_lines = limit_per_partition(lines, _HEAD_LINES)
        with session_settings(lines.sparkSession, _ONE_SPLIT_PER_TASK):
            first_records = _collect_first_records(sampled_lines, find_open_quotes)
        if sum(row.n_at_start for row in first_records) == n_files:
            return first_records
    return _collect_first_records(lines, find_open_quotes)


def _extract_records_from_lines(
    lines: DataFrame, multiline: bool, header: bool, allow_cut: bool
) -> tuple[DataFrame, list[Row]]:
    """Return the same result as ``_extract_records_from_files``, from individual lines.

    The lines are shuffled only if one of them ends inside quotes.
    """
    first_records = (
        _collect_first_lines(lines, find_open_quotes=multiline) if header else []
    )
    any_open = any(row.any_open for row in first_records)
    if multiline and not any_open:
        is_cut = _has_unclosed_quote(lines.record)
        if allow_cut and first_records:
            return lines.withColumn("is_cut", is_cut), first_records
        # This scan short-circuits at the first unclosed quote.
        any_open = not lines.filter(is_cut).isEmpty()
    records = _assemble_multiline_records(lines) if any_open else lines
    # A header differs from the file's first line only if it contains a line break.
    if any(row.is_open for row in first_records):
        first_records = _collect_first_records(records)
    return records, first_records


def _with_cumulative_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-step quote state transitions into cumulative transitions over a window.

    ``from_outside`` and ``from_inside`` indicate whether a step ends inside quotes, given its
    initial state. Each step therefore preserves, flips or resets the state to a constant, and only
    the flips after the last reset matter.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_flipped = col("is_flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != is_flipped), True
    ).over(window)
    n_flips = count_if(from_outside & ~from_inside).over(window)
    return steps.withColumn("is_flipped", n_flips % 2 == 1).withColumns(
        {
            "from_outside": coalesce(last_reset, lit(False)) != is_flipped,
            "from_inside": coalesce(last_reset, lit(True)) != is_flipped,
        }
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    split_window = Window.partitionBy("file", "split").orderBy("place")
    file_window = Window.partitionBy("file").orderBy("split")
    transitions = {
        "from_outside": _has_unclosed_quote(col("record")),
        "from_inside": _has_unclosed_quote(concat(lit('"'), "record")),
    }
    previous_states = {
        "before_outside": lag("from_outside", 1, False).over(split_window),
        "before_inside": lag("from_inside", 1, True).over(split_window),
    }
    # Scan the files only once, because a second scan might produce different split boundaries.
    lines = _with_cumulative_quote_state(
        lines.withColumns(transitions), split_window
    ).withColumns(previous_states)
    lines = materialize(lines)
    splits = lines.groupBy("file", "split").agg(
        *(max_by(name, "place").alias(name) for name in transitions)
    )
    initial_states = _with_cumulative_quote_state(splits, file_window).select(
        "file",
        "split",
        lag("from_outside", 1, False).over(file_window).alias("starts_inside"),
    )
    line_states = {
        "is_open": expr("if(starts_inside, from_inside, from_outside)"),
        "continues": expr("if(starts_inside, before_inside, before_outside)"),
    }
    flagged_lines = lines.join(
        broadcast_if_small(initial_states), ["file", "split"]
    ).withColumns(line_states)
    is_fragment = col("is_open") | col("continues")
    merged_by_split = materialize(
        _merge_continuation_lines(
            flagged_lines.filter(is_fragment), ["file", "split"], ["place"]
        )
    )
    # Any remaining fragment crosses a split boundary, so each split has at most two.
    merged_by_file = _merge_continuation_lines(
        merged_by_split.filter(is_fragment), ["file"], ["split", "place"]
    )
    complete_dfs = (
        flagged_lines.filter(~is_fragment),
        merged_by_split.filter(~is_fragment),
        merged_by_file,
    )
    single_line_df, multiline_df, cross_split_df = (
        df.select("file", "split", "place", "record") for df in complete_dfs
    )
    return single_line_df.union(multiline_df).union(cross_split_df)


def _merge_continuation_lines(
    fragments: DataFrame, scope: list[str], order: list[str]
) -> DataFrame:
    record_number = count_if(~col("continues")).over(
        Window.partitionBy(*scope).orderBy(*order)
    )
    sort_key = struct(*order)
    sorted_texts = sort_array(collect_list(struct(sort_key, "record")))["record"]
    return (
        fragments.withColumn("number", record_number)
        .groupBy(*scope, "number")
        .agg(
            array_join(sorted_texts, "\n").alias("record"),
            max_by("is_open", sort_key).alias("is_open"),
            *(min_by(name, sort_key).alias(name) for name in (*order, "continues")),
        )
    )
