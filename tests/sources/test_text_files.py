import csv
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.session import session_settings
from tallymill.sources import csv_records, text_files
from tallymill.sources.tables import create_local_table
from tests.support import assert_rows_equal, get_bytes_read, evaluate_column_function


@pytest.fixture(params=["whole", "split"])
def any_file_size(request, spark, monkeypatch):
    """Run a test twice: reading files whole, then forcing the large-file path with small splits."""
    if request.param == "split":
        monkeypatch.setattr(csv_records, "MAX_WHOLE_FILE_BYTES", 0)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield


def test_csv_round_trips_arbitrary_text(spark, tmp_path, any_file_size):
    rng = random.Random(2)
    alphabet = [*"\",\\ \t\n\r#'aé😀\x00", "\r\n", "null", chr(0xFEFF), chr(0x2028)]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(6000)]
    schema = "id bigint, a string, b string"
    rows = [*zip(range(3000), texts[::2], texts[1::2]), (3000, None, "x" * 100_000)]
    text_files.write_csv(create_local_table(spark, rows, schema), str(tmp_path / "csv"))
    assert_rows_equal(
        text_files.read_csv_headerless(spark, str(tmp_path / "csv"), schema), rows
    )


def test_infers_csv_schema_and_names_blank_first_column(spark, tmp_path, any_file_size):
    path = tmp_path / "cars.csv"
    path.write_bytes(
        b'"","mpg","cyl"\r\n"Ant ""GT"", 2\ndoors",21.5,6\r\n"Bee",NaN,\r\n'
    )
    df = text_files.read_csv_inferred(spark, str(path), first_column="model")
    assert df.dtypes == [("model", "string"), ("mpg", "double"), ("cyl", "int")]
    assert_rows_equal(
        df, [('Ant "GT", 2\ndoors', 21.5, 6), ("Bee", float("nan"), None)]
    )


@pytest.mark.parametrize("target", ["notes.txt", "."])
def test_json_report_does_not_overwrite_non_spark_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        text_files.write_json_report(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_lines_starting_with_bom_character_round_trip(spark, tmp_path):
    lines = [(f"{chr(0xFEFF)}{i}",) for i in range(40)]
    df = create_local_table(spark, lines, "text string")
    text_files.write_lines(df.repartition(3), df.text, str(tmp_path / "lines"))
    assert_rows_equal(text_files.read_lines(spark, str(tmp_path / "lines")), lines)


def test_read_counts_skips_lines_without_valid_integer(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "a\t2",
        "a\tx",
        'b"\t-3',
        "a\t1.5",
        "a",
        "",
        "a\t1\t2",
        "c\t 4 ",
        "a\t" + "9" * 30,
    ]
    lines += [f"d\t{2**63 - 1}", f"e\t{2**63}", f"f\t{7:030d}"]
    (tmp_path / "counts.txt").write_text("\n".join(lines))
    expected = [("a", 2), ('b"', -3), ("c", 4), ("d", 2**63 - 1), ("f", 7)]
    assert_rows_equal(text_files.read_counts(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_schema_inference_ignores_blank_lines_and_repeated_headers(
    spark, tmp_path, any_file_size, multiline
):
    (tmp_path / "one.csv").write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}a,b\n1,2\n \na,b\n3,4\n"
    )
    (tmp_path / "two.csv").write_text('\n"a","b"\r\n5,6')
    df = text_files.read_csv_inferred(spark, str(tmp_path), multiline=multiline)
    assert df.dtypes == [("a", "int"), ("b", "int")]
    assert_rows_equal(df, [(1, 2), (3, 4), (5, 6)])


def test_large_file_needs_no_extra_scan_for_header_or_unclosed_quotes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_WHOLE_FILE_BYTES", 0)
    file_size = (tmp_path / "t.csv").write_text("a,b\n" + '1,"x"\n' * 50_000)
    bytes_before = get_bytes_read(spark)
    assert text_files.read_csv_inferred(spark, str(tmp_path)).count() == 50_000
    # One pass infers the schema and the other parses the rows.
    assert round((get_bytes_read(spark) - bytes_before) / file_size) == 2


@pytest.mark.parametrize(
    "limit, passes", [("minPartitionNum", 2), ("maxPartitionNum", 3)]
)
def test_header_is_dropped_from_every_file_in_partition(
    spark, tmp_path, monkeypatch, limit, passes
):
    monkeypatch.setattr(csv_records, "MAX_WHOLE_FILE_BYTES", 0)
    headers = enumerate(["a,b\n", '"a","b"\n', "\nA,B\n"])
    total_size = sum(
        (tmp_path / f"{n}.csv").write_text(h + "1,2\n" * 100_000) for n, h in headers
    )
    bytes_before = get_bytes_read(spark)
    with session_settings(spark, {f"spark.sql.files.{limit}": "1"}):
        df = text_files.read_csv_inferred(spark, str(tmp_path))
        assert_rows_equal(df.groupBy("a", "b").count(), [(1, 2, 300_000)])
    assert round((get_bytes_read(spark) - bytes_before) / total_size) == passes


@pytest.mark.parametrize("commas", [1, 30_000])
def test_detects_multiline_record_at_end_of_file(spark, tmp_path, monkeypatch, commas):
    monkeypatch.setattr(csv_records, "MAX_WHOLE_FILE_BYTES", 0)
    text = f"x\na,b\n\n{',' * commas}\ny"
    (tmp_path / "t.csv").write_text("a,b\n" + "1,2\n" * 2000 + f'3,"{text}"\n')
    df = text_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("a", "int"), ("b", "string")]
    assert_rows_equal(df, [(1, "2")] * 2000 + [(3, text)])


def test_irregular_headers_and_rows_parse_consistently_at_any_file_size(
    spark, tmp_path, any_file_size
):
    # The records with missing, extra or all-empty fields are synthetic test data.
    lines = [
        ",x,x,,on",
        *["1,2,3,,true"] * 2000,
        "#,2.5",
        ",,,,",
        '"",2,3000000000,,false,more',
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    df = text_files.read_csv_inferred(spark, str(tmp_path), first_column="id")
    assert (
        df.schema.simpleString()
        == "struct<id:string,x1:double,x2:bigint,_c3:string,on:boolean>"
    )
    irregular_rows = [
        ("#", 2.5, None, None, None),
        (None,) * 5,
        (None, 2.0, 3_000_000_000, None, False),
    ]
    assert_rows_equal(df, [("1", 2.0, 3, None, True)] * 2000 + irregular_rows)


def test_unclosed_quote_check_matches_regex_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",é\r', repeat=length)
    ]
    pattern = re.compile(csv_records._ENDS_IN_QUOTES.replace(r"\z", r"\Z"))
    expected = [bool(pattern.match(line)) for line in lines]
    assert evaluate_column_function(
        spark, csv_records._has_unclosed_quote, [*lines, None]
    ) == [*expected, None]


def test_unclosed_quote_check_short_circuits_on_last_quote(spark, monkeypatch):
    # An empty pattern always matches, so the result shows which lines reach the regex.
    monkeypatch.setattr(csv_records, "_ENDS_IN_QUOTES", "")
    reaches_regex = {
        "1,2": False,
        '"a","b"': False,
        '"a",2': False,
        '1,"b': True,
        '1,""': True,
    }
    assert evaluate_column_function(
        spark, csv_records._has_unclosed_quote, reaches_regex
    ) == list(reaches_regex.values())


def test_header_can_contain_line_break(spark, tmp_path, any_file_size):
    (tmp_path / "one.csv").write_text('"a\nb",c\n1,2\n"a\nb",c\n3,4\n')
    (tmp_path / "two.csv").write_text("ab,c\n5,6\n")
    df = text_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("a\nb", "int"), ("c", "int")]
    assert_rows_equal(df, [(1, 2), (3, 4), (5, 6)])


def test_header_detection_skips_empty_files_and_blank_splits(
    spark, tmp_path, any_file_size
):
    blank_prefixed_csv = " \t\r\n" * 10_000 + '"a",b\r\n2,"x\na,b\ny"\r\n'
    for i, text in enumerate(
        ["", "\n \n ", "a,b", "a,b\n1,\n1,\n,\n", blank_prefixed_csv]
    ):
        (tmp_path / f"{i}.csv").write_text(text)
    df = text_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("a", "int"), ("b", "string")]
    assert_rows_equal(df, [(1, None), (1, None), (None, None), (2, "x\na,b\ny")])
    assert text_files.read_csv_inferred(spark, str(tmp_path / "1.csv")).columns == []


def test_rejects_files_without_common_header(spark, tmp_path, any_file_size):
    for i in range(101):
        (tmp_path / f"{i}.csv").write_text(f"{i},x\n")
    with pytest.raises(ValueError, match="do not share a header"):
        text_files.read_csv_inferred(spark, str(tmp_path))


@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_malformed_records_get_reject_reason_with_lf_or_crlf(
    spark, tmp_path, any_file_size, row_end
):
    # The malformed records are synthetic test data.
    valid_records = {
        "é,1": ("é", 1),
        '5" nail,2': ('5" nail', 2),
        '"a\r\n\nb\r",': ("a\r\n\nb\r", None),
    }
    reject_reasons = {"a,1,2": "field_count", "a": "field_count", "a,x": "bad_value"}
    reject_reasons |= {'"a"b,1': "bad_quotes", '"cut off,1': "bad_quotes"}
    (tmp_path / "t.csv").write_bytes(
        row_end.join([*valid_records, *reject_reasons, ""]).encode("iso-8859-1")
    )
    schema = "text string, n int"
    validated_df = text_files.validate_csv_headerless(
        spark, str(tmp_path), schema, encoding="ISO-8859-1"
    )
    actual = {
        row.record: row.reject_reason or row[:2] for row in validated_df.collect()
    }
    assert actual == valid_records | reject_reasons


def test_single_multiline_csv_is_read_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices('ab",\n', k=rng.randint(1, 40)))) for n in range(2000)
    ]
    rows[900] = (900, "1,looks like a row\n" * 1000)
    with open(tmp_path / "large.csv", "w") as file:
        csv.writer(file).writerows(rows)
    monkeypatch.setattr(csv_records, "MAX_WHOLE_FILE_BYTES", 4096)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with session_settings(spark, small_partition_conf):
        df = text_files.read_csv_headerless(spark, str(tmp_path), "id int, text string")
        assert_rows_equal(df, rows)
        assert df.select(spark_partition_id()).distinct().count() > 1
