from pyspark.sql.functions import lit, transform_values

from tallymill.sources.json_bodies import (
    parse_json_number,
    parse_document,
    transpose_columns_to_rows,
)
from tests.support import evaluate_column_function


def test_parse_document_returns_null_for_malformed_json(spark):
    valid = ['{"a": 1}', ' {"a": [1, {}]}\n', "[]"]
    # These bodies are intentionally malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}]",
        "{}, 1",
        "{}{}",
        "{'a': 1}",
        "",
        None,
    ]
    results = evaluate_column_function(
        spark, lambda body: parse_document(body).isNotNull(), valid + malformed
    )
    assert results == [True] * len(valid) + [False] * len(malformed)


def test_duplicate_keys_keep_last_value_in_default_session(spark):
    default_session = spark.newSession()
    body = lit('{"api": {"v": 1, "v": 1}, "a": {"0": "old", "0": "new"}}')
    parsed = default_session.range(1).select(
        transpose_columns_to_rows(parse_document(body, default_session), "a")
    )
    assert parsed.first()[0] == {"0": ["new"]}


def test_transpose_takes_row_keys_from_first_column(spark):
    cases = {
        '{"b": {"1": "y", "2": "z"}, "a": {"0": null, "1": 7}, "c": {"0": "\\u00e9"}}': {
            "0": [None, None, "é"],
            "1": ["7", "y", None],
        },
        '{"a": {"0": "x"}, "b": 5}': {"0": ["x", None, None]},
        '{"b": {"0": "x"}}': {},
        "[1]": {},
        "{": {},
    }
    results = evaluate_column_function(
        spark,
        lambda body: transpose_columns_to_rows(parse_document(body), "abc"),
        cases,
    )
    assert results == list(cases.values())


def test_parse_json_number_accepts_only_finite_numbers(spark):
    body = '{"a": 1, "b": -2.5e1, "c": "3", "d": true, "e": null, "f": [1], "g": 1e999}'
    expected = {"a": 1.0, "b": -25.0, **dict.fromkeys("cdefg")}

    def parse_numbers(json_col):
        entries = parse_document(json_col).try_cast("map<string,variant>")
        return transform_values(entries, lambda _, value: parse_json_number(value))

    assert evaluate_column_function(spark, parse_numbers, [body, "[1]", None]) == [
        expected,
        None,
        None,
    ]
