"""Column expressions that parse saved JSON documents with dynamic keys."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    map_filter,
    map_zip_with,
    schema_of_variant,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallymill.functions.numbers import finite


def parse_document(body: Column, spark: SparkSession | None = None) -> Column:
    """Parse a body as a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    body is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the
    second element only if there is no trailing content.

    For duplicate keys, the last value wins. This requires a setting that Spark reads at execution
    time, so the setting is enabled, and left enabled, in ``spark`` or the active session.
    """
    (spark or SparkSession.active()).conf.set(
        "spark.sql.variant.allowDuplicateKeys", "true"
    )
    sentinel = xxhash64(body)
    wrapped = try_parse_json(concat(lit("["), body, lit(","), sentinel, lit("]")))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_valid, try_variant_get(parsed, "$[0]", "variant"))

    # Binding the parsed value to a lambda variable lets it be used twice but parsed once.
    return get(transform(array(wrapped), unwrap_if_valid), 0)


def transpose_columns_to_rows(document: Column, column_keys: Sequence[str]) -> Column:
    """Transpose ``{column: {row: text}}`` into a map from row key to an array of cell values.

    The first of ``column_keys`` defines the row keys. Cells missing from other columns are null.
    """

    def extract_column(key: str) -> Column:
        cells = try_variant_get(document, f'$["{key}"]', "map<string,string>")
        return coalesce(cells, create_map())

    first_key, *other_keys = column_keys
    rows = transform_values(extract_column(first_key), lambda _, cell: array(cell))
    for key in other_keys:
        rows = map_zip_with(
            rows, extract_column(key), lambda _, row, cell: array_append(row, cell)
        )
    return map_filter(rows, lambda _, row: row.isNotNull())


def parse_json_number(value: Column) -> Column:
    """Cast a variant to a finite double, returning null unless it is a JSON number.

    A cast alone would also accept ``"12"`` and ``true``.
    """
    is_string_or_boolean = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, finite(value.try_cast("double")))
