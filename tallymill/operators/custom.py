"""Apply user-defined Python functions to a DataFrame, transferring rows in Arrow batches."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]
Mapper = Callable[[Record], Iterable[tuple[Hashable, tuple]]]
Reducer = Callable[[tuple, tuple], tuple]

_OUTPUT_BATCH_ROWS = 10_000


def map_values(text: Column, func: Callable[[str], str | None]) -> Column:
    """Apply ``func`` to each string. Nulls are preserved and never passed to ``func``."""
    return map_chunks(text, lambda chunk: [func(value) for value in chunk])


def map_chunks(
    text: Column,
    func: Callable[[list[str]], Sequence[str | None]],
    chunk_size: int = 1000,
) -> Column:
    """Apply ``func`` to lists of at most ``chunk_size`` strings.

    ``func`` must return one result per input. Nulls are preserved and never passed to it.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")

    @arrow_udf("string")
    def apply_function(batch: pa.Array) -> pa.Array:
        values = batch.to_pylist()
        non_null_indices = (i for i, value in enumerate(values) if value is not None)
        while indices := list(islice(non_null_indices, chunk_size)):
            results = func([values[i] for i in indices])
            for index, result in zip(indices, results, strict=True):
                values[index] = result
        return pa.array(values, pa.string())

    return apply_function(text)


def flat_map(
    df: DataFrame, func: Callable[[Record], Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row, passed as a dict, to the zero or more tuples that ``func`` yields."""
    return _map_records(
        df, lambda rows: (out for row in rows for out in func(row)), schema
    )


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    schema: str,
    max_buffered_keys: int = 100_000,
) -> DataFrame:
    """Reduce the values emitted by a mapper to one row per key.

    ``mapper`` takes a row as a dict and yields any number of ``(key, values)`` pairs. ``schema``
    lists the key followed by the values. ``reducer`` merges two value tuples into one; it must be
    associative and commutative.

    A map-side combine buffers up to ``max_buffered_keys`` keys at a time, so each task shuffles
    only a few rows for a hot key. After the shuffle, values are reduced as a sorted stream, so no
    task holds all the values of a key in memory.
    """

    def map_and_combine(rows: Iterator[Record]) -> Iterator[tuple]:
        combined = {}
        for row in rows:
            for key, values in mapper(row):
                combined[key] = (
                    reducer(combined[key], values) if key in combined else values
                )
            if len(combined) >= max_buffered_keys:
                yield from ((key, *values) for key, values in combined.items())
                combined = {}
        yield from ((key, *values) for key, values in combined.items())

    def reduce_sorted(rows: Iterator[Record]) -> Iterator[tuple]:
        for key, group in groupby((tuple(row.values()) for row in rows), itemgetter(0)):
            yield key, *reduce(reducer, (row[1:] for row in group))

    partial_df = _map_records(df, map_and_combine, schema)
    key = partial_df.columns[0]
    return _map_records(
        partial_df.repartition(key).sortWithinPartitions(key), reduce_sorted, schema
    )


def _map_records(
    df: DataFrame, transform: Callable[[Iterator[Record]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a function from records to tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
