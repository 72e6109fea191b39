"""Mutable tables that remain readable if a job fails mid-write."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    substring,
)
from pyspark.sql.types import StructType

from tallymill.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    is_complete,
    list_names,
    get_total_bytes,
)
from tallymill.sources.tables import create_local_table

_log = logging.getLogger(__name__)

_WRITE_FOLDER = re.compile(r"write=([0-9]{8})-(replace|append|upsert|merge)(?:-(\w+))?")


class _TableWrite(NamedTuple):
    number: int
    kind: str
    note: str
    path: str

    @property
    def first_covered(self) -> int:
        """The oldest write number covered by this write. A merge stores it in its note."""
        if self.kind == "merge":
            return int(self.note)
        return 0 if self.kind == "replace" else self.number


@dataclass
class StoredTable:
    """A table stored as a sequence of numbered folders, one per write.

    A plain folder cannot be overwritten while it is being read, and a failed overwrite loses the
    table. Instead, each change goes to a new folder and is committed once Spark writes its success
    marker. A change writes only its own rows, and a DataFrame from ``read`` is a snapshot that
    later changes do not affect. No data is ever deleted. Concurrent writers are not supported.

    The first write creates the table. Each write selects the schema's columns by name, fills
    missing columns with null, and returns the rows as stored.

    Attributes:
        key: The key columns that upserts match on.
        newest_by: Optional version columns. If set, only the row with the highest version is
            kept for each key, regardless of write order.
        start_from: Path to a Parquet table that provides the initial rows. It is read in place
            and never modified, which avoids copying a large table.
        compact_after: Compaction threshold. A run of more than this many recent writes is merged
            into one if no write in it is larger than the others combined. A row is therefore only
            copied into a write at least twice the size of its previous one, and small changes
            never rewrite a large table. Use ``compact`` for a full rewrite.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    start_from: str | None = None
    file_format: str = "parquet"
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(_list_active_writes(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Return the current rows. Before any write, these are the ``start_from`` rows, if any."""
        writes = _list_active_writes(self.spark, self.folder)
        dfs = [self._scan(writes)] if writes else []
        delta_writes = writes[1:]
        if self.start_from and not any(write.kind == "replace" for write in writes):
            base_df = self.spark.read.schema(self.schema).parquet(self.start_from)
            dfs.append(base_df.withColumns({"_replaces": lit(False), "_write": lit(0)}))
            delta_writes = writes
        if not dfs:
            return create_local_table(self.spark, [], self.schema)

        return self._resolve(reduce(DataFrame.union, dfs), delta_writes).drop(
            "_replaces"
        )

    def read_last_write(self) -> DataFrame:
        """Return only the rows of the latest write or merge, or ``read()`` if there is none."""
        writes = _list_active_writes(self.spark, self.folder)
        return (
            self._scan(writes[-1:]).drop("_replaces", "_write")
            if writes
            else self.read()
        )

    def note(self) -> str:
        """Return the note stored by the latest ``replace``, or an empty string."""
        writes = _list_active_writes(self.spark, self.folder)
        return writes[0].note if writes and writes[0].kind == "replace" else ""

    def replace(self, df: DataFrame, note: str = "") -> DataFrame:
        """Overwrite the table with ``df``, storing a one-word ``note`` in the same commit."""
        if not re.fullmatch(r"\w*", note, re.ASCII):
            raise ValueError(f"A note must be one word, not {note!r}")
        return self._write(df, f"replace-{note}" if note else "replace", self.schema)

    def compact(self) -> DataFrame:
        """Rewrite the whole table so that reads need no earlier writes and no join."""
        return self.replace(self.read(), self.note())

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without modifying existing ones."""
        return self._change(df, "append")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows, replacing all existing rows with a matching key."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert by")
        return self._change(df, "upsert")

    def _change(self, df: DataFrame, kind: str) -> DataFrame:
        written_df = self._write(df, kind, self.schema)
        if small_writes := self._small_latest_writes():
            merged_df = self._resolve(self._scan(small_writes), small_writes[1:])
            self._write(
                merged_df,
                f"merge-{small_writes[0].first_covered:08d}",
                self._merged_schema(),
            )
        return written_df

    def _small_latest_writes(self) -> list[_TableWrite]:
        deltas = [
            w
            for w in _list_active_writes(self.spark, self.folder)
            if w.kind != "replace"
        ]
        if len(deltas) <= self.compact_after:
            return []
        sizes = [get_total_bytes(self.spark, write.path) for write in deltas]
        start_indices = range(len(deltas) - self.compact_after)
        return next(
            (deltas[i:] for i in start_indices if 2 * max(sizes[i:]) <= sum(sizes[i:])),
            [],
        )

    def _merged_schema(self) -> str:
        """Return the schema with a flag for upserted rows, since only those replace older rows."""
        return f"{self.schema}, _replaces boolean"

    def _write(self, df: DataFrame, suffix: str, schema: str) -> DataFrame:
        existing_writes = _list_all_writes(self.spark, self.folder)
        write_number = existing_writes[-1].number + 1 if existing_writes else 1
        conformed_df = df.to(StructType.fromDDL(schema))
        path = f"{self.folder}/write={write_number:08d}-{suffix}"
        conformed_df.write.options(**SUCCESS_MARKER_OPTIONS).save(
            path, self.file_format
        )
        _log.info("Wrote %s", path)
        return self.spark.read.load(path, self.file_format, schema)

    def _resolve(self, df: DataFrame, delta_writes: Sequence[_TableWrite]) -> DataFrame:
        upsert_writes = [
            write for write in delta_writes if write.kind in ("upsert", "merge")
        ]
        if self.newest_by:
            df = self._keep_newest(df)
        elif self.key and upsert_writes:
            df = self._drop_replaced(df, self._scan(upsert_writes).filter("_replaces"))
        return df.drop("_write")

    def _keep_newest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(*map(desc, self.newest_by))
        ranked_df = df.withColumn("_rank", row_number().over(window))
        return ranked_df.filter(col("_rank") == 1).drop("_rank")

    def _drop_replaced(self, df: DataFrame, upserted_df: DataFrame) -> DataFrame:
        latest_df = upserted_df.groupBy(*self.key).agg(F.max("_write").alias("_since"))
        # A struct join key is null-safe and still lets adaptive query execution split skewed keys.
        join_key = struct(*self.key).alias("_key")
        df = df.select("*", join_key).join(
            latest_df.select(join_key, "_since"), "_key", "left"
        )
        return df.filter(col("_write") >= coalesce("_since", lit(0))).drop(
            "_key", "_since"
        )

    def _scan(self, writes: Sequence[_TableWrite]) -> DataFrame:
        paths = [write.path for write in writes]
        schema = f"{self._merged_schema()}, write string"
        df = self.spark.read.load(paths, self.file_format, schema, basePath=self.folder)
        metadata_columns = {
            "_replaces": coalesce("_replaces", col("write").endswith("upsert")),
            "_write": substring("write", 1, 8).cast("int"),
        }
        return df.withColumns(metadata_columns).drop("write")


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the write folders that new reads no longer use, so the table owner can delete them."""
    active_writes = _list_active_writes(spark, folder)
    latest_number = active_writes[-1].number if active_writes else 0
    older_writes = (
        write
        for write in _list_all_writes(spark, folder)
        if write.number < latest_number
    )
    return [write.path for write in older_writes if write not in active_writes]


def _list_all_writes(spark: SparkSession, folder: str) -> list[_TableWrite]:
    matches = filter(None, map(_WRITE_FOLDER.fullmatch, list_names(spark, folder)))
    return [
        _TableWrite(int(m[1]), m[2], m[3] or "", f"{folder}/{m[0]}") for m in matches
    ]


def _list_active_writes(spark: SparkSession, folder: str) -> list[_TableWrite]:
    """List the committed writes not superseded by a later replace or merge, oldest first."""
    active_writes = []
    for write in reversed(_list_all_writes(spark, folder)):
        is_superseded = active_writes and write.number >= active_writes[0].first_covered
        if not is_superseded and is_complete(spark, write.path):
            active_writes.insert(0, write)
    return active_writes
