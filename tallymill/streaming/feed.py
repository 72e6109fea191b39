"""Shared configuration and helpers for streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.session import session_settings
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import SCHEMAS

# For state that grows with the input: RocksDB keeps it on executor disks instead of the heap,
# and changelog checkpointing writes only each batch's changes to the checkpoint location.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A stored table and the streaming query that maintains it."""

    table: StoredTable
    query: StreamingQuery

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and checkpoint configuration for a streaming job.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes all available input
    and stops. When restarted with the same ``output_folder``, it resumes from its checkpoint.

    ``state_partitions`` is fixed on the first run. Each partition adds overhead to every batch;
    one per core is a good choice. It defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read the input folder as a stream using the schema of the given input table."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.input_folder)

    def table(self, schema: str, *key: str) -> StoredTable:
        """Return the job's output table."""
        return StoredTable(self.spark, f"{self.output_folder}/table", schema, key)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Run ``batch_handler`` on each micro-batch. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(batch_handler)
        )
        settings = dict(settings or {})
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.output_folder}/progress")

    def keep_aggregate(
        self, agg_df: DataFrame, *key: str, settings: Mapping[str, str] | None = None
    ) -> StreamingTable:
        """Materialize a streaming aggregate, upserting only the keys that each batch changes.

        Rows hold running totals rather than increments, so replaying a batch is idempotent.
        """
        table = self.table(agg_df.schema.toNullable().toDDL(), *key)
        return StreamingTable(
            table, self.start(agg_df, lambda df, _: table.upsert(df), settings)
        )
