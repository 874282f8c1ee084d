"""Sinks for streaming queries that can be stopped and restarted without losing or duplicating rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dwellmark.sources import folders
from dwellmark.sources.committed import empty_table
from dwellmark.sources.settings import configured

# Without this, a session window shuffles every event of a hot key to one task instead of a few pre-merged spans.
_MERGE_BEFORE_SHUFFLE_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Keep state on local disk and upload only a changelog for each batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and a function that reads its current output."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate, as they do with an ``availableNow`` trigger, and return the output."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class JobFolder:
    """The folder on shared storage for one job's outputs, state and checkpoints.

    ``every`` sets a trigger interval, such as ``"5 minutes"``, and runs the job until it is stopped. Without it,
    the job processes all available data and terminates. Either way, a restart resumes from the checkpoint.

    ``partitions`` sets the number of state partitions, overriding the Spark session's shuffle partitions.
    Spark fixes this number when the job first starts.
    """

    spark: SparkSession
    path: str
    every: str | None = None
    partitions: int | None = None

    def append(self, df: DataFrame, name: str, *partition_by: str) -> StreamingJob:
        """Append a stream to the Parquet table ``name``."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        query = self._start(
            writer.partitionBy(*partition_by) if partition_by else writer, name
        )
        return StreamingJob([query], lambda: self.read(name, df.schema))

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        off_heap: bool = False,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        Set ``off_heap`` to use RocksDB for state that is not bounded by a watermark.
        """
        with configured(self.spark, _ROCKSDB_STATE_CONF if off_heap else {}):
            return self._start(df.writeStream.foreachBatch(process_batch), name)

    def store(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a batch to the folder ``name``, overwriting any earlier attempt, and read it back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.path}/{name}", mode="overwrite", partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema.toDDL()).parquet(f"{self.path}/{name}")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the folder ``name``, or return an empty DataFrame if it does not exist yet."""
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        empty_df = empty_table(self.spark, schema_ddl)
        if not folders.exists(self.spark, f"{self.path}/{name}"):
            return empty_df
        return (
            self.spark.read.schema(schema_ddl)
            .parquet(f"{self.path}/{name}")
            .select(*empty_df.columns)
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        num_partitions = self.partitions or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        with configured(
            self.spark,
            {_MERGE_BEFORE_SHUFFLE_KEY: True, _SHUFFLE_PARTITIONS_KEY: num_partitions},
        ):
            return (
                writer.outputMode("append")
                .option("checkpointLocation", f"{self.path}/checkpoints/{name}")
                .start()
            )


def batch_state_folder(name: str, batch_id: int) -> str:
    """Return the folder where a batch saves state for the next batch.

    Spark only ever replays the last batch, so alternating between two folders is enough: the state a
    batch reads is not overwritten until that batch has been committed.
    """
    return f"{name}/slot-{batch_id % 2}"
