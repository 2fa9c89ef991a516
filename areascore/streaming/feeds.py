"""File stream source for vendor feeds and a base class for micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from areascore.frames import SHUFFLE_PARTITIONS, get_shuffle_partitions
from areascore.session import overriding
from areascore.sources.keyed_table import KeyedTable
from areascore.sources.schemas import TABLES
from areascore.sources.storage import scratch_folder, scratch_scope
from areascore.sources.tables import Tables

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, deduplicating across micro-batches.

    Streaming deduplication shuffles every duplicate to the task that holds the key's state, so
    rows are first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class StreamJob(ABC):
    """Base class for a streaming query that keeps its checkpoint, state and output in one folder.

    Duplicates and late rows can arrive at any time, so state is never evicted by a watermark. It is
    therefore kept on disk in RocksDB, unless the session configures another state store.
    """

    feed_table: str

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        self.spark = spark
        self.inputs = Tables(spark, input_dir)
        self.folder = folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new or changed rows to pass to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, replacing any partial output for the same batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def prepare(self) -> None:
        """Load resources shared by all micro-batches. Called once per ``start``."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Without a trigger ``interval`` (e.g. "5 minutes"), process the available files and stop. The
        state partition count is fixed on the first run and defaults to the shuffle partition count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        self.prepare()
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = {
            SHUFFLE_PARTITIONS: str(
                state_partitions or get_shuffle_partitions(stream_df)
            ),
            STATE_STORE: self.spark.conf.get(STATE_STORE, None) or ROCKSDB,
        }
        with overriding(self.spark, settings):
            return writer.start()

    def table(self, key: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", key)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that reading it repeatedly updates state only once.

        It is read back in the main session because joins in the stream's session cannot adapt to skew.
        """
        path = scratch_folder(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)
