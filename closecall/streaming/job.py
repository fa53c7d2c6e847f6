"""Base classes that configure the sources, checkpoint and trigger of a streaming job."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from closecall.operators.selection import union_by_name
from closecall.sources.tables import KeyedTable
from closecall.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A job that streams Parquet files from landing directories into a warehouse.

    ``inputs`` maps each source table to its read schema. The checkpoint is stored in the
    warehouse, so a new instance on the same warehouse resumes the stream.
    """

    name: ClassVar[str]
    inputs: ClassVar[Mapping[str, StructType]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        """Build the transformation and sink for the input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``landing_dir/<input>`` for every input.

        With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it processes
        the available files and stops. ``max_files`` limits the files per input in each micro-batch.
        """
        options = {"recursiveFileLookup": True} | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )
        streams = {
            name: self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{landing_dir}/{name}")
            for name, schema in self.inputs.items()
        }
        checkpoint_path = self.warehouse.root.path_of("checkpoints", self.name)
        writer = self.writer(streams).option("checkpointLocation", checkpoint_path)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


class MergingJob(StreamJob):
    """A job that merges micro-batches into tables. Spark may retry a batch on restart, so merges must be idempotent."""

    @abstractmethod
    def apply(self, batch_id: int, *input_dfs: DataFrame) -> None:
        """Merge one micro-batch, given as one DataFrame per input."""

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        # Union all inputs into one query so they share a checkpoint and the tables have a single writer.
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_dfs = [
                batch_df.where(F.col("_input") == name).select(schema.names)
                for name, schema in self.inputs.items()
            ]
            self.apply(batch_id, *input_dfs)

        tagged_df = union_by_name(
            df.withColumn("_input", F.lit(name)) for name, df in streams.items()
        )
        return tagged_df.writeStream.foreachBatch(process_batch)

    def batch_name(self, batch_id: int) -> str:
        """Return the batch name used for idempotent appends."""
        return f"{self.name}-{batch_id:010d}"


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to a table that uses batch IDs as its progress marker."""
    return table.mark is not None and table.mark >= batch_id
