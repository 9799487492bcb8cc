"""Base classes for streaming jobs, covering checkpoint and table locations, triggers and micro-batch upserts."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemicycle.operators.reshape import union_by_name
from hemicycle.sources.committed import KeyedTable
from hemicycle.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Always keep or delete them together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, with a trigger interval like ``"10 minutes"`` or else ``availableNow``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into its tables.

    Each table records its last batch ID, so a batch replayed after a crash applies only the missing writes.
    A table that is used to compute the changes to other tables must therefore be written last.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so that each action doesn't re-read and re-clean all of its columns.
        batch_df.persist()
        try:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def select_newer_rows(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Return the batch's latest row per key, if the key is new or its ``seq`` is higher than the stored row's.

    The stored row is included as ``replaced``. Rows are ordered by ``seq`` rather than by batch, so late and
    duplicate rows need no watermark.
    """
    payload = F.struct(*(name for name in batch_df.columns if name not in table.key))

    def nest_payload(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *table.key, payload.alias(alias), F.col("seq").alias(f"{alias}_seq")
        )

    combined_df = union_by_name(
        [
            nest_payload(batch_df, "arrived"),
            nest_payload(table.matching(batch_df), "stored"),
        ]
    )
    compared_df = combined_df.groupBy(*table.key).agg(
        F.max_by("arrived", "arrived_seq").alias("latest"),
        F.max_by("stored", "stored_seq").alias("replaced"),
        (
            F.isnull(F.max("stored_seq")) | (F.max("arrived_seq") > F.max("stored_seq"))
        ).alias("is_newer"),
    )
    return compared_df.where("is_newer").select(*table.key, "latest.*", "replaced")
