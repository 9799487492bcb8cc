"""Incrementally ingest new files from the landing zone into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hemicycle.sources.jsonl import mark_corrupt
from hemicycle.sources.landing import jsonl_files
from hemicycle.streaming.job import StreamJob

_LINES_SCHEMA = (
    "delivery string, file_name string, endpoint string, line_text string, corrupt boolean,"
    " ingest_ts timestamp, load_run int"
)


class NewFilesToBronze(StreamJob):
    """Append each non-blank line of :func:`~hemicycle.sources.landing.stream_landing` exactly once.

    Each row holds the raw text, its source file, a ``corrupt`` flag, the ingestion timestamp and the
    number of the run that loaded it.
    """

    def __init__(self, spark: SparkSession, folder: str, load_run: int):
        super().__init__(spark, folder)
        self.load_run = load_run

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        audit_columns = {
            "ingest_ts": F.current_timestamp(),
            "load_run": F.lit(self.load_run),
        }
        lines_df = (
            mark_corrupt(jsonl_files(stream_df))
            .where(F.isnotnull("corrupt"))
            .withColumns(audit_columns)
        )
        return lines_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/lines"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_LINES_SCHEMA).parquet(f"{self.folder}/lines")

    def files_taken(self) -> DataFrame:
        """Return the valid and corrupt line counts of each ingested file, with the run that loaded it."""
        return (
            self.result()
            .groupBy("delivery", "file_name", "load_run")
            .agg(
                F.count_if(~F.col("corrupt")).alias("records"),
                F.count_if("corrupt").alias("corrupt"),
            )
        )
