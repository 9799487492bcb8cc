"""Streaming alerts for expense outliers and high ingestion error rates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.analytics.anomalies import (
    PEER_GROUP_COLUMNS,
    Z_THRESHOLD,
    get_expenses_with_state,
    compute_peer_group_stats,
)
from hemicycle.ingest.responses import is_answered
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.outliers import exceeds_threshold, zscore
from hemicycle.silver.conform import conform_raw_rows
from hemicycle.silver.entities import EXPENSES
from hemicycle.sources.committed import KeyedTable
from hemicycle.streaming.job import UpsertJob


class ExpenseAlerts(UpsertJob):
    """Alert on incoming raw expenses that are z-score outliers against the baseline for their category and state.

    Call :meth:`learn` once before the first run. Each record is scored independently: a correction may
    raise its own alert and never retracts an earlier one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members_df: DataFrame,
        threshold: float = Z_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.members = members_df
        self.threshold = threshold
        self.baseline = KeyedTable(spark, f"{folder}/baseline", PEER_GROUP_COLUMNS)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ["seq"])

    def learn(self, historical_expenses_df: DataFrame) -> None:
        """Store each peer group's mean and standard deviation over silver expenses as the scoring baseline."""
        stats_df = compute_peer_group_stats(historical_expenses_df, self.members)
        baseline_df = stats_df.select(
            *PEER_GROUP_COLUMNS,
            F.col("mean").alias("media_grupo"),
            F.col("deviation").alias("desvio_grupo"),
        )
        self.baseline.upsert(baseline_df, self.baseline.last_batch() + 1)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_raw_rows(stream_df, EXPENSES).select(
            "seq", *EXPENSES.key, "tipo_despesa", "valor_liquido"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        expenses_df = get_expenses_with_state(
            deduplicate_latest(batch_df, ["seq"]), self.members, "seq"
        )
        scored_df = lookup_join(
            expenses_df, self.baseline.read(), PEER_GROUP_COLUMNS, "inner"
        ).select(
            "seq",
            *EXPENSES.key,
            *PEER_GROUP_COLUMNS,
            "valor_liquido",
            "media_grupo",
            "desvio_grupo",
            zscore("valor_liquido", "media_grupo", "desvio_grupo").alias("zscore"),
        )
        self.alerts.upsert(
            scored_df.where(exceeds_threshold("zscore", self.threshold)), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class IngestAlerts(UpsertJob):
    """Alert on each endpoint and tumbling window of the request log whose error rate is too high.

    The state store holds two counts per endpoint and window, so it grows with time rather than traffic.
    Run this job in a session with few shuffle partitions, since each writes a state file per batch.
    By default all late data is counted; set ``lateness``, e.g. ``"30 days"``, to evict old windows by watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "10 minutes",
        min_attempts: int = 5,
        max_error_rate: Fraction = Fraction(1, 5),
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.span = window_duration
        self.min_attempts = min_attempts
        self.tolerated = max_error_rate
        self.lateness = lateness
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", ["endpoint", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.lateness:
            stream_df = stream_df.withWatermark("requested_at", self.lateness)
        counts_df = stream_df.groupBy(
            "endpoint", F.window("requested_at", self.span)
        ).agg(
            F.count("*").alias("attempts"), F.count_if(~is_answered()).alias("errors")
        )
        return counts_df.selectExpr(
            "endpoint",
            "window.start AS window_start",
            "attempts",
            "errors",
            "errors / attempts AS error_rate",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts = F.col("attempts")
        errors = F.col("errors")
        exceeds_error_rate = (
            errors * self.tolerated.denominator > attempts * self.tolerated.numerator
        )
        self.alerts.upsert(
            batch_df,
            batch_id,
            remove=~(exceeds_error_rate & (attempts >= self.min_attempts)),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
