"""Metrics and pagination checks for ingestion runs, computed from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.links import parse_next_page
from hemicycle.ingest.requests import PAGE, REQUEST
from hemicycle.ingest.responses import is_answered
from hemicycle.operators.chains import traverse_chains
from hemicycle.operators.joins import equi_join
from hemicycle.operators.ordering import with_cumulative_counts
from hemicycle.sources.scratch import materialize

_LOAD_KEY_COLUMNS = ("run_id", "endpoint")
_HTTP_TOO_MANY_REQUESTS = 429


def compute_run_metrics(request_log_df: DataFrame) -> DataFrame:
    """Compute volume, error and latency metrics per run and endpoint. The p95 latency is exact, taken from a histogram."""
    error_count = F.count_if(~is_answered())
    totals_df = request_log_df.groupBy(*_LOAD_KEY_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.count_distinct(F.struct("parent_id", "ano", "pagina")).alias("pages"),
        error_count.alias("errors"),
        F.count_if(F.col("status") == _HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        (error_count / F.count("*")).alias("error_rate"),
        F.coalesce(
            F.sum(F.when(is_answered(), F.octet_length("body"))), F.lit(0)
        ).alias("body_bytes"),
        F.avg("latency_ms").alias("latency_mean"),
    )
    histogram_df = (
        request_log_df.where(F.isnotnull("latency_ms"))
        .groupBy(*_LOAD_KEY_COLUMNS, "latency_ms")
        .count()
    )
    cumulative_df = with_cumulative_counts(
        histogram_df,
        "latency_ms",
        "count",
        F.shiftright("latency_ms", 16),
        _LOAD_KEY_COLUMNS,
    )
    p95_df = cumulative_df.where(
        "100 * below < 95 * among AND 95 * among <= 100 * (below + tied)"
    )
    return totals_df.join(
        p95_df.select(*_LOAD_KEY_COLUMNS, F.col("latency_ms").alias("latency_p95")),
        list(_LOAD_KEY_COLUMNS),
        "left",
    )


def check_pagination_chains(request_log_df: DataFrame) -> DataFrame:
    """Check that paginated loads are complete by following each request's ``Link`` headers from page 1.

    A chain is ``complete`` if it ends on a page without a next link, ``cut`` if it reaches a page
    without a successful response, and ``stalled`` if a link doesn't point to a later page. ``unvisited``
    counts successfully fetched pages that the chain never reaches.
    """
    pages_df = request_log_df.groupBy(*PAGE).agg(
        F.bool_or(is_answered()).alias("answered"),
        F.min_by(
            parse_next_page("link_header", "pagina"),
            F.when(is_answered(), F.col("seq")),
        ).alias("linked"),
    )
    pages_df = materialize(pages_df)
    next_page = F.col("linked")
    edges_df = pages_df.where("answered").select(
        *REQUEST,
        F.col("pagina").alias("step"),
        F.when(next_page > F.col("pagina"), next_page).alias("target"),
        F.when(next_page.isNull(), "complete").otherwise("stalled").alias("label"),
    )
    requests_df = pages_df.groupBy(*REQUEST).agg(
        F.count_if("answered").alias("answered")
    )
    visited_count = F.coalesce("visited", F.lit(0))
    return equi_join(
        requests_df,
        traverse_chains(edges_df, REQUEST, start=1),
        REQUEST,
        "left",
        null_safe=True,
    ).select(
        *REQUEST,
        visited_count.alias("pages"),
        F.col("last_step").cast("int").alias("last_page"),
        F.coalesce(F.when(F.isnull("target"), F.col("label")), F.lit("cut")).alias(
            "ending"
        ),
        (F.col("answered") - visited_count).alias("unvisited"),
    )
