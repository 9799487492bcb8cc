"""Main-text extraction from web pages, using container paths learned per host.

In isolation, a page with a short article and long comments is easily extracted incorrectly. However, a host
generates its pages from a few templates. Each page therefore votes for the tag-and-class path of its top-scoring
container, votes are aggregated per host, and the pages are parsed again and extracted using the top-voted paths.
Only votes and distinct layouts are shuffled: pages with the same containers are matched to the learned paths once,
regardless of how many templates their host has.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hemicycle.functions.columns import make_unique_names
from hemicycle.llm.expressions import bind
from hemicycle.llm.markup import ParsedPage
from hemicycle.llm.shipping import ship_package
from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import materialize

_OUTLINE_SCHEMA = """
    blocks array<string>, containers array<struct<score: double, path: string, plural: boolean, first: int, end: int>>
"""
_HOST_PATTERN = (
    r"\A\s*(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?(\[[^\]]*+\]|[^/?#:]++)"
)
_PAGE_BATCH_SIZE = 256
_MIN_VOTES = 2


def learn_host_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return each ``host`` and ``path`` that has at least ``min_votes``, with its ``votes`` count.

    Votes are deduplicated by main text, so neither duplicate pages nor a notice repeated on every page can win.
    Pages with no host or no text are ignored.
    """
    return _count_path_votes(_build_page_votes(pages), min_votes)


def extract_text(pages: DataFrame, host_paths: DataFrame | None = None) -> DataFrame:
    """Replace ``html`` with its main ``text`` and the ``path`` it was extracted from. The host comes from ``url``.

    Each page uses the top-voted path it contains among its host's ``host_paths``, which default to the result of
    :func:`learn_host_paths`; ties go to the path that sorts first.
    A page with no matching path or no host falls back to its top-scoring container; ties go to the path that sorts last.
    Character references are decoded, whitespace is collapsed to one space, and blocks are joined with newlines.

    Pages are parsed in full, and malformed markup is tolerated. A null, empty or boilerplate-only page yields empty
    text. All rows are preserved, including duplicates, and empty input yields empty output. Other columns pass
    through, but existing ``text`` and ``path`` columns are overwritten.
    """
    page_votes = materialize(_build_page_votes(pages))
    host_paths = (
        _count_path_votes(page_votes, _MIN_VOTES)
        if host_paths is None
        else host_paths.select("host", "path", "votes")
    )
    layout_col, override_col, outline_col, selected_col = make_unique_names(
        ["layout", "agreed", "outline", "chosen"], pages.columns
    )
    containers = F.col(outline_col)["containers"]
    parsed = pages.withColumn(outline_col, _parse_outline("html")).withColumn(
        layout_col, _layout_hash(_extract_host("url"), containers)
    )
    with_overrides = lookup_join(
        parsed.drop("html"),
        _find_path_overrides(page_votes, host_paths).toDF(layout_col, override_col),
        layout_col,
    )

    path = F.coalesce(override_col, F.array_max(containers)["path"])
    matching = bind(
        path,
        lambda target_path: F.filter(
            containers, lambda container: container["path"] == target_path
        ),
    )
    selected = bind(
        matching,
        lambda matches: F.when(matches[0]["plural"], matches).otherwise(
            F.array(F.array_max(matches))
        ),
    )
    return (
        with_overrides.withColumn(selected_col, selected)
        .withColumns(
            {
                "text": _join_block_text(
                    F.col(outline_col)["blocks"], F.col(selected_col)
                ),
                "path": F.col(selected_col)[0]["path"],
            }
        )
        .drop(layout_col, override_col, outline_col, selected_col)
    )


def _build_page_votes(pages: DataFrame) -> DataFrame:
    """For each page with a ``host``, return its ``layout`` hash, ``paths``, ``best`` path and ``content`` hash."""
    ship_package(pages.sparkSession)
    pages_with_host = pages.select(_extract_host("url").alias("host"), "html").where(
        F.col("host") != ""
    )
    containers = F.col("outline.containers")
    best_container = F.array_max(containers)
    return pages_with_host.select(
        "host", _parse_outline("html").alias("outline")
    ).select(
        "host",
        _layout_hash(F.col("host"), containers).alias("layout"),
        F.array_distinct(containers["path"]).alias("paths"),
        best_container["path"].alias("best"),
        F.when(
            best_container["score"] > 0,
            F.xxhash64(
                _join_block_text(F.col("outline.blocks"), F.array(best_container))
            ),
        ).alias("content"),
    )


def _count_path_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    grouped = page_votes.where(F.isnotnull("content")).groupBy(
        "host", F.col("best").alias("path")
    )
    return grouped.agg(F.count_distinct("content").alias("votes")).where(
        F.col("votes") >= min_votes
    )


def _find_path_overrides(page_votes: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Return each ``layout`` whose top-voted ``path`` differs from its own top-scoring path."""
    layouts = page_votes.select(
        "host", "layout", "best", F.explode("paths").alias("path")
    ).distinct()
    matches = lookup_join(layouts, host_paths, ["host", "path"], "inner").groupBy(
        "layout", "best"
    )
    top_voted = matches.agg(
        F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path")
    )
    return top_voted.where(F.col("path") != F.col("best")).select("layout", "path")


def _layout_hash(host: Column, containers: Column) -> Column:
    """Hash everything that determines a page's extraction path: its host, its paths and its top-scoring path."""
    paths = F.sort_array(F.array_distinct(containers["path"]))
    return F.sha2(
        F.to_json(F.concat(F.array(host, F.array_max(containers)["path"]), paths)), 256
    )


def _extract_host(url_col: str) -> Column:
    return F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1)


def _join_block_text(blocks: Column, containers: Column) -> Column:
    non_empty = F.filter(
        containers, lambda container: container["end"] > container["first"]
    )
    indices = F.array_distinct(
        F.flatten(
            F.transform(
                non_empty,
                lambda container: F.sequence(container["first"], container["end"] - 1),
            )
        )
    )
    return F.array_join(F.transform(indices, lambda i: blocks[i]), "\n")


def _parse_outline(html_col: str) -> Column:
    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def to_outline(page: ParsedPage) -> tuple:
        return page.blocks, [
            (c.score, c.path, c.plural, c.first, c.end) for c in page.containers
        ]

    @F.arrow_udf(schema)
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (
            pages.slice(start, _PAGE_BATCH_SIZE).to_pylist()
            for start in range(0, len(pages) + 1, _PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array([to_outline(ParsedPage(p or "")) for p in chunk], arrow_type)
                for chunk in chunks
            ]
        )

    # Mark as nondeterministic, or Spark parses each page twice: for a filter on the result and for the projection.
    return parse_pages.asNondeterministic()(F.make_valid_utf8(html_col))
