"""Reshard a corpus of Parquet files with minimal data movement.

A shard is an ordered list of files. A minimum-cost flow from the old shard sizes to the new capacities determines
how many bytes move between shards; each transfer is a contiguous block of rows from the end of its old shard. Only
files that lose rows are rewritten, by the tasks that read them, so no text is shuffled and no shard has to go through
a single task. Existing files are never modified or deleted, so the old layout stays readable if a run fails.

The driver holds one entry per file and per transfer, comparable to Spark's own file listing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemicycle.functions.columns import make_unique_names
from hemicycle.llm.flow import FlowNetwork
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.ordering import with_cumulative_counts
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table

ROW_OVERHEAD = 8

_ROWS_PER_RUN = 4096
# Moving a byte costs more than the cross-zone penalty, so minimizing the total bytes moved takes priority.
_MOVE_COST, _CROSSING_COST = 2, 1


class ShardFile(NamedTuple):
    """A file in a shard, identified by its URL."""

    shard: int
    url: str
    rows: int


class ShardLayout(NamedTuple):
    """The schema of a sharded table and its files in read order."""

    schema: StructType
    files: tuple[ShardFile, ...]


class ShardTransfer(NamedTuple):
    """An assignment of ``size`` bytes from shard ``old`` to shard ``new``. No data moves if the two are equal."""

    old: int
    new: int
    size: int


def row_size_bytes(text: Column | str) -> Column:
    """Return a row's size: the UTF-8 byte length of its text (0 for null) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD


def infer_layout(spark: SparkSession, path: str) -> ShardLayout:
    """Infer the layout of an unpartitioned Parquet table, with one shard per non-empty file, ordered by name."""
    df = spark.read.option("recursiveFileLookup", True).parquet(path)
    return ShardLayout(
        df.schema,
        tuple(
            ShardFile(shard, *file)
            for shard, file in enumerate(_count_rows_per_file(df))
        ),
    )


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[float],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> list[ShardTransfer]:
    """Plan transfers that fill shards in proportion to capacity, minimizing bytes moved, then cross-zone bytes."""
    if min(capacities, default=0) < 0 or not sum(capacities) > 0:
        raise ValueError("capacities must not be negative, and one must be positive")
    total_bytes = sum(sizes.values())
    cumulative_capacities = list(accumulate(map(Fraction, capacities), initial=0))
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        network.connect(("old", shard), ("zone", zone_of(shard)), size, _MOVE_COST)
    for shard, (start, end) in enumerate(
        pairwise(
            total_bytes * boundary // cumulative_capacities[-1]
            for boundary in cumulative_capacities
        )
    ):
        network.connect(("zone", zone_of(shard)), ("new", shard), total_bytes)
        network.connect(("new", shard), "sink", end - start)
    for zone in dict.fromkeys(map(zone_of, [*sorted(sizes), *range(len(capacities))])):
        network.connect(("zone", zone), "backbone", total_bytes, _CROSSING_COST)
        network.connect("backbone", ("zone", zone), total_bytes)
    transfer_sizes = Counter()
    for path, size in network.cheapest_flow("source", "sink"):
        (_, old_shard), (_, new_shard) = path[0], path[-2]
        transfer_sizes[old_shard, new_shard] += size
    return sorted(
        ShardTransfer(*shard_pair, size) for shard_pair, size in transfer_sizes.items()
    )


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: Sequence[float],
    destination: str,
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> ShardLayout:
    """Redistribute a table with a ``text`` column into shards with byte sizes proportional to ``capacities``.

    Rewritten files go under ``destination``, which must not already exist. Rows are never split: each is assigned
    by its middle byte, so a shard deviates from its target size by at most half a row per block boundary.
    All rows are preserved unchanged, including nulls, duplicates and extra columns of any name.
    An empty table gives an empty layout.
    """
    rows_df = _read_shard_files(spark, layout.schema, layout.files)
    sizes = materialize(
        rows_df.select("url", "place", row_size_bytes("row.text").alias("size"))
    )
    file_sizes = dict(sizes.groupBy("url").agg(F.sum("size")).collect())
    shard_sizes = Counter()
    for file in layout.files:
        shard_sizes[file.shard] += file_sizes[file.url]
    byte_boundaries = _compute_byte_boundaries(
        layout.files, file_sizes, plan_transfers(shard_sizes, capacities, zone_of)
    )

    offsets_df = with_cumulative_counts(
        sizes, "place", "size", F.floor(F.col("place") / _ROWS_PER_RUN), ["url"]
    )
    assignments_df = _assign_shards(
        offsets_df, byte_boundaries, F.col("below") + F.floor(F.col("size") / 2)
    )
    row_boundaries = defaultdict(list)
    for url, shard, first_row in (
        assignments_df.groupBy("url", "shard").agg(F.min("place")).collect()
    ):
        row_boundaries[url].append((first_row, shard))

    unchanged_files = [
        file for file in layout.files if row_boundaries[file.url] == [(0, file.shard)]
    ]
    files_to_rewrite = sorted(set(layout.files) - set(unchanged_files))
    if not files_to_rewrite:
        return layout
    [partition_col] = make_unique_names(["shard"], layout.schema.names)
    rewrite_df = _assign_shards(
        _read_shard_files(spark, layout.schema, files_to_rewrite),
        row_boundaries,
        F.col("place"),
    )
    rewrite_df.select("row.*", F.col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(destination)
    written_row_counts = _count_rows_per_file(
        spark.read.schema(layout.schema).parquet(_escape_glob(destination))
    )
    new_files = [
        ShardFile(int(url.split("/")[-2].partition("=")[2]), url, count)
        for url, count in written_row_counts
    ]
    return ShardLayout(
        layout.schema,
        tuple(sorted(unchanged_files + new_files, key=lambda file: file.shard)),
    )


def read_shards(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read all rows, adding or overwriting ``shard`` and ``slot`` (a contiguous, zero-based index within the shard)."""
    next_slot, file_offsets = Counter(), []
    for file in layout.files:
        file_offsets.append((file.url, file.shard, next_slot[file.shard]))
        next_slot[file.shard] += file.rows
    offsets_df = literal_table(
        spark, file_offsets, "url string, shard int, first_slot bigint"
    )
    rows_df = lookup_join(
        _read_shard_files(spark, layout.schema, layout.files),
        offsets_df,
        "url",
        "inner",
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + F.col("place"))
    )
    return rows_df.select(row.alias("row")).select("row.*")


def _compute_byte_boundaries(
    files: Iterable[ShardFile],
    sizes: Mapping[str, int],
    transfers: Iterable[ShardTransfer],
) -> dict[str, list[tuple[int, int]]]:
    """Return each file's (start offset, target shard) pairs. Bytes that don't move come first in each shard."""
    block_starts = defaultdict(lambda: [0])
    target_shards = defaultdict(list)
    for old_shard, new_shard, size in sorted(
        transfers, key=lambda transfer: transfer.old != transfer.new
    ):
        block_starts[old_shard].append(block_starts[old_shard][-1] + size)
        target_shards[old_shard].append(new_shard)
    boundaries, shard_offsets = {}, Counter()
    for shard, url, _ in files:
        start, end = shard_offsets[shard], shard_offsets[shard] + sizes[url]
        blocks = range(
            bisect_right(block_starts[shard], start) - 1,
            bisect_left(block_starts[shard], end),
        )
        boundaries[url] = [
            (block_starts[shard][block] - start, target_shards[shard][block])
            for block in blocks
        ]
        shard_offsets[shard] = end
    return boundaries


def _assign_shards(
    df: DataFrame, boundaries: Mapping[str, Sequence[tuple[int, int]]], position: Column
) -> DataFrame:
    """Add each row's ``shard``, taken from the last boundary in its file at or before ``position``."""
    boundaries_df = literal_table(
        df.sparkSession,
        boundaries.items(),
        "url string, cuts array<struct<start: bigint, shard: int>>",
    )
    preceding_boundaries = F.filter(
        "cuts", lambda boundary: boundary["start"] <= position
    )
    return lookup_join(df, boundaries_df, "url", "inner").withColumn(
        "shard", F.array_max(preceding_boundaries)["shard"]
    )


def _read_shard_files(
    spark: SparkSession, schema: StructType, files: Sequence[ShardFile]
) -> DataFrame:
    """Read each row as a ``row`` struct, along with its file's ``url`` and its index in that file (``place``)."""
    df = spark.read.schema(schema).parquet(
        *(_escape_glob(unquote(file.url)) for file in files)
    )
    metadata = df.metadataColumn("_metadata")
    row = F.struct("*").alias("row")
    return df.select(
        metadata["file_path"].alias("url"), metadata["row_index"].alias("place"), row
    )


def _count_rows_per_file(df: DataFrame) -> list[tuple[str, int]]:
    urls_df = df.select(df.metadataColumn("_metadata")["file_path"].alias("url"))
    return sorted(urls_df.groupBy("url").count().collect())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
