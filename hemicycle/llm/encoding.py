"""SentencePiece encoding using a DataFrame-based lattice, and decoding using a lookup table.

A corpus has far fewer distinct pre-tokens ("words") than total occurrences, so each is segmented only once:

1. Every task dictionary-encodes its texts into blocks: a list of distinct words, and compressed indices into it.
   The blocks are written to a bucketed table and never shuffled.
2. The distinct words of all blocks are segmented by :func:`segment_words`.
3. Each block is joined to compressed lookups of its words' token ids, and expands its indices into token ids.

A word is shuffled once per block regardless of its frequency, so frequent words and duplicates cause no key skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hemicycle.functions.columns import quoted
from hemicycle.llm.batches import iter_row_slices
from hemicycle.llm.expressions import bind, find_all_matches
from hemicycle.llm.shipping import ship_package
from hemicycle.llm.vocabulary import Vocabulary
from hemicycle.operators.sizes import get_shuffle_partitions
from hemicycle.sources.scratch import new_scratch_folder
from hemicycle.sources.tables import literal_table

_BLOCK_SCHEMA = (
    "runs array<struct<codes: binary, bounds: array<int>>>, words array<string>"
)
_RUN_ARROW_TYPE = pa.struct({"codes": pa.binary(), "bounds": pa.list_(pa.int32())})
_VITERBI_PATH_TYPE = "struct<cost: bigint, ids: array<int>, winners: array<struct<start: int, cost: bigint>>>"
_MAX_BUCKETS = 100_000
# A word expands to about 30 lattice edges, so words need more partitions than other rows.
_PARTITIONS_PER_TASK = 2
# Block ids with the same bits from this one up come from a group of 1,024 tasks. A word is segmented once per
# group, which bounds the list of blocks collected for that word.
_COHORT_BIT = 43


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 32 * 2**20
) -> DataFrame:
    """Replace ``text`` with ``ids``, its full token sequence without BOS or EOS tokens.

    Null text yields null ids, and empty text an empty array. All rows are preserved, including duplicates, and
    empty input yields empty output. Other columns pass through, but an existing ``ids`` column is overwritten. A
    block holds about ``block_bytes`` of text, which bounds task memory and doesn't affect the result.
    """
    ship_package(docs.sparkSession)
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in ("text", "ids")
    ]
    row = F.struct(*passthrough_cols, F.isnotnull("text").alias("text"))
    texts = docs.select(row.alias("row"), F.make_valid_utf8("text").alias("text"))
    row_type = texts.schema["row"].dataType
    block_type = StructType.fromDDL(_BLOCK_SCHEMA).add("rows", ArrayType(row_type))
    blocks = _materialize_bucketed(
        texts.mapInArrow(partial(_pack_blocks, vocabulary, block_bytes), block_type)
    )

    joined = blocks.join(
        _build_token_lookups(blocks, vocabulary).hint("merge"), "block", "left"
    ).select("rows", "runs", "parcels")
    encoded = joined.mapInArrow(
        _unpack_blocks,
        StructType().add("row", row_type).add("ids", ArrayType.fromDDL("array<int>")),
    )
    return encoded.select(
        "row.*", F.when(F.col("row.text"), F.col("ids")).alias("ids")
    ).drop("text")


def segment_words(
    words: DataFrame, vocabulary: Vocabulary, key_cols: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the token ``ids`` of each non-empty ``word``. The input must be unique on ``key_cols``.

    Every substring up to the maximum piece length is joined to the piece table, which is bounded by the vocabulary
    size. The matches, plus unmatched single characters, form the edges of the word's lattice.
    """
    piece_rows = zip(vocabulary.pieces, vocabulary.ids, vocabulary.costs)
    pieces = literal_table(
        words.sparkSession, piece_rows, "piece string, id int, cost bigint"
    )
    start = F.col("start")
    end = F.col("end")
    passthrough = F.struct(*map(quoted, words.drop(*key_cols).columns))
    edges = (
        words.select(
            *key_cols,
            passthrough.alias("row"),
            F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.greatest(end - vocabulary.longest_piece, F.lit(0)), end - 1
                )
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
        .join(F.broadcast(pieces), "piece", "left")
        .where(F.isnotnull("id") | (end - start == 1))
        .fillna({"cost": vocabulary.fallback_cost})
        .withColumn("row", F.when(end == 1, F.col("row")))
    )
    lattice = F.sort_array(
        F.collect_list(
            F.struct("end", (end - start).alias("length"), "start", "cost", "id")
        )
    )
    best_ids = _viterbi(lattice, F.col("word"), vocabulary).alias("ids")
    return (
        edges.groupBy(*key_cols)
        .agg(F.first("row", ignorenulls=True).alias("row"), best_ids)
        .select(*key_cols, "row.*", "ids")
    )


def _viterbi(lattice: Column, word: Column, vocabulary: Vocabulary) -> Column:
    """Return the token ids of the best path through a lattice whose edges are sorted by end and length."""

    def has_lower_or_equal_cost(best_paths: Column, edge: Column) -> Column:
        return (
            best_paths[edge["start"]]["cost"] + edge["cost"]
            <= best_paths[edge["end"]]["cost"]
        )

    def has_merge_priority(best_paths: Column, edge: Column) -> Column:
        # The pieces formed to the left of the last piece. Each was merged into the next.
        left_pieces = best_paths[
            F.element_at(best_paths[edge["end"]]["winners"], -1)["start"]
        ]["winners"]
        position = F.array_position(left_pieces["start"], edge["start"]).cast("int")
        return (position > 0) & F.coalesce(
            edge["cost"] < F.get(left_pieces, position)["cost"], F.lit(True)
        )

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        prefix_path = best_paths[edge["start"]]
        end = edge["end"]
        byte_fallback_ids = F.transform(
            find_all_matches(F.hex(F.substring(word, end, 1)), ".."),
            lambda byte: F.conv(byte, 16, 10).cast("int") + vocabulary.first_byte_id,
        )
        ids = F.concat(
            prefix_path["ids"],
            F.when(F.isnull(edge["id"]), byte_fallback_ids).otherwise(
                F.array(edge["id"])
            ),
        )
        best_edge = F.struct(edge["start"].alias("start"), edge["cost"].alias("cost"))

        def build_path(best_edges: Column) -> Column:
            return F.struct(
                (prefix_path["cost"] + edge["cost"]).alias("cost"),
                ids.alias("ids"),
                best_edges.alias("winners"),
            )

        updated_paths = F.array_append(
            F.slice(best_paths, 1, end),
            build_path(F.array_append(best_paths[end]["winners"], best_edge)),
        )
        extended_paths = F.array_append(best_paths, build_path(F.array(best_edge)))
        return (
            F.when(edge["length"] == 1, extended_paths)
            .when(is_preferred(best_paths, edge), updated_paths)
            .otherwise(best_paths)
        )

    is_preferred = has_merge_priority if vocabulary.merges else has_lower_or_equal_cost
    initial_paths = F.array(
        F.struct(F.lit(0), F.array(), F.array()).cast(_VITERBI_PATH_TYPE)
    )
    return F.aggregate(
        lattice,
        initial_paths,
        relax_edge,
        lambda best_paths: F.element_at(best_paths, -1)["ids"],
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, decoded from ``ids``. Ids from :func:`encode` round-trip to exactly the original text.

    Null ids yield null text. Control tokens, null elements and out-of-vocabulary ids are skipped, and invalid UTF-8
    becomes U+FFFD. All rows are preserved. Other columns pass through, but an existing ``text`` is overwritten.
    """
    hex_by_id = {
        token_id: piece.encode().hex()
        for token_id, piece in zip(vocabulary.ids, vocabulary.pieces)
    }
    hex_by_id |= {vocabulary.first_byte_id + byte: f"{byte:02x}" for byte in range(256)}
    hex_lookup = F.split(
        F.lit(
            ",".join(hex_by_id.get(token_id, "") for token_id in range(vocabulary.size))
        ),
        ",",
    )
    raw_bytes = F.unhex(
        F.array_join(
            F.transform("ids", lambda token_id: F.get(hex_lookup, token_id)), ""
        )
    )

    def strip_prefix(text: Column) -> Column:
        stripped = F.substr(text, F.lit(len(vocabulary.prefix) + 1))
        return F.when(text.startswith(vocabulary.prefix), stripped).otherwise(text)

    return encoded.withColumn(
        "text", bind(F.make_valid_utf8(raw_bytes.cast("string")), strip_prefix)
    )


def _materialize_bucketed(blocks: DataFrame) -> DataFrame:
    """Assign each block an id and write a bucketed table, so that a join on ``block`` doesn't shuffle the blocks."""
    spark = blocks.sparkSession
    table_name = f"token_blocks_{uuid4().hex}"
    writer = blocks.withColumn("block", F.monotonically_increasing_id()).write
    writer = writer.bucketBy(min(get_shuffle_partitions(spark), _MAX_BUCKETS), "block")
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_folder(spark, "blocks"),
        compression="zstd",
    )
    bucketed = spark.table(table_name)
    # The catalog entry was only needed to declare the bucketing. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _pack_blocks(
    vocabulary: Vocabulary, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], block_bytes):
            distinct_words, runs = vocabulary.pretokens(batch["text"][row_slice])
            # Assign the lowest codes to frequent words, so that the high bytes compress to almost nothing.
            frequency_order = np.argsort(
                -sum(
                    np.bincount(run.codes, minlength=len(distinct_words))
                    for run in runs
                )
            )
            ranks = np.argsort(frequency_order)
            runs = [
                (_compress_ints(ranks.take(codes)), offsets.tolist())
                for codes, offsets in runs
            ]
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                {
                    "runs": wrap_in_list(pa.array(runs, _RUN_ARROW_TYPE)),
                    "words": wrap_in_list(distinct_words.take(frequency_order)),
                    "rows": wrap_in_list(batch["row"][row_slice]),
                }
            )


def _build_token_lookups(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build each block's compressed lookups (``parcels``): per word, the bitwise NOT of its code, then its token ids."""

    @F.arrow_udf("binary")
    def compress_lists(int_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_ints(int_list.values.to_numpy()) for int_list in int_lists],
            pa.binary(),
        )

    num_partitions = _PARTITIONS_PER_TASK * get_shuffle_partitions(blocks.sparkSession)
    partition_id = F.pmod(
        F.xxhash64("word", F.shiftright("block", _COHORT_BIT)), F.lit(num_partitions)
    ).cast("int")
    block_words = blocks.select(
        "block", F.posexplode("words").alias("code", "word")
    ).withColumn("shelf", partition_id)
    # The next three aggregations reuse this shuffle. One task per partition id keeps the tasks balanced, and stops
    # Spark from coalescing partitions that have few words but many substrings.
    words = block_words.repartitionById(num_partitions, "shelf").groupBy(
        "word", "shelf"
    )
    words = words.agg(F.collect_list(F.struct("block", "code")).alias("askers"))
    segmented = segment_words(words, vocabulary, ["word", "shelf"]).select(
        "shelf", "ids", F.inline("askers")
    )
    entries = F.flatten(
        F.collect_list(F.array_prepend("ids", F.bitwise_not("code")))
    ).alias("entries")
    lookups = (
        segmented.groupBy("block", "shelf")
        .agg(entries)
        .select("block", compress_lists("entries").alias("parcel"))
    )
    return lookups.groupBy("block").agg(F.collect_list("parcel").alias("parcels"))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress int32 values with byte-stream splitting, which compresses far better than interleaved bytes."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(),
        level=1,
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, runs, lookups in (
        block for batch in batches for block in zip(*batch.columns)
    ):
        entries = np.concatenate(
            [np.zeros(0, np.int32), *map(_decompress_ints, lookups.as_py() or ())]
        )
        header_indices = np.flatnonzero(entries < 0)
        token_ids = entries[entries >= 0]
        word_tokens = pa.ListArray.from_arrays(
            np.append(header_indices - np.arange(len(header_indices)), len(token_ids)),
            token_ids,
        )
        word_tokens = word_tokens.take(np.argsort(~entries[header_indices]))
        remaining_rows = rows.values
        for run in runs:
            run_tokens = word_tokens.take(_decompress_ints(run["codes"].as_py()))
            ids = pa.ListArray.from_arrays(
                run_tokens.offsets.take(run["bounds"].values), run_tokens.values
            )
            yield pa.record_batch({"row": remaining_rows[: len(ids)], "ids": ids})
            remaining_rows = remaining_rows[len(ids) :]
