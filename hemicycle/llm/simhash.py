"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before comparison, so any number of exact copies counts as one fingerprint. The
distinct fingerprints are linked by :mod:`hemicycle.llm.pigeonhole`, and each connected component forms a group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hemicycle.functions.columns import make_unique_names, quoted, row_hash
from hemicycle.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import lookup_join, with_group_aggregates
from hemicycle.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's ``bigint`` SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_simhash(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(value.as_py() or b"") for value in texts),
                np.int64,
            )
        )

    return simhash_udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and links are
    transitive. Texts are not truncated. Null and blank texts share fingerprint 0 and are linked like any other.
    Duplicate rows and ids are preserved. ``component_id`` is null only if every id in the group is null. Empty
    input gives empty output, and other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, F.col("doc_id"), max_distance
    ).withColumnRenamed("leader", "component_id")
    return lookup_join(fingerprints_df, representatives_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row hash.
    """
    key_cols = make_unique_names(["row_id", "row_hash"], docs.columns)
    keyed_df = docs.withColumns(
        dict(zip(key_cols, [F.coalesce("doc_id", F.lit(0)), row_hash(docs)]))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), *key_cols).alias("rank")
    fingerprints_df = materialize(
        keyed_df.select(
            sort_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, F.col("rank"), max_distance
    )
    retained_keys_df = materialize(
        representatives_df.select(
            *(F.col("leader")[name].alias(name) for name in key_cols)
        ).distinct()
    )
    # Duplicates are dropped map-side before the only shuffle of the texts, and the join reuses that partitioning.
    return (
        keyed_df.dropDuplicates(key_cols)
        .join(retained_keys_df, key_cols)
        .select(*map(quoted, docs.columns))
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``sort_key`` in its group as ``leader``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).toDF("fingerprint", "group")
    groups_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    return with_group_aggregates(
        materialize(groups_df), ["group"], leader=F.min("least")
    ).select("fingerprint", "leader")
