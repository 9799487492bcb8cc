"""Plain Parquet tables with atomic commits.

A write puts its data in folders that readers don't see, then replaces a small commit marker file that lists the
active folders. A failed write leaves the marker, and so the table, unchanged. Each table supports a single writer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.joins import equi_join, lookup_join
from hemicycle.operators.reshape import union_by_name, conform_to_schema
from hemicycle.operators.sizes import rows_per_task
from hemicycle.sources import files
from hemicycle.sources.scratch import materialize, scratch_scope

_BUCKET, _SIDE = "key_bucket", "bucket_side"
_SLICE = "_bucket_slice"
_STAYS = "_row_stays"
_RANK = "_row_rank"


class _CommittedTable:
    """Base class for tables with a commit marker. Commits are identified by batch IDs starting at 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if nothing has been committed."""
        return self._marker().get("batch", -1)

    def _marker(self) -> dict:
        path = f"{self.path}/_committed.json"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _commit(self, batch_id: int, schema: StructType, **metadata) -> None:
        marker = {"batch": batch_id, "schema": schema.jsonValue(), **metadata}
        files.write_json_atomic(
            self.spark, f"{self.path}/_committed.json", marker, replace=True
        )

    def _scan(self, marker: dict, folders: Iterable[str]) -> DataFrame:
        if not marker:
            raise FileNotFoundError(f"nothing was written to {self.path} yet")
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            *paths
        )


def _merge_schema(marker: dict, incoming: StructType) -> StructType:
    existing = StructType.fromJson(marker["schema"]) if marker else StructType()
    for field in incoming:
        if (
            field.name in existing.names
            and field.simpleString() != existing[field.name].simpleString()
        ):
            raise ValueError(
                f"{field.simpleString()} doesn't fit {existing[field.name].simpleString()}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


class AppendTable(_CommittedTable):
    """An append-only table with additive schema evolution. Existing rows are never rewritten."""

    def read(self) -> DataFrame:
        """Return all rows. Columns added by later appends are null in older rows."""
        marker = self._marker()
        return self._scan(marker, marker.get("folders", ()))

    def figures(self) -> dict:
        """Return the metrics committed with the last append, or an empty dict before the first."""
        return self._marker().get("figures", {})

    def append(
        self, df: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> dict:
        """Append ``df``. ``metrics`` are aggregates over the new rows, stored in the same commit and returned."""
        marker = self._marker()
        folder = f"rows-{uuid4().hex}"
        metric_values = {}
        schema = _merge_schema(marker, df.schema)
        df.write.parquet(f"{self.path}/{folder}")
        if metrics:
            written_df = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
            metric_values = (
                written_df.agg(
                    *(metric.alias(name) for name, metric in metrics.items())
                )
                .first()
                .asDict()
            )
        self._commit(
            marker.get("batch", -1) + 1,
            schema,
            folders=[*marker.get("folders", ()), folder],
            figures=metric_values,
        )
        return metric_values


class KeyedTable(_CommittedTable):
    """A hash-bucketed table with one row per key. Key comparison is null-safe.

    A batch reads and rewrites only the affected buckets, and reads are plain scans. Each bucket is double-buffered
    across two folders (its sides), so storage never exceeds twice the table size and an in-flight reader survives
    one further commit. The first write fixes the number of buckets from ``spark.hemicycle.buckets``.
    Set ``bucket_by`` to a subset of the key to co-locate rows that share those columns in one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)

    def read(self) -> DataFrame:
        """Return all rows."""
        marker = self._marker()
        return self._buckets(marker, marker.get("sides", ()))

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join the table with ``df`` on ``bucket_by``. A new table returns no rows, with the schema of ``df``."""
        if not self._marker():
            return df.limit(0)
        keys_df = df.select(*self.bucket_by).distinct()
        return lookup_join(
            self.read_buckets_of(df),
            keys_df,
            self.bucket_by,
            "left_semi",
            null_safe=True,
        )

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Return all stored rows in the buckets that the rows of ``df`` hash to."""
        marker = self._marker()
        return self._buckets(
            marker, df.agg(F.collect_set(self._stored_bucket(marker))).first()[0]
        )

    def shares_bucket_with(self, df: DataFrame) -> Column:
        """Return a predicate for rows that hash to the same bucket of the stored table as any row of ``df``."""
        bucket = self._stored_bucket(self._marker())
        return bucket.isin(df.agg(F.collect_set(bucket)).first()[0])

    def bucket_of(self, df: DataFrame) -> Column:
        """Return the bucket ID expression for the rows of ``df``. Also works before the first write."""
        return self._bucket(df.schema, self._bucket_count(self._marker()))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        remove: Column | None = None,
        counted: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys of rows matching ``remove``.

        Replaying a committed batch is a no-op, so the operation is idempotent.

        ``counted`` takes precomputed row counts by :meth:`bucket_of` and saves a pass over ``df`` if ``remove`` is
        not set. The counts may be overestimates, but must list exactly the buckets that receive rows.
        """
        marker = self._marker()
        if batch_id > marker.get("batch", -1):
            with scratch_scope(self.spark):
                should_materialize = marker.get("sides") and (
                    counted is None or remove is not None
                )
                self.merge(
                    materialize(df) if should_materialize else df,
                    batch_id,
                    remove,
                    counted=counted,
                )

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        remove: Column | None = None,
        derived: Mapping[str, Column] | None = None,
        order: str | None = None,
        counted: Mapping[str, int] | None = None,
    ) -> None:
        """Like :meth:`upsert`, for materialized or cached input. The input and affected buckets are shuffled once.

        ``derived`` adds columns to the incoming rows. They are computed last to keep them out of the shuffle.
        With ``order``, duplicate keys are allowed and the row with the highest value in that column is kept. Ties go
        to the existing row, so late and duplicate rows have no effect.
        """
        marker, derived = self._marker(), dict(derived or {})
        if batch_id <= marker.get("batch", -1):
            return
        schema = _merge_schema(marker, df.withColumns(derived).schema)
        sides = marker.get("sides", {})
        num_buckets = self._bucket_count(marker)
        bucket = self._bucket(schema, num_buckets)
        is_retained = F.lit(True) if remove is None else ~remove.eqNullSafe(True)
        if counted is None or remove is not None:
            # Collects only one row per bucket.
            bucket_stats = (
                df.groupBy(bucket).agg(F.count("*"), F.bool_or(is_retained)).collect()
            )
            sizes = {bucket_id: size for bucket_id, size, _ in bucket_stats}
            nonempty_buckets = {
                bucket_id for bucket_id, _, any_retained in bucket_stats if any_retained
            }
        else:
            sizes, nonempty_buckets = dict(counted), set(counted)

        candidates_df = df.withColumn(_STAYS, is_retained)
        if sizes.keys() & sides.keys():
            existing_df = self._buckets(marker, sizes)
            candidates_df = union_by_name([existing_df, candidates_df])
            for bucket_id in sizes.keys() & sides.keys():
                sizes[bucket_id] += self._stored_rows(bucket_id, sides[bucket_id])
            if sizes.keys() != nonempty_buckets:
                unmatched_df = equi_join(
                    existing_df, df.select(*self.key), self.key, "anti", null_safe=True
                )
                nonempty_buckets.update(
                    unmatched_df.agg(F.collect_set(bucket)).first()[0]
                )

        target_sides = {
            bucket_id: 1 - sides.get(bucket_id, 1) for bucket_id in nonempty_buckets
        }
        if target_sides:
            is_existing = F.isnull(_STAYS)
            rank = F.struct(order, is_existing) if order else F.col(_STAYS)
            partitioned_df = self._dealt_out(
                candidates_df.withColumn(_BUCKET, bucket), sizes, target_sides
            ).withColumn(_RANK, rank)
            merged_df = deduplicate_latest(
                partitioned_df, [_BUCKET, _SIDE, _SLICE, *self.key], _RANK
            ).where(is_existing | F.col(_STAYS))
            derived_columns = {
                name: F.when(is_existing, F.col(name)).otherwise(value)
                for name, value in derived.items()
            }
            self._write(
                conform_to_schema(merged_df, schema)
                .withColumns(derived_columns)
                .drop(_SLICE, _STAYS, _RANK)
            )
        unchanged_sides = {
            bucket_id: side
            for bucket_id, side in sides.items()
            if bucket_id not in sizes
        }
        self._commit(
            batch_id, schema, buckets=num_buckets, sides=unchanged_sides | target_sides
        )

    def _bucket_count(self, marker: dict) -> int:
        return marker.get("buckets") or int(
            self.spark.conf.get("spark.hemicycle.buckets", "16")
        )

    def _stored_rows(self, bucket_id: str, side: int) -> int:
        """Count a bucket's rows from Parquet footers, without a scan. A bucket has one file per write task."""
        folder = f"{self.path}/{_BUCKET}={bucket_id}/{_SIDE}={side}"
        part_files = (
            name
            for name in files.list_folder(self.spark, folder)
            if name.startswith("part-")
        )
        return sum(
            files.count_parquet_rows(self.spark, f"{folder}/{name}")
            for name in part_files
        )

    def _stored_bucket(self, marker: dict) -> Column:
        return self._bucket(StructType.fromJson(marker["schema"]), marker["buckets"])

    def _bucket(self, schema: StructType, num_buckets: int) -> Column:
        key_hash = F.xxhash64(
            *(F.col(name).cast(schema[name].dataType) for name in self.bucket_by)
        )
        return F.pmod(key_hash, F.lit(num_buckets)).cast("string")

    def _buckets(self, marker: dict, bucket_ids: Iterable[str]) -> DataFrame:
        sides = marker.get("sides", {})
        return self._scan(
            marker,
            (f"{_BUCKET}={n}/{_SIDE}={sides[n]}" for n in bucket_ids if n in sides),
        )

    def _dealt_out(
        self, df: DataFrame, sizes: Mapping[str, int], target_sides: Mapping[str, int]
    ) -> DataFrame:
        """Repartition each bucket by key hash into task-sized slices, each written as one file."""
        num_slices = ceil(max(sizes.values()) / rows_per_task(self.spark))
        side = (
            F.col(_BUCKET)
            .isin(
                [
                    bucket_id
                    for bucket_id, target_side in target_sides.items()
                    if target_side
                ]
            )
            .cast("int")
        )
        sliced_df = df.withColumn(_SLICE, F.pmod(F.hash(*self.key), F.lit(num_slices)))
        return sliced_df.repartition(
            len(sizes) * num_slices, _BUCKET, _SLICE
        ).withColumn(_SIDE, side)

    def _write(self, df: DataFrame) -> None:
        writer = (
            df.write.partitionBy(_BUCKET, _SIDE)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path, compression="zstd")
