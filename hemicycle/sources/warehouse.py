"""File-based bronze, silver and gold tables (Parquet by default), optionally registered in the SQL catalog."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemicycle.functions.columns import quoted
from hemicycle.sources import files
from hemicycle.sources.scratch import new_scratch_folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
# Quarantined rows and data quality results. Stored alongside the layers and read by path only.
AUDIT = "audit"

_SAFE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_METADATA_FILE = "_table.json"


def to_safe_table_name(label: str) -> str:
    """Convert a label to a name that is safe in paths and SQL. Distinct labels get distinct names."""
    if _SAFE_NAME_PATTERN.fullmatch(label):
        return label
    return f"t_{re.sub('[^a-z0-9]+', '_', label.lower())}_{sha256(label.encode()).hexdigest()[:12]}"


def get_load_id(table_df: DataFrame) -> str:
    """Identify a write of a table by hashing its file names, which Spark makes unique to each write."""
    return sha256(
        "/".join(
            sorted(url.rpartition("/")[2] for url in table_df.inputFiles())
        ).encode()
    ).hexdigest()[:32]


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>``.

    A write is staged under ``<root>/_aside`` and ends with a metadata file that records the schema, so an
    empty table keeps its columns. Only then is the staging folder swapped in. A failed write therefore leaves
    the last good table intact, and the previous version is kept as a backup until the next write reuses its folder.
    ``table_format`` is any file format that the session can write.

    With a ``schema_prefix``, which may be empty, tables are also registered in the session's
    catalog as ``<prefix><layer>.<name>``.
    """

    spark: SparkSession
    root: str
    schema_prefix: str | None = None
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for a one-off run."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    @classmethod
    @contextmanager
    def scratch_in_catalog(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield a temporary warehouse with its own catalog schemas, which are dropped with their tables on exit."""
        warehouse = cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}_",
        )
        try:
            yield warehouse
        finally:
            for layer in LAYERS:
                spark.sql(
                    f"DROP SCHEMA IF EXISTS {warehouse._schema_name(layer)} CASCADE"
                )

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table's folder."""
        if not _SAFE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        return f"{self.root}/{layer}/{name}"

    def sql_name(self, layer: str, name: str) -> str:
        """Return the quoted, schema-qualified name of a table."""
        return f"{self._schema_name(layer)}.{quoted(name)}"

    def exists(self, layer: str, name: str) -> bool:
        """Return whether a table exists and was fully written."""
        return files.exists(self.spark, self._receipt_path(layer, name))

    def notes(self, layer: str, name: str) -> dict:
        """Return the custom metadata passed as ``notes`` when the table was written."""
        return self._receipt(layer, name)["notes"]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table by path. Raises ``FileNotFoundError`` if it is missing or partially written."""
        return self._scan(layer, name, self._receipt(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table through the catalog, registering it first if needed."""
        if not self.spark.catalog.tableExists(self.sql_name(layer, name)):
            self.register(layer, name)
        return self.spark.table(self.sql_name(layer, name))

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "format": self.table_format,
            "partition_by": partition_by,
            "notes": dict(notes or {}),
        }

        def write_table(folder: str) -> None:
            df.write.save(
                folder,
                self.table_format,
                "overwrite",
                partition_by,
                partitionOverwriteMode="static",
            )
            files.write_json_atomic(self.spark, f"{folder}/{_METADATA_FILE}", metadata)

        self._swap_in(self.path(layer, name), write_table)
        self.register(layer, name)
        return self._scan(layer, name, metadata)

    def replace_partition(
        self, layer: str, name: str, value: int, df: DataFrame
    ) -> None:
        """Overwrite one partition with the matching rows of ``df``, even if there are none. Others are untouched."""
        metadata = self._receipt(layer, name)
        column = metadata["partition_by"]
        if column is None:
            raise ValueError(f"{layer}.{name} is not partitioned")
        writer = (
            df.where(F.col(column) == value)
            .drop(column)
            .write.format(metadata["format"])
            .mode("overwrite")
        )
        self._swap_in(f"{self.path(layer, name)}/{column}={value:d}", writer.save)
        self.register(layer, name)

    def withdraw(self, layer: str, name: str) -> None:
        """Unpublish a table by moving its files to a backup folder and removing it from the catalog."""
        if self.exists(layer, name):
            self._set_aside(self.path(layer, name))
            self._unregister(layer, name)

    def create_schemas(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layers' catalog schemas if they don't exist."""
        if self.schema_prefix is None:
            return
        for layer in layers:
            location = self._location(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema_name(layer)} {location}"
            )

    def register(self, layer: str, name: str) -> None:
        """Register a stored table in the catalog as an external table, if ``schema_prefix`` is set."""
        if self.schema_prefix is None or layer not in LAYERS:
            return
        self.create_schemas((layer,))
        self._unregister(layer, name)
        table = self.sql_name(layer, name)
        metadata = self._receipt(layer, name)
        columns = StructType.fromJson(metadata["schema"]).toDDL()
        location = self._location(self.path(layer, name))
        partition_clause = (
            f"PARTITIONED BY ({quoted(metadata['partition_by'])})"
            if metadata["partition_by"]
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING {metadata['format']} {partition_clause} {location}"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(table)

    def _unregister(self, layer: str, name: str) -> None:
        catalog = self.spark.catalog
        if self.schema_prefix is not None and catalog.tableExists(
            table := self.sql_name(layer, name)
        ):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is taken by a table or view that this warehouse doesn't own"
                )
            self.spark.sql(f"DROP TABLE {table}")

    def _swap_in(self, folder: str, write_fn: Callable[[str], None]) -> None:
        staging_folder = self._spares(folder)[0]
        write_fn(staging_folder)
        self._set_aside(folder)
        files.move(self.spark, staging_folder, folder)

    def _set_aside(self, folder: str) -> None:
        if files.exists(self.spark, folder):
            files.move(self.spark, folder, self._spares(folder)[-1])

    def _spares(self, folder: str) -> list[str]:
        """Return the two staging/backup paths, existing ones first. At most one exists while ``folder`` does."""
        paths = [
            f"{self.root}/_aside{folder.removeprefix(self.root)}.{suffix}"
            for suffix in "ab"
        ]
        return sorted(paths, key=lambda path: not files.exists(self.spark, path))

    def _location(self, path: str) -> str:
        """Build a ``LOCATION`` clause, qualifying the path so the catalog can't resolve it against its own folder."""
        return "LOCATION '{}'".format(
            re.sub(r"(['\\])", r"\\\1", files.qualify_path(self.spark, path))
        )

    def _schema_name(self, layer: str) -> str:
        if self.schema_prefix is None:
            raise ValueError(
                "this warehouse has no catalog names; give it a schema_prefix"
            )
        return quoted(self.schema_prefix + layer)

    def _receipt_path(self, layer: str, name: str) -> str:
        return f"{self.path(layer, name)}/{_METADATA_FILE}"

    def _receipt(self, layer: str, name: str) -> dict:
        if not self.exists(layer, name):
            raise FileNotFoundError(
                f"the table at {self.path(layer, name)} is missing or half-written"
            )
        return {
            "format": "parquet",
            **files.read_json(self.spark, self._receipt_path(layer, name)),
        }

    def _scan(self, layer: str, name: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.load(self.path(layer, name), metadata["format"], schema)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )
