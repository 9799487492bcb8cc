"""Test the warehouse, keyed and append-only tables, scratch storage and the landing folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hemicycle.sources.committed import AppendTable, KeyedTable
from hemicycle.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from hemicycle.sources.tables import literal_table
from hemicycle.sources.warehouse import GOLD, Warehouse, to_safe_table_name
from tests.support import get_data_file_mtimes, physical_plan, rows

LINES_SCHEMA = "seq int, delivery string, file_name string, line_text string"


def make_key_value_table(spark, *records):
    return literal_table(spark, records, "key int, value string")


def test_write_overwrites_rows_and_schema_for_catalog_and_path_reads(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), schema_prefix="replacing_"
    )
    warehouse.write(GOLD, "t", spark.range(3))
    warehouse.write(
        GOLD,
        "t",
        make_key_value_table(spark, (1, "a"), (None, "b")),
        partition_by="key",
    )
    assert rows(warehouse.read(GOLD, "t")) == [(1, "a"), (None, "b")]
    assert rows(spark.sql("SELECT key, value FROM replacing_gold.t")) == [
        (1, "a"),
        (None, "b"),
    ]

    empty_df = warehouse.write(
        GOLD, "t", make_key_value_table(spark), partition_by="key"
    )
    assert (
        empty_df.columns == ["key", "value"]
        and empty_df.count() == warehouse.table(GOLD, "t").count() == 0
    )


def test_write_refuses_to_overwrite_table_not_owned_by_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), schema_prefix="taken_")
    spark.sql("CREATE SCHEMA taken_gold")
    spark.range(2).write.saveAsTable("taken_gold.t")
    with pytest.raises(ValueError, match="doesn't own"):
        warehouse.write(GOLD, "t", spark.range(5))
    assert spark.table("taken_gold.t").count() == 2


def test_failed_write_preserves_previous_table_or_partition(spark, warehouse):
    failing_df = spark.range(3).selectExpr(
        "1 AS key", "if(id = 2, raise_error('stop'), 'new') AS value"
    )
    with pytest.raises(PySparkException):
        warehouse.write(GOLD, "t", failing_df)
    with pytest.raises(FileNotFoundError):
        warehouse.read(GOLD, "t")

    warehouse.write(
        GOLD, "t", make_key_value_table(spark, (1, "a"), (2, "b")), partition_by="key"
    )
    with pytest.raises(PySparkException):
        warehouse.write(GOLD, "t", failing_df)
    with pytest.raises(PySparkException):
        warehouse.replace_partition(GOLD, "t", 1, failing_df)
    assert rows(warehouse.read(GOLD, "t")) == [(1, "a"), (2, "b")]


def test_orc_table_can_be_overwritten_from_itself_and_retains_two_versions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "orc_", table_format="orc")
    stored_df = warehouse.write(GOLD, "t", spark.range(1).coalesce(1))
    for _ in range(3):
        stored_df = warehouse.write(GOLD, "t", stored_df.selectExpr("id + 1 AS id"))
    assert (
        rows(Warehouse(spark, str(tmp_path)).read(GOLD, "t"))
        == rows(spark.table("orc_gold.t"))
        == [(3,)]
    )
    assert [Path(path).suffix for path in get_data_file_mtimes(tmp_path)] == [
        ".orc",
        ".orc",
    ]


def test_scratch_warehouse_drops_its_schemas_on_exit(spark):
    with Warehouse.scratch_in_catalog(spark) as warehouse:
        warehouse.write(GOLD, "t", spark.range(2))
        assert spark.table(warehouse.sql_name(GOLD, "t")).count() == 2
    assert spark.catalog.listDatabases("scratch_*") == []


def test_sanitized_table_names_are_unique_and_prevent_path_traversal(warehouse):
    names = [
        to_safe_table_name(label)
        for label in ("eventos", "Eventos", "..", "", "a b", "a-b")
    ]
    assert names[0] == "eventos" and len(set(names)) == len(names)
    assert all(Path(warehouse.path(GOLD, name)).name == name for name in names)
    with pytest.raises(ValueError):
        warehouse.path(GOLD, "..")


def test_upsert_updates_and_deletes_keys_and_ignores_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_table(spark, (1, "a"), (2, "b"), (None, "c")), 0)
    table.upsert(
        make_key_value_table(spark, (2, "gone"), (None, "d")),
        1,
        remove=F.col("value") == "gone",
    )
    table.upsert(make_key_value_table(spark, (9, "replayed")), 1)
    table.upsert(
        make_key_value_table(spark, (3, None)), 2, remove=F.col("value") == "gone"
    )
    assert rows(table.read()) == [(1, "a"), (3, None), (None, "d")]
    assert rows(table.matching(make_key_value_table(spark, (2, "x"), (None, "x")))) == [
        (None, "d")
    ]
    table.upsert(table.read(), 3, remove=F.lit(True))
    assert rows(table.read()) == []
    table.upsert(make_key_value_table(spark, (2, "back")), 4)
    assert rows(table.read()) == [(2, "back")]


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    single_key_df = spark.sql("SELECT 7 AS id")
    table.upsert(spark.range(5000), 0)
    initial_files = set(table.read().inputFiles())
    assert (
        len(initial_files) == 16
        and len(table.matching(single_key_df).inputFiles()) == 1
    )
    assert rows(table.matching(single_key_df)) == [(7,)]
    for batch_id in (1, 2, 3):
        table.upsert(spark.range(7, 8), batch_id, remove=F.lit(batch_id == 3))
    assert (
        len(initial_files - set(table.read().inputFiles())) == 1
        and len(get_data_file_mtimes(tmp_path)) == 17
    )
    assert physical_plan(table.read()).count("\n") <= 2 and table.read().count() == 4999


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id"), 1
        )
    assert table.last_batch() == 0 and rows(table.read()) == [(0,), (1,)]


def test_append_evolves_schema_without_rewriting_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_key_value_table(spark, (1, "a")))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    metrics = table.append(
        spark.sql("SELECT 2 AS key, true AS flag"), {"top": F.max("key")}
    )
    assert metrics == table.figures() == {"top": 2}
    assert rows(table.read()) == [(1, "a", None), (2, None, True)]
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="doesn't fit"):
        table.append(spark.sql("SELECT 'text' AS key"))


def test_scratch_files_use_checkpoint_folder_and_scope_deletes_only_its_own(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_drop_materialized_deletes_only_scratch_tables(spark, warehouse):
    tables = [materialize(spark.range(3)), warehouse.write(GOLD, "t", spark.range(3))]
    paths = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    for table in tables:
        drop_materialized(table)
    assert [path.exists() for path in paths] == [False, True]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
