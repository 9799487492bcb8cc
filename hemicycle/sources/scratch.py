"""Materialize intermediate results on shared storage so that they survive executor loss.

Each application creates its own folder under ``spark.checkpoint.dir`` and cleans up only that folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hemicycle.sources import files

_application_folders: dict[str, str] = {}
_application_lock = Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hemicycle-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder on shared storage, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = (
                f"{get_checkpoint_folder(spark).rstrip('/')}/hemicycle-{uuid4().hex}"
            )
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the enclosing scratch scope or application ends."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in the block on exit. Results must be written elsewhere before then."""
    folder = new_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``, and also gives downstream steps column pruning and
    accurate size statistics for join planning. An already materialized DataFrame is returned unchanged.
    """
    if df in _materialized_paths:
        return df
    spark = df.sparkSession
    path = new_scratch_folder(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Like :func:`materialize`, but return ``None`` if the result is empty."""
    materialized_df = materialize(df)
    if not materialized_df.isEmpty():
        return materialized_df
    drop_materialized(materialized_df)
    return None


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result, which must not be read again. No-op for other DataFrames."""
    if path := _materialized_paths.pop(df, None):
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)
