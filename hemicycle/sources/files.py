"""Hadoop FileSystem helpers for small metadata files on any storage that Spark can read."""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_URLS_PER_CALL = 10_000


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def iter_input_files(df: DataFrame) -> Iterator[str]:
    """Yield the URLs from ``inputFiles()``, fetched in batches to avoid JVM round trips for each file."""
    batches = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).grouped(_URLS_PER_CALL)
    while batches.hasNext():
        yield from batches.next().mkString("\n").split("\n")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in the file URLs that Spark reports."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def is_empty_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file is zero bytes long."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() == 0


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Read a Parquet file's row count from its footer."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. The path must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_atomic(
    spark: SparkSession, path: str, content: dict, replace: bool = False
) -> None:
    """Write a small JSON file atomically. An existing file is overwritten only if ``replace`` is set."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_bytes(spark, temp_path, json.dumps(content).encode())
    if not replace:
        move(spark, temp_path, path)
        return
    hadoop, (fs, source_path) = spark._jvm.org.apache.hadoop.fs, resolve_hadoop_path(
        spark, temp_path
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, hadoop.Path(path), options
    )
