"""Read raw Parquet tables and build small DataFrames of configuration or status rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LANDED_LINES = "landed_lines"
REQUEST_LOG = "api_responses"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet``, which may be a file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a local relation from a few rows, so Spark knows its size and starts no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
