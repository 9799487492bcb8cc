"""Helpers for building small test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "x",
    "a\u00a0b\u2003c \U0001f600 É\x00 ▁ \ufeff  d\n\n",
    "日本語のテキスト",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return literal_table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that could collide with an operator's internal columns, each set to its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*column_names, "a.b`c"))
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words, varied enough to avoid repeated n-grams."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "ner", "sto", "ul", "the", "an"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def stored(df: DataFrame, data_dir: Path, table_name: str) -> str:
    """Write ``df`` as a raw Parquet table and return its parent directory."""
    df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def query_expected_rows(data_dir: str, table_name: str, query_name: str) -> list[tuple]:
    """Run one of the packaged SQL queries in DuckDB and return the sorted rows."""
    path = Path(data_dir) / f"{table_name}.parquet"
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        sql = (files("hemicycle.llm") / "sql" / f"{query_name}.sql").read_text(
            encoding="utf-8"
        )
        return conn.sql(f"SELECT * FROM ({sql}) ORDER BY ALL").fetchall()
