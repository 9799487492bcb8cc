"""Small helpers for naming and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier that comes from data, so Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(F.isnull(name) for name in names)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row except those containing variants or maps, which Spark cannot hash."""
    return F.xxhash64(
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if "variant" not in dtype and "map<" not in dtype
        )
    )


def set_fingerprint(item: Column | str) -> Column:
    """Aggregate items into an order-independent 128-bit hash. Items must be distinct; nulls are ignored."""
    hashes = (
        F.bit_xor(F.when(F.isnotnull(item), F.xxhash64(F.lit(salt), item)))
        for salt in (0, 1)
    )
    return F.concat_ws(":", *hashes)


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append underscores to resolve case-insensitive collisions among ``names`` and with ``taken``."""
    used = {"", *(name.lower() for name in taken)}
    result = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        result.append(name)
    return result
