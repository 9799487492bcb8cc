"""Pure-Python reference implementations of ingestion and JSON parsing, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from itertools import count

from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType
from hemicycle.silver.entities import ENTITIES


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def coerce_to_type(value, data_type: DataType):
    """Coerce a JSON value to the given Spark type, returning ``None`` if it is incompatible."""
    if isinstance(data_type, StructType):
        return (
            {f.name: coerce_to_type(value.get(f.name), f.dataType) for f in data_type}
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(data_type, StringType):
        return str(value) if type(value) in (str, int) else None
    if isinstance(data_type, DoubleType):
        return (
            float(value)
            if type(value) is float or re.fullmatch(r"-?\d+(\.\d+)?", str(value))
            else None
        )
    return int(value) if re.fullmatch(r"-?\d+", str(value)) else None


def to_raw_rows(records: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Convert JSON records to raw table rows, assigning ``seq`` in arrival order."""
    return {
        name: [
            {"seq": seq, **coerce_to_type(record, entity.fields)}
            for seq, record in enumerate(records.get(name, []))
        ]
        for name, entity in ENTITIES.items()
    }
