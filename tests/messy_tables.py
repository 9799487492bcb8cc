"""Small synthetic raw tables, randomly generated with nulls, duplicates, hot keys, ties and unparseable values."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ROW_COUNTS = {
    "partidos": 12,
    "frentes": 30,
    "orgaos": 40,
    "eventos": 60,
    "votacoes": 40,
    "frente_membros": 110,
}
DEFAULT_ROW_COUNT = 700

INVALID_TIMESTAMPS = [
    "",
    "a definir",
    "31/03/2025",
    "2025-02-30",
    "0000-00-00",
    "2025-01-01T24:00",
    "2025-01-01 10:00",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -12.5,
    1.005,
    2.675,
    800.0,
    300.005,
    99999.99,
    1e16,
    float("nan"),
    float("inf"),
]
CATEGORIES = (
    ["REFEIÇÕES EM SERVIÇO"] * 6
    + ["ABASTECIMENTO DE VEÍCULOS"] * 3
    + [" refeicoes  em serviço. ", "OUTROS"]
)
BODY_NAMES = [
    "CPI do Trem",
    "INQUÉRITO DAS ÁGUAS",
    "Comissão de inquerito",
    "subcpmi",
    "Plenário",
    "Inquèrito",
]
DESCRIPTIONS = [
    "Sim: 3; Total: 5.",
    "Total:12",
    "Total: x; Total: 3",
    "total: 4",
    "Total: 1234567890",
    "Aprovada.",
]
CORRUPT_TEXTS = [
    '{"id": 1, "nome": "cut',
    "<html>503</html>",
    "null",
    "[]",
    '{"id": 1} {"id": 2}',
    "{'id': 1}",
]


def write_table(
    directory: Path, name: str, rows: list[dict], schema: pa.Schema
) -> None:
    """Write raw rows to ``<name>.parquet``, prepending a ``seq`` column to the schema."""
    table = pa.Table.from_pylist(rows, schema.insert(0, pa.field("seq", pa.int64())))
    pq.write_table(table, directory / f"{name}.parquet")


def _voting_bloc(member: dict) -> int:
    """Return the member's bloc by id parity. The two blocs join different caucuses and tend to vote on opposite sides."""
    return (member["id"] or 0) % 2
