"""Tests that accented characters are preserved when the JVM default charset is ASCII, as on Java 17 without a locale."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import write_files

SCRIPT = """
import json, sys
from hemicycle.ingest.bronze import load_bronze
from hemicycle.session import build_session
from hemicycle.silver.conform import conform
from hemicycle.silver.entities import PARTIES
from hemicycle.sources.jsonl import with_fields
from hemicycle.sources.landing import read_landing
from hemicycle.sources.warehouse import BRONZE, Warehouse

spark = build_session("local[1]", json.loads(sys.argv[2]))
lines, warehouse = read_landing(spark, sys.argv[1]), Warehouse.scratch(spark)
load_bronze(warehouse, lines)
silver = conform(warehouse.read(BRONZE, PARTIES.name), PARTIES)
found = [with_fields(lines, PARTIES.fields).first().nome, silver.select("nome_partido").dropna().first()[0]]
try:
    found.append(max(name for name, in silver.select("sigla_partido").collect()))
except Exception as error:
    found.append("-Dfile.encoding=UTF-8" in str(error))
print(json.dumps(found))
"""


@pytest.mark.parametrize(
    "settings, mixed", [({}, "É"), ({"spark.driver.defaultJavaOptions": ""}, True)]
)
def test_mixed_type_column_preserves_accents_or_raises_encoding_error(
    tmp_path, settings, mixed
):
    lines = '{"id": 1, "nome": "Maré", "sigla": "É"}\n{"id": 2, "sigla": 5}'
    landing_dir = write_files(tmp_path, {"partidos.jsonl": lines})
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, landing_dir, json.dumps(settings)],
        cwd=Path(__file__).parent.parent,
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert json.loads(result.stdout.splitlines()[-1]) == ["Maré", "Maré", mixed]
