"""Fault-tolerance tests: operators that shuffle must return the same rows after repeated shuffle output loss."""

from __future__ import annotations

from urllib.parse import urlparse
from zipfile import ZipFile

import pytest

from hemicycle.llm import queries
from hemicycle.llm.shipping import ship_package
from tests.support import rows


@pytest.mark.parametrize(
    "query", [queries.token_ids, queries.resharding, queries.near_duplicates]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, request, query
):
    baseline = rows(query(spark, f"{data_root}/sf0.001"))
    request.getfixturevalue("losing_executors")
    assert rows(query(spark, f"{data_root}/sf0.001")) == baseline


def test_ship_package_registers_source_archive_once_for_new_executors(spark):
    ship_package(spark)
    ship_package(spark)
    [url] = spark.sparkContext.listFiles
    with ZipFile(urlparse(url).path) as archive:
        assert "hemicycle/llm/markup.py" in archive.namelist()
