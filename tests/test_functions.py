"""Tests for timestamp parsing, monetary amounts, text normalization, Link headers and JSON helpers."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hemicycle.functions.columns import make_unique_names
from hemicycle.functions.links import parse_next_page
from hemicycle.functions.money import money
from hemicycle.functions.records import is_record, json_value_type, extract_json_objects
from hemicycle.functions.text import label_key, name_key, tax_key
from hemicycle.functions.times import time_text, utc_date
from hemicycle.sources.tables import literal_table
from tests.support import rows, settings


def assert_maps_cases(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` to its expected value."""
    input_df = literal_table(
        spark, enumerate(cases), f"place int, value {input_type}"
    ).repartition(1)
    actual = [
        value
        for _, value in rows(
            input_df.select("place", column_fn(F.col("value")).alias("result"))
        )
    ]
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_text_parses_all_precisions_regardless_of_session_time_zone(
    spark, session_zone
):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30-03:00": datetime(2025, 3, 9, 5, 30),
        "2025-03-09T02:30:08": datetime(2025, 3, 9, 2, 30, 8),
        "2025-03-09T02:30:08.5": datetime(2025, 3, 9, 2, 30, 8, 500_000),
        "2025-03-09T02:30:08.000001+05:30": datetime(2025, 3, 8, 21, 0, 8, 1),
    }
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_maps_cases(spark, time_text, cases)
        date_cases = {
            "2024-12-31T22:00-03:00": date(2025, 1, 1),
            "1969-12-31T23:59:59.5": date(1969, 12, 31),
        }
        assert_maps_cases(spark, lambda text: utc_date(time_text(text)), date_cases)


def test_time_text_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-3-9",
        "2025-02-30",
        "0000-01-01",
        "2025-03-09 02:30",
        " 2025-03-09",
    ]
    invalid_inputs += [
        "2025-03-09\n",
        "2025-03-09T24:00",
        "2025-03-09T02:30Z",
        "2025-03-09T02:30:08.1234567",
    ]
    invalid_inputs += [
        "2025-03-09+03:00",
        "2025-03-09T02:30:60",
        "2025-03-09T02:30+03:60",
        "2025-03-09T02",
    ]
    assert_maps_cases(spark, time_text, dict.fromkeys(invalid_inputs))


def test_source_time_zone_applies_only_without_explicit_offset(spark):
    cases = {
        "2025-03-16T22:00": datetime(2025, 3, 17, 1),
        "2025-03-16T22:00+00:00": datetime(2025, 3, 16, 22),
    }
    assert_maps_cases(spark, lambda text: time_text(text, "America/Sao_Paulo"), cases)


def test_money_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        0.004: Decimal("0.00"),
        1e15: Decimal(10**15),
    }
    assert_maps_cases(
        spark,
        money,
        {**cases, **dict.fromkeys([None, 1e16, float("inf"), float("nan")])},
        "double",
    )


def test_comparison_keys_normalize_text(spark):
    label_cases = {
        "  Refeições  em serviço. . ": "REFEICOES EM SERVICO",
        "café": "CAFE",
        ".a.\t": ".A.\t",
        "йøΆ": "ЙØΆ",
    }
    assert_maps_cases(spark, label_key, label_cases)
    assert_maps_cases(
        spark,
        name_key,
        {" Posto  São   João ": "POSTO SÃO JOÃO", "  ": None, None: None},
    )
    assert_maps_cases(
        spark, tax_key, {"01.234/0001-08": "01234000108", "n/d": None, "": None}
    )


def test_parses_next_page_from_link_header(spark):
    cases = {
        '<x?pagina=4>; rel="self", <x?itens=9&pagina=7>; rel="next", <x?pagina=9>; rel="next"': 7,
        '<x?pagina=2&pagina=8>; rel="next"': 2,
        '<x?itens=9>; rel="next"': 5,
        '<x?subpagina=9&pagina=9b>; rel="next"': 5,
        '<x?pagina=99999999999999999999999>; rel="next"': 2**40,
        '<x?pagina=4>; rel="self"': None,
        None: None,
    }
    assert_maps_cases(spark, lambda header: parse_next_page(header, F.lit(4)), cases)


def test_is_record_accepts_only_a_single_strict_json_object(spark):
    valid_inputs = [' {"a": 1}\t', "{}", '{"a": 1, "a": "z"}', '{"_own_hash": [1]}']
    # Synthetic malformed records of the kinds that lenient parsers accept.
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]}',
        '{"a": 1},0]',
        '{"a": 1,}',
    ]
    invalid_inputs += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1',
        '{"a": "\t"}',
    ]
    invalid_inputs += [
        '[{"a": 1}]',
        '{"a": {"b": "\\x"}}',
        '{"a": [tru]}',
        '"{}"',
        "null",
        "",
        None,
    ]
    assert_maps_cases(
        spark,
        is_record,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_extract_json_objects_skips_non_objects_and_preserves_numbers(spark):
    cases = {
        '{"d": [{"a": 2.0}, 7, null, [{}], "x", {}]}': ['{"a":2.0}', "{}"],
        '{"d": ["{}", {"a": "é"}, "\\u007b}"]}': ['{"a":"é"}'],
        '{"d": {"a": [1]}, "e": 1}': ['{"a":[1]}'],
        '{"d": "{}"}': [],
        '{"d": null}': [],
        "{}": [],
    }
    assert_maps_cases(
        spark, lambda text: extract_json_objects(text, "d", lone_too=True), cases
    )
    assert_maps_cases(
        spark,
        lambda text: extract_json_objects(text, "d"),
        {'{"d": {}}': [], '{"d": [{}]}': ["{}"]},
    )


def test_json_value_type_classifies_values(spark):
    cases = {"null": "null", '"1"': "text", "true": "other", "[1.5]": "other"}
    cases.update(dict.fromkeys(["1", "1.5", "1e3"], "number"))
    assert_maps_cases(spark, lambda text: json_value_type(F.parse_json(text)), cases)


def test_make_unique_names_is_case_insensitive():
    assert make_unique_names(["id", "ID", "seq", ""], taken=["Seq"]) == [
        "id",
        "ID_",
        "seq_",
        "_",
    ]
