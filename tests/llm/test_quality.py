"""Tests for quality filtering: counts against reference SQL, and rules against labels and hand-computed cases."""

from __future__ import annotations

import re

from hemicycle.llm.quality import QualityRule, assess_quality
from hemicycle.llm.queries import quality_rules
from hemicycle.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    query_expected_rows,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def test_counts_match_reference_sql_and_predictions_match_labels(
    spark, sample_dir, sample
):
    result_df = quality_rules(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
    actual = rows(result_df)
    assert [row[:7] for row in actual] == query_expected_rows(
        sample_dir, "documents", "quality_counts"
    )
    assert not any(is_kept for *_, failed, is_kept, _ in actual if failed)
    outcomes = [
        (sample[doc_id].get("quality"), is_kept)
        for doc_id, *_, failed, is_kept, _ in actual
        if not failed
    ]
    assert outcomes.count((1, False)) + outcomes.count(
        (0, True)
    ) <= 0.01 * outcomes.count((1, True))


def test_counts_match_reference_sql_for_edge_case_long_and_duplicate_rows(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "1 2 3 4 5 x 1 2 3 4 5 6",
        "p\n\n\np\np \n \n ",
        "la " * 100_000,
    ]
    texts.append(f"{generate_text(1, 50_000)} {generate_text(1, 7)}")
    docs_df = literal_table(
        spark,
        [*enumerate(texts), (3, "x"), (None, "<|>")],
        "doc_id bigint, text string",
    )
    data_dir = stored(docs_df, tmp_path, "documents")
    actual = rows(quality_rules(spark, data_dir).drop("kept", "broken_rules"))
    assert actual == query_expected_rows(data_dir, "documents", "quality_counts")
    assert [row[4:6] for row in actual[-7:-1]] == [
        (0, 0),
        (0, 6),
        (0, 10),
        (1, 0),
        (0, 100_000),
        (0, 14),
    ]


def test_thresholds_are_inclusive_and_short_texts_can_be_exempt(spark):
    rules = [
        QualityRule("symbols", most=0.5),
        QualityRule("stop_words", least=0.25, from_words=4),
        QualityRule("bullet_lines", most=0.5),
    ]
    rules += [QualityRule("trailing_lines", most=0)]
    docs_df = make_corpus(
        spark, ["a# b", "a# b#", "w x y Und", "w x y z", "- a\n- b\nc... \r", None]
    )
    assessed_df = assess_quality(
        with_conflicting_columns(docs_df, "quality", "words", "kept"),
        rules,
        stop_words={"und"},
    )
    expected = [
        [],
        ["symbols"],
        [],
        ["stop_words"],
        ["stop_words", "bullet_lines", "trailing_lines"],
        [],
    ]
    assert rows(assessed_df, "doc_id", "quality.broken", "kept") == [
        (*entry, "kept") for entry in enumerate(expected)
    ]
    assert rows(assess_quality(docs_df, []), "quality.kept") == [(True,)] * 6
    assert rows(assess_quality(docs_df.limit(0))) == []
