"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemicycle.llm.pii import boosting
from hemicycle.llm.pii.examples import generate_synthetic_examples
from hemicycle.llm.pii.redaction import find_personal_data, fit_span_model, redact
from hemicycle.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [label for *_, label in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes_on_fuzzed_text(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "a@b.c",
        "_x@",
        "y.z",
        "10.0.0.1",
        "0000256.1",
        ".",
        ".7",
        " ",
        "-",
        "\U0001f600",
        "é",
        "+49 30 1234",
    ]
    fragments += [
        "567",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
        "\n",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)),
    ]
    result_df = personal_data(
        spark, stored(make_corpus(spark, texts), tmp_path, "documents")
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(result_df))
    for text, (_, *counts, digest, spans) in zip(texts, rows(result_df), strict=True):
        expected = find_expected_spans(text)
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_RULES
        ], text
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected


def test_detects_pii_in_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 9000).join(
        generate_synthetic_examples(spark), "text", "anti"
    )
    results = (
        find_personal_data(held_out_df.withColumnRenamed("spans", "truth"), model)
        .select("truth", "spans")
        .collect()
    )
    true_spans, predicted_spans = (
        {(n, *span[:3]) for n, row in enumerate(results) for span in row[col_index]}
        for col_index in (0, 1)
    )
    assert len(true_spans) > 400 and len(true_spans & predicted_spans) >= 0.96 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    cases = {
        "Call me at 2025550143 today": "Call me at [PHONE] today",
        "\ufeff\U0001f600 al [at] mail [dot] io \ufeffor (202) 555-0143.": "\ufeff\U0001f600 [EMAIL] \ufeffor [PHONE].",
        "root@10.0.0.1 password=k3x9Qw7z1a": "[EMAIL] password=[SECRET]",
        "a +1 (202) 555-0143 4111111111111111 b": "a [PHONE] [CARD] b",
    }
    non_pii_texts = [
        "Order 2025550143 shipped",
        "On 2024-03-15 at 12:30:45 we sold 1 234 567 km, version 2.0.",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*cases, *non_pii_texts]), "span", "spans", "start"
    )
    expected = [
        (*entry, "spans") for entry in enumerate([*cases.values(), *non_pii_texts])
    ]
    assert rows(redact(docs_df, model), "doc_id", "text", "spans") == expected
    assert rows(redact(docs_df.limit(0), model)) == []


def test_long_texts_and_matches_avoid_quadratic_time_and_stack_overflow(spark, model):
    dense_pii_text = "é a@b.io " * 5000
    long_non_matches = ["7" * 100_000, "a" * 200_000 + "@"]
    actual = rows(
        redact(
            make_corpus(
                spark, [dense_pii_text, "x@y" + ".z" * 50_000, *long_non_matches]
            ),
            model,
        )
    )
    assert [text for _, text in actual] == [
        "é [EMAIL] " * 5000,
        "[EMAIL]",
        *long_non_matches,
    ]


def test_boosting_learns_feature_interaction_and_platt_scaling_corrects_overconfidence():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    counts = np.array([1000, 2000, 1000, 1000])
    positive_rates = np.array([0.1, 0.9, 0.9, 0.1])
    margins = boosting.predict_margins(
        boosting.fit_trees(features, positive_rates * counts, counts), features
    )
    assert boosting.sigmoid(margins) == pytest.approx(positive_rates, abs=0.01)
    assert boosting.fit_platt_scaling(
        4 * margins, positive_rates * counts, counts
    ) == pytest.approx((0.25, 0), abs=0.02)
    assert (
        boosting.find_best_threshold(
            np.array([0.12, 0.32]), np.array([0, 9]), np.array([10, 10]), 2
        )
        == 0.3
    )


def test_training_raises_without_candidate_spans(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_span_model(
            generate_synthetic_examples(spark, 3).withColumn(
                "text", F.lit("plain words")
            )
        )
