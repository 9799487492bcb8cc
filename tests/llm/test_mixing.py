"""Tests for domain mixing: classifier accuracy on held-out labels, and sampling rates against target weights."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from hemicycle.llm.mixing import (
    fit_domain_classifier,
    resample,
    add_domain_memberships,
    add_sampling_rates,
)
from hemicycle.llm.queries import DOMAIN_WEIGHTS, load_domain_labels, domain_mix
from hemicycle.sources.tables import literal_table, read_raw
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import rows

MEMBERSHIPS_SCHEMA = "doc_id bigint, n_tokens bigint, memberships map<string, double>"


def test_classifies_held_out_documents_and_matches_target_weights(
    spark, sample_dir, tmp_path
):
    stored(read_raw(spark, sample_dir, "documents"), tmp_path, "documents")
    data_dir = stored(
        read_raw(spark, sample_dir, "labels").where("doc_id % 5 > 0"),
        tmp_path,
        "labels",
    )
    mix_pdf = domain_mix(spark, data_dir).toPandas().set_index("doc_id")
    posteriors = mix_pdf[[f"p_{domain}" for domain in DOMAIN_WEIGHTS]]
    held_out_labels = rows(
        load_domain_labels(spark, sample_dir).where("doc_id % 5 = 0")
    )
    assert (
        np.mean(
            [
                posteriors.loc[doc_id].idxmax() == f"p_{domain}"
                for doc_id, domain in held_out_labels
            ]
        )
        > 0.9
    )

    expected_tokens, sampled_tokens = (
        (mix_pdf.n_tokens * mix_pdf[column]) @ posteriors
        for column in ("rate", "copies")
    )
    assert list(expected_tokens / expected_tokens.sum()) == pytest.approx(
        list(DOMAIN_WEIGHTS.values()), abs=0.001
    )
    assert list(sampled_tokens / sampled_tokens.sum()) == pytest.approx(
        list(DOMAIN_WEIGHTS.values()), abs=0.02
    )
    assert len(mix_pdf) == 1000 and mix_pdf.rate.between(0, 1).all()


def test_classifier_uses_rare_discriminative_terms(spark):
    # Synthetic vocabulary: a 9,000-word majority language, and a minority language with three toxic marker words.
    rng = Random(1)
    common_words = [f"big{n}" for n in range(9000)]
    majority_texts = [" ".join(rng.sample(common_words, 4500)) for _ in range(80)]
    minority_texts = [
        " ".join(f"small{word_id}" for word_id in rng.sample(range(200), 20))
        for _ in range(72)
    ]
    minority_texts = [
        f"{text} rude{n % 3}" if n % 2 else text
        for n, text in enumerate(minority_texts)
    ]
    docs_df = make_corpus(spark, majority_texts + minority_texts)
    domains = ["clean"] * 80 + ["clean", "toxic"] * 36
    labels_df = literal_table(
        spark, enumerate(domains[:140]), "doc_id bigint, domain string"
    )
    held_out_df = add_domain_memberships(
        docs_df.where("doc_id >= 140"), fit_domain_classifier(docs_df, labels_df)
    )
    assert [
        p_toxic for _, p_toxic in rows(held_out_df, "doc_id", "memberships.toxic")
    ] == pytest.approx([0, 1] * 6, abs=0.2)


def test_detects_held_out_toxic_text_in_every_language(spark, data_root):
    docs_df = read_raw(spark, f"{data_root}/sf0.1", "documents")
    labels_df = load_domain_labels(spark, f"{data_root}/sf0.1")
    classifier = fit_domain_classifier(docs_df, labels_df.where("doc_id % 5 > 0"))
    held_out_df = add_domain_memberships(
        docs_df.join(labels_df.where("doc_id % 5 = 0"), "doc_id"), classifier
    )
    predictions_pdf = held_out_df.selectExpr(
        "lang", "domain = 'toxic' AS toxic", "memberships.toxic > 0.5 AS flagged"
    ).toPandas()
    recall = predictions_pdf[predictions_pdf.toxic].groupby("lang").flagged.mean()
    assert (
        list(recall.index) == ["de", "en", "es", "fr"]
        and recall.min() >= 0.5
        and recall["en"] > 0.9
    )
    assert predictions_pdf[~predictions_pdf.toxic].flagged.mean() < 0.01


def test_soft_memberships_meet_token_targets_with_rates_at_both_bounds(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 600)
    tokens = rng.integers(1, 500, 600)
    data = [(n, int(tokens[n]), dict(zip("abc", posteriors[n]))) for n in range(600)]
    rates_df = add_sampling_rates(
        literal_table(spark, data, MEMBERSHIPS_SCHEMA),
        {"a": 1, "b": 2, "c": 2},
        60_000,
        max_rate=2,
    )
    rates, copies = np.array(
        [row[1:] for row in rows(rates_df, "doc_id", "rate", "copies")]
    ).T
    assert (rates * tokens) @ posteriors == pytest.approx(
        [12_000, 24_000, 24_000], abs=6
    )
    assert (
        0 <= rates.min() < 0.01
        and 1.99 < rates.max() <= 2
        and np.abs(copies - rates).max() < 1
    )
    assert (
        resample(rates_df).count()
        == copies.sum()
        == pytest.approx(rates.sum(), rel=0.08)
    )


def test_sampling_rates_for_hard_memberships_and_edge_case_rows(spark):
    data = [
        (1, 100, {"a": 1.0}),
        (1, 100, {"a": 1.0}),
        (None, 50, {"b": 1.0}),
        (3, 70, {"unwanted": 1.0}),
    ]
    data += [(4, None, {"a": 1.0}), (5, 9, None)]
    memberships_df = with_conflicting_columns(
        literal_table(spark, data, MEMBERSHIPS_SCHEMA),
        "key",
        "value",
        "rate",
        "pos",
        "col",
        "tokens",
    )
    rates_df = add_sampling_rates(
        memberships_df, {"a": 1, "b": 1, "absent": 5}, total_tokens=100
    )
    assert [rate for _, rate in rows(rates_df, "doc_id", "rate")] == pytest.approx(
        [0.25, 0.25, 0, 0.25, 100 / 320, 1]
    )
    assert rows(add_sampling_rates(memberships_df.limit(0), {"a": 1})) == []
    with pytest.raises(ValueError, match="weights"):
        add_sampling_rates(memberships_df, {"a": 0})


@pytest.mark.parametrize(
    ("tokens", "optional", "expected"),
    [
        ((800, 100, 100), "", [1, 1, 1]),
        ((800, 400, 10), "", [0.098, 0.0245, 0.98]),
        ((800, 400, 10), "abc", [0.098, 0.0245, 0.98]),
        ((800, 400, 10), "bc", [0.98, 0.245, 0.98]),
        ((800, 50, 10), "bc", [1, 1, 1]),
    ],
)
def test_only_scarce_required_domains_downsample_other_domains(
    spark, tokens, optional, expected
):
    memberships_df = literal_table(
        spark,
        [(n, tokens[n], {domain: 1.0}) for n, domain in enumerate("abc")],
        MEMBERSHIPS_SCHEMA,
    )
    rates_df = add_sampling_rates(
        memberships_df, {"a": 8, "b": 1, "c": 1}, optional=set(optional)
    )
    assert [rate for _, rate in rows(rates_df, "doc_id", "rate")] == pytest.approx(
        expected
    )


def test_infeasible_targets_yield_closest_feasible_mix(spark):
    uniform_df = literal_table(
        spark, [(n, 10, {"a": 0.5, "b": 0.5}) for n in range(10)], MEMBERSHIPS_SCHEMA
    )
    assert [
        rate for rate, in rows(add_sampling_rates(uniform_df, {"a": 1}, 40), "rate")
    ] == pytest.approx([0.4] * 10)


@pytest.mark.parametrize("domains", [[], ["x"], ["x", "y"]])
def test_computes_posteriors_for_edge_case_and_long_texts_with_few_labels(
    spark, domains
):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, "la, " * 100_000]),
        "features",
        "terms",
        "probability",
        "row",
    )
    labels = [
        *enumerate(domains),
        *enumerate(domains),
        (None, "z"),
        (5, None),
        (99, "z"),
    ]
    classifier = fit_domain_classifier(
        docs_df, literal_table(spark, labels, "doc_id bigint, domain string")
    )
    actual = rows(
        add_domain_memberships(docs_df, classifier),
        "doc_id",
        "n_tokens",
        "memberships",
        "features",
    )
    assert [actual[n][1] for n in (0, 1, 2, 3, 4, 7)] == [0, 0, 0, 1, 1, 200_000]
    for *_, memberships, passthrough_value in actual:
        assert list(dict(memberships)) == domains and passthrough_value == "features"
        assert sum(dict(memberships).values()) == pytest.approx(min(len(domains), 1))
