"""Train the PII span model, select the spans to redact, and redact them.

Selection and redaction run as a single projection of built-in functions, with no shuffle and no Python on the
executors. Only model fitting runs outside Spark, on aggregated feature counts from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import bind, null_to_empty, prefix_scan
from hemicycle.llm.pii import boosting
from hemicycle.llm.pii.candidates import FEATURE_NAMES, GENERATORS, find_candidate_spans

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling coefficients and a redaction threshold for each span kind."""

    forest: Sequence[boosting.SplitNode | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate with these features is PII."""
        margin_lambda = F.expr(
            f"span -> {boosting.build_margin_sql(self.forest, [f'span.{name}' for name in FEATURE_NAMES])}"
        )
        margin = F.call_function("transform", F.array(features), margin_lambda)[0]
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a candidate of this kind is redacted."""
        return F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit(list(self.thresholds.values()))
        )[kind]


def fit_span_model(
    labeled_df: DataFrame, sample_size: int = 50_000, recall_weight: float = 2.0
) -> SpanModel:
    """Fit a model on ``text`` and its labeled ``spans`` (structs of ``start``, ``end``, ``kind``; null means none).

    At most ``sample_size`` candidates are sampled by hash. A candidate is a positive example if a labeled span has
    the same kind and offsets. The trees are trained on three quarters of the texts. The held-out quarter is used
    for calibration and threshold tuning, with recall weighted ``recall_weight`` times as much as precision.
    Raises ``ValueError`` if the texts contain no candidates.
    """
    candidates_df = labeled_df.select(
        F.xxhash64("text").alias("origin"),
        "spans",
        F.inline(find_candidate_spans(null_to_empty("text"))),
    )

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == F.col("kind"))
            & (span["start"] == F.col("start"))
            & (span["end"] == F.col("end"))
        )

    examples_df = candidates_df.select(
        F.xxhash64("origin", "start", "features").alias("draw"),
        (F.pmod("origin", F.lit(4)) == 0).alias("held_out"),
        "kind",
        "features",
        F.exists("spans", matches_candidate).alias("right"),
    )
    grouped_sample = (
        examples_df.orderBy("draw")
        .limit(sample_size)
        .groupBy("held_out", "kind", "features")
    )
    rows = sorted(grouped_sample.agg(F.count_if("right"), F.count("*")).collect())
    if not rows:
        raise ValueError("the annotated texts hold no candidate to learn from")
    held_out, kinds, features, positives, counts = map(np.array, zip(*rows))

    forest = boosting.fit_trees(features, positives * ~held_out, counts * ~held_out)
    margins = boosting.predict_margins(forest, features)
    slope, intercept = boosting.fit_platt_scaling(
        margins[held_out], positives[held_out], counts[held_out]
    )
    probabilities = boosting.sigmoid(slope * margins + intercept)

    def tune_threshold(kind: str) -> float:
        mask = held_out & (kinds == kind)
        return boosting.find_best_threshold(
            probabilities[mask], positives[mask], counts[mask], recall_weight
        )

    return SpanModel(
        forest,
        slope,
        intercept,
        {generator.kind: tune_threshold(generator.kind) for generator in GENERATORS},
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: structs of ``start``, ``end``, ``kind``, ``certain`` and ``probability``, ordered by start.

    A ``certain`` span is a well-formed email address, IPv4 address, card number or international phone number, and
    is always selected. Any other span is selected if it meets its kind's threshold and is not nested in another
    selected span. For spans with identical offsets, a certain span takes precedence, then the kind that sorts first.

    Texts are not truncated. A null or empty text has no spans. All rows are preserved, including duplicates, and
    empty input gives empty output. Other columns pass through, but an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", _select_spans(null_to_empty("text"), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans that :func:`find_personal_data` selects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the first span's kind. Null texts and texts without
    spans are unchanged. All rows and all other columns are preserved.
    """
    text = F.col("text")
    redacted_text = bind(
        _select_spans(null_to_empty(text), model),
        lambda spans: F.when(
            F.size(spans) > 0, _replace_with_placeholders(text, spans)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted_text)


def _select_spans(text: Column, model: SpanModel) -> Column:
    def score_with_sort_key(span: Column) -> Column:
        probability = model.probability(span["features"]).alias("probability")
        fields = (
            span[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return F.struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            F.struct(*fields, probability).alias("span"),
        )

    def is_accepted(span: Column) -> Column:
        return span["certain"] | (span["probability"] >= model.threshold(span["kind"]))

    def drop_nested_spans(spans: Column) -> Column:
        return bind(
            _cumulative_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            ),
        )

    sorted_spans = F.sort_array(
        F.transform(find_candidate_spans(text), score_with_sort_key)
    )["span"]
    return bind(F.filter(sorted_spans, is_accepted), drop_nested_spans)


def _cumulative_max_end(spans: Column) -> Column:
    """Return the maximum end offset among the first 0, 1, ..., n spans."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _replace_with_placeholders(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing fixed-width UTF-32 to avoid scanning from the start for each offset."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: bind(
            _cumulative_max_end(spans),
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )
