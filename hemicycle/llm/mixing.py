"""Resample a corpus to target domain weights using soft domain memberships.

A classifier trained on a labelled table assigns each document a posterior p over the domains. A document with t
tokens sampled at rate r contributes r * t * p to the expected domain totals. Projected gradient descent finds the
bounded rates that minimize the squared error between those totals and the targets. Each step is one aggregation over
all documents that returns only a few values per domain, so the data is never shuffled by document or domain.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import quoted
from hemicycle.llm.expressions import bind, find_all_matches, null_to_empty, uniform
from hemicycle.llm.softmax import TrainingSet, fit_softmax
from hemicycle.sources.scratch import materialize

# A token is a sequence of letters and digits, or a sequence of other non-whitespace characters.
TOKEN_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"

_STEP_SIZES = (1 / 4, 1, 2, 4, 8, 32, 128)
# A domain can't be sampled in full: some of its tokens are in documents that mostly belong to downsampled domains.
_HEADROOM = 0.02
_NUM_HASH_FEATURES = 2**31 - 1


@dataclass(frozen=True)
class DomainClassifier:
    """The sorted ``domains`` and the fitted ``model``, which is None if there are fewer than two domains."""

    domains: tuple[str, ...]
    model: PipelineModel | None


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> DomainClassifier:
    """Fit a softmax regression on a hash-based sample of at most ``sample_size`` labelled documents.

    The vocabulary is uncapped and includes every term that occurs in at least two sampled documents. A fifth of
    the texts is held out to tune the regularization strength, and the model is then refitted on the full sample.

    ``labels`` has ``doc_id`` and ``domain``. Labels with a null or without a matching document are ignored, and
    the rest are deduplicated. If an id has several texts, the lexicographically smallest is used.
    """
    sampled = (
        labels.select("doc_id", "domain")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = sampled.orderBy(F.xxhash64("doc_id", "domain")).limit(sample_size)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = texts.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    sample = materialize(
        texts.select(
            "doc_id", "domain", _extract_text_features("text")["terms"].alias("terms")
        )
    )
    domains = tuple(
        sorted(row.domain for row in sample.select("domain").distinct().collect())
    )
    if len(domains) < 2:
        return DomainClassifier(domains, None)

    # A single sorted partition fixes the summation order, which makes the model deterministic.
    sample = sample.coalesce(1).sortWithinPartitions("doc_id", "domain")
    sample = sample.withColumn(
        "label", F.array_position(F.lit(list(domains)), F.col("domain")) - 1
    )
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="features",
        vocabSize=_NUM_HASH_FEATURES,
        minDF=2,
        binary=True,
    )
    vectorizer_model = vectorizer.fit(sample)
    softmax_model = _fit_softmax(vectorizer_model.transform(sample), len(domains))
    return DomainClassifier(domains, PipelineModel([vectorizer_model, softmax_model]))


def _fit_softmax(sample: DataFrame, num_classes: int) -> LogisticRegressionModel:
    """Fit on the sample's term indices on the driver, to avoid a Spark job for every iteration of every fit."""
    features = F.unwrap_udt("features")
    is_holdout = F.xxhash64("terms") % 5 == 0
    table = sample.select(
        features["indices"], features["size"], "label", is_holdout
    ).toArrow()
    indices, sizes, labels, holdout_mask = table.columns
    rows = pc.list_parent_indices(indices).to_numpy()
    terms = pc.list_flatten(indices).to_numpy().astype(np.intp)
    training_set = TrainingSet(
        rows, terms, sizes[0].as_py(), np.eye(num_classes)[:, labels.to_numpy()]
    )
    weights, intercepts = fit_softmax(training_set, holdout_mask.to_numpy())
    return LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        *(
            "domains",
            DenseMatrix(*weights.shape, weights.ravel(), True),
            DenseVector(intercepts),
            num_classes,
            True,
        ),
    )


def add_domain_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add ``n_tokens`` and ``memberships`` (a map from domain to posterior), both computed from the full ``text``.

    A null text is treated as empty and has no tokens. The map is empty if the classifier has no domains. All rows
    and other columns are preserved; existing ``n_tokens`` and ``memberships`` columns are overwritten.
    """
    row = F.struct(
        *(
            quoted(name)
            for name in docs.columns
            if name.lower() not in ("n_tokens", "memberships")
        )
    )
    featurized = docs.select(
        row.alias("row"), F.inline(F.array(_extract_text_features("text")))
    )
    posterior = F.array_repeat(F.lit(1.0), len(classifier.domains))
    if classifier.model:
        featurized = classifier.model.transform(featurized)
        posterior = vector_to_array(F.col("probability"))
    memberships = F.map_from_arrays(
        F.lit(list(classifier.domains)).cast("array<string>"), posterior
    )
    return featurized.select("row.*", "n_tokens", memberships.alias("memberships"))


def _extract_text_features(text_col: str) -> Column:
    """Return a struct of ``n_tokens`` and ``terms``: the distinct tokens plus bucketed type-token ratio features."""

    def build_features(tokens: Column, distinct: Column) -> Column:
        ratio_bucket = F.floor(
            10 * F.size(distinct) / F.greatest(F.size(tokens), F.lit(1))
        )
        ratio_terms = F.transform(
            F.sequence(ratio_bucket, F.lit(10)),
            lambda bound: F.concat(F.lit("variety "), bound),
        )
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_tokens"),
            F.concat(distinct, ratio_terms).alias("terms"),
        )

    return bind(
        find_all_matches(F.lower(null_to_empty(text_col)), TOKEN_PATTERN),
        lambda tokens: bind(
            F.array_distinct(tokens), lambda distinct: build_features(tokens, distinct)
        ),
    )


def add_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 20,
    seed: int = 0,
    optional: Collection[str] = (),
) -> DataFrame:
    """Add each document's sampling ``rate``, from 0 to ``max_rate``, and ``copies``, the stochastically rounded rate.

    ``docs`` has ``doc_id``, ``n_tokens`` and ``memberships``. The targets split ``total_tokens`` in proportion to
    ``weights``. A domain without a weight has target 0, and a domain absent from the corpus is ignored. Optimization
    stops when every target is met within ``tolerance`` of the total, or at the closest mix if they are infeasible.

    Without ``total_tokens``, the mix uses at least 98% of the limiting domain's tokens at ``max_rate``, or the whole
    corpus if it already matches the weights. In this mode, an ``optional`` domain with too few tokens stays below
    its weight instead of forcing all other domains to be downsampled.

    A null token count is treated as 0 and a null membership as no membership. Documents without a domain keep the
    initial rate, as do all documents if no weighted domain has tokens. Equal posteriors get equal rates, and rows
    with the same id and token count get the same random draw. Empty input gives empty output. Existing ``rate`` and
    ``copies`` columns are overwritten.
    """
    if min(weights.values(), default=0) < 0 or not sum(weights.values()) > 0:
        raise ValueError("weights must not be negative, and one must be positive")
    docs = materialize(docs)
    by_domain = docs.select("n_tokens", F.explode("memberships")).groupBy("key")
    domain_tokens = {
        domain: size
        for domain, size in by_domain.agg(
            F.sum(F.col("n_tokens") * F.col("value"))
        ).collect()
        if size
    }
    domains = sorted(domain_tokens)
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in domains], np.float64
    )
    rate = F.lit(min(1.0, max_rate))
    if target_weights.any():
        target_weights /= target_weights.sum()
        if total_tokens is None:
            available = max_rate * np.array(
                [domain_tokens[domain] for domain in domains]
            )
            targets = _compute_max_feasible_mix(
                available,
                target_weights,
                np.array([domain in optional for domain in domains]),
            )
        else:
            targets = target_weights * total_tokens
        optimizer = _RateOptimizer(
            domains,
            min(targets.sum() / sum(domain_tokens.values()), max_rate),
            max_rate,
        )
        optimizer.run(docs, targets, tolerance * targets.sum(), max_steps)
        rate = optimizer.rate()
    random_draw = uniform(F.lit(seed), "doc_id", "n_tokens")
    return docs.withColumn("rate", rate).withColumn(
        "copies", F.ceil(F.col("rate") - random_draw).cast("int")
    )


def resample(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return docs.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop("copies")


def _compute_max_feasible_mix(
    available: np.ndarray, weights: np.ndarray, is_optional: np.ndarray
) -> np.ndarray:
    """Return the tokens per domain in the largest feasible mix. If all domains are optional, treat them as required."""
    is_required = (weights > 0) & ~is_optional
    is_required = is_required if is_required.any() else weights > 0
    targets = np.minimum(
        weights * (available[is_required] / weights[is_required]).min(), available
    )
    surplus = available.sum() / targets.sum() - 1 if targets.any() else 0
    return targets * (1 - min(_HEADROOM, surplus))


class _RateOptimizer:
    """Optimize per-document sampling rates with projected gradient descent.

    Rates are never stored. Each step changes a rate by the dot product of the document's posterior and one update
    vector, so the rates are recomputed by replaying the steps.
    """

    def __init__(self, domains: Sequence[str], start: float, max_rate: float):
        self.posterior = [
            F.coalesce(F.try_element_at("memberships", F.lit(name)), F.lit(0.0))
            for name in domains
        ]
        self.start = float(start)
        self.max_rate = float(max_rate)
        self.steps: list[list[float]] = []

    def rate(self) -> Column:
        steps = F.lit(self.steps).cast("array<array<double>>")
        return F.aggregate(
            steps,
            F.lit(self.start),
            lambda rate, step: self._projected(rate + self._move(step)),
        )

    def run(
        self, docs: DataFrame, targets: np.ndarray, abs_tolerance: float, max_steps: int
    ) -> None:
        """Minimize the residuals, preconditioned by the inverse domain overlap, trying several step sizes per pass.

        With this preconditioner, a step of size 1 meets the targets exactly unless a rate is clipped to its bounds.
        """
        preconditioner = np.linalg.pinv(
            self._totals(docs, F.array(*self.posterior)), rcond=1e-9, hermitian=True
        )
        residual = targets - self._totals(docs, F.array(self.rate()))[0]
        while len(self.steps) < max_steps and np.abs(residual).max() > abs_tolerance:
            direction = preconditioner @ residual
            trial_residuals = targets - self._totals(docs, self._trials(direction))
            losses = np.einsum(
                "ij,jk,ik->i", trial_residuals, preconditioner, trial_residuals
            )
            best = losses.argmin()
            if losses[best] > 0.995 * (residual @ direction):
                break
            # Round so that the result doesn't depend on task completion order.
            self.steps.append((_STEP_SIZES[best] * direction).round(9).tolist())
            residual = trial_residuals[best]

    def _trials(self, direction: np.ndarray) -> Column:
        state = F.struct(
            self.rate().alias("rate"), self._move(direction.tolist()).alias("move")
        )
        return bind(
            state,
            lambda s: F.array(
                *(self._projected(s["rate"] + n * s["move"]) for n in _STEP_SIZES)
            ),
        )

    def _move(self, step: Column | Sequence[float]) -> Column:
        return sum(prob * step[i] for i, prob in enumerate(self.posterior))

    def _projected(self, rate: Column) -> Column:
        return F.least(F.greatest(rate, F.lit(0.0)), F.lit(self.max_rate))

    def _totals(self, docs: DataFrame, rates: Column) -> np.ndarray:
        """Return the expected token counts, with one row per element of ``rates`` and one column per domain."""
        tokens = F.array(*(F.col("n_tokens") * prob for prob in self.posterior)).alias(
            "tokens"
        )
        trials = docs.select(tokens, rates.alias("rates")).select(
            "tokens", F.posexplode("rates")
        )
        sums = (
            F.sum(F.col("col") * F.col("tokens")[i]) for i in range(len(self.posterior))
        )
        return np.array(
            [row[1:] for row in sorted(trials.groupBy("pos").agg(*sums).collect())]
        )
