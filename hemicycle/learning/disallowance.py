"""Predict the risk that auditors disallow part of an expense claim, using their past decisions as labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.text import label_key, tax_key
from hemicycle.operators.joins import map_distinct_values
from hemicycle.operators.reshape import union_by_name
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table

# Silver columns required for training and scoring.
INPUT_COLUMNS = (
    "tipo_despesa",
    "tipo_documento",
    "cnpj_fornecedor",
    "valor_documento",
    "valor_glosa",
)

_FEATURE_COLUMNS = (
    "tipo_documento",
    "_category",
    "_supplier",
    "_sign",
    "_magnitude",
    "_magnitude_in_category",
)
# L2 regularization strength, relative to the summed loss: a supplier needs a few dozen claims
# before its own history has much effect.
_PRIOR_STRENGTH = 4.0


def was_disallowed() -> Column:
    """Return whether any part of a claim was disallowed, or null if the disallowed amount is missing."""
    return F.col("valor_glosa") > 0


def _add_features(expenses_df: DataFrame) -> DataFrame:
    """Add the features available when a claim is filed. The paid and disallowed amounts would leak the label."""
    claimed_amount = F.col("valor_documento").cast("double")
    sign = F.signum(claimed_amount).cast("int")
    magnitude = (sign * F.ceil(F.log2(F.abs(claimed_amount) + 1))).cast("string")
    return map_distinct_values(
        expenses_df, "_category", label_key, "tipo_despesa"
    ).withColumns(
        {
            "_supplier": tax_key("cnpj_fornecedor"),
            "_sign": sign.cast("string"),
            "_magnitude": magnitude,
            "_magnitude_in_category": F.concat_ws("|", "_category", magnitude),
        }
    )


def fit(
    expenses_df: DataFrame, num_features: int = 2**18, max_iterations: int = 20
) -> PipelineModel:
    """Fit a logistic regression on the silver expenses with a known outcome.

    Claims with the same features and label are aggregated into one weighted example. Feature hashing keeps
    the model size fixed regardless of supplier cardinality, and null or unseen values need no special handling.
    """
    labelled_df = (
        _add_features(expenses_df)
        .withColumn("label", was_disallowed().cast("double"))
        .dropna(subset=["label"])
    )
    # Laplace smoothing: one all-null example per class keeps the fit well defined on any training set, even an empty one.
    prior_df = literal_table(
        expenses_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    training_df = materialize(
        union_by_name(
            [labelled_df.groupBy("label", *_FEATURE_COLUMNS).count(), prior_df]
        )
    )
    total_weight = training_df.agg(F.sum("count")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=num_features
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=max_iterations,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score(model: PipelineModel, expenses_df: DataFrame) -> DataFrame:
    """Add ``risk``, the estimated probability that part of each silver expense is disallowed."""
    scored_df = model.transform(_add_features(expenses_df))
    return scored_df.select(
        *expenses_df.columns, vector_to_array("probability")[1].alias("risk")
    )
