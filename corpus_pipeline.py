"""Corpus pipeline from raw documents to token IDs: language ID, near-deduplication, redaction, mixing and encoding.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm import encoding, language, mixing, simhash
from hemicycle.llm.pii import redaction
from hemicycle.llm.pii.examples import generate_synthetic_examples
from hemicycle.llm.queries import DOMAIN_WEIGHTS, load_domain_labels, load_vocabulary
from hemicycle.sources.scratch import drop_materialized, materialize
from hemicycle.sources.tables import read_raw

OPTIONAL_DOMAINS = ("noisy", "toxic")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``.

    The match threshold for each language is learned from that language's held-out text.
    Unlabeled documents get the predicted label. If no document is labeled, all that contain a letter are kept.
    """
    reference_texts = language.build_reference_texts(docs)
    if not reference_texts:
        return docs.where(language.has_letter("text"))
    predictions = language.identify_language(
        _wrap_row_in_struct(docs),
        reference_texts,
        language.learn_thresholds(reference_texts),
    )
    labeled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "language.lang")
    )
    return (
        predictions.where(F.col("language.score") > 0)
        .select(labeled_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest ID. Blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = redaction.redact(
        docs, redaction.fit_span_model(generate_synthetic_examples(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight, without replacement. With no labels, all documents are kept.

    A shortage of noisy or toxic text relative to its weight does not cause clean text to be dropped.
    """
    classifier = mixing.fit_domain_classifier(docs, load_domain_labels(spark, data_dir))
    memberships = mixing.add_domain_memberships(
        _wrap_row_in_struct(docs), classifier
    ).drop("text")
    return mixing.resample(
        mixing.add_sampling_rates(
            memberships, DOMAIN_WEIGHTS, optional=OPTIONAL_DOMAINS
        )
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``n_tokens``. Null text yields null ``ids`` and 0 tokens."""
    encoded = encoding.encode(docs, load_vocabulary())
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("domain_mix", mix_domains),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet before the next stage."""
    docs = read_raw(spark, data_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, data_dir))
        drop_materialized(docs)
        docs = result
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the full row in a struct so operator outputs cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
