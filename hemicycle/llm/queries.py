"""Queries that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm import (
    encoding,
    extraction,
    language,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    token_counts,
)
from hemicycle.llm.expressions import null_to_empty
from hemicycle.llm.pii import redaction
from hemicycle.llm.pii.candidates import GENERATORS
from hemicycle.llm.pii.examples import generate_synthetic_examples
from hemicycle.llm.vocabulary import Vocabulary
from hemicycle.sources.scratch import new_scratch_folder
from hemicycle.sources.tables import read_raw

NUM_NEIGHBOURS = 20
NUM_SHARDS = 24
TOKENIZER_FILE = "piece_bpe_32k.model"
# Keep a small share of noisy and toxic text so that a model learns to recognise it.
DOMAIN_WEIGHTS = {"clean": 0.90, "noisy": 0.07, "toxic": 0.03}


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def load_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``domain`` of each labeled document, or null if its labels are inconclusive."""
    toxic_label = F.col("toxic")
    quality_label = F.col("quality")
    domain = (
        F.when(toxic_label == 1, "toxic")
        .when(quality_label == 0, "noisy")
        .when((toxic_label == 0) & (quality_label == 1), "clean")
    )
    return read_raw(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, its keep flag and violated rules."""
    quality_df = quality.assess_quality(read_raw(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("broken", ",").alias("broken_rules"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 vectors by inner product for every 20th vector, with components quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    vectors_df = read_raw(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return search.top_k_search(
        vectors_df.where(F.col("vec_id") % 20 == 0), vectors_df, NUM_NEIGHBOURS
    )


def resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into 24 shards of roughly equal byte size and list each shard's contents."""
    source_layout = sharding.infer_layout(spark, f"{data_dir}/documents.parquet")
    balanced_layout = sharding.reshard(
        spark, source_layout, [1] * NUM_SHARDS, new_scratch_folder(spark, "shards")
    )
    return sharding.read_shards(spark, balanced_layout).select(
        "doc_id",
        sharding.row_size_bytes("text").alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus all spans as ``kind:start:end``."""
    kinds = list(dict.fromkeys(generator.kind for generator in GENERATORS))

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(
                span["start"],
                F.array_position(F.lit(kinds), span["kind"]),
                span["end"],
                label,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    model = redaction.fit_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return redaction.find_personal_data(
        read_raw(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        *(
            count_certain_spans(generator.kind)
            for generator in GENERATORS
            if generator.strict
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    counts_df = token_counts.count_tokens(
        read_raw(spark, data_dir, "documents"), load_vocabulary()
    )
    return counts_df.select("doc_id", "n_tokens")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    vocabulary = load_vocabulary()
    checksum = F.xxhash64("text")
    docs = read_raw(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("checksum")
    )
    return encoding.decode(encoding.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint").alias("n_tokens"),
        (checksum == F.col("checksum")).alias("round_trip"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and the path of its container element."""
    articles_df = extraction.extract_text(read_raw(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_raw(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and flagging the rest as ``held_out``."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions_df = language.identify_language(
        docs, language.build_reference_texts(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for the target mix across all sources."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "source", "text")
    memberships_df = mixing.add_domain_memberships(
        docs, mixing.fit_domain_classifier(docs, load_domain_labels(spark, data_dir))
    )
    posteriors = (
        F.coalesce(F.try_element_at("memberships", F.lit(domain)), F.lit(0.0)).alias(
            f"p_{domain}"
        )
        for domain in DOMAIN_WEIGHTS
    )
    rates_df = mixing.add_sampling_rates(memberships_df.drop("text"), DOMAIN_WEIGHTS)
    return rates_df.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )
