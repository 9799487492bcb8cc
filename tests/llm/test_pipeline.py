"""Tests for the corpus pipeline stages, from documents to token ids. The email address is synthetic."""

from __future__ import annotations

import re
from base64 import b64encode
from random import Random
from string import ascii_lowercase

import corpus_pipeline
from hemicycle.llm.encoding import decode
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table, read_raw
from tests.llm.support import generate_text, stored, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_removes_duplicates_emails_and_most_toxic_text_and_keeps_clean_text(
    spark, sample_dir, sample, vocabulary
):
    actual = rows(
        decode(corpus_pipeline.run(spark, sample_dir), vocabulary),
        "doc_id",
        "text",
        "n_chars",
    )
    texts = {doc_id: text for doc_id, text, _ in actual}
    assert len(set(texts.values())) == len(actual) and all(
        len(text) == length for _, text, length in actual
    )
    assert not any("@" in text for text in texts.values()) and any(
        "[EMAIL]" in text for text in texts.values()
    )
    assert all(
        text == sample[doc_id]["text"]
        for doc_id, text in texts.items()
        if not re.search(r"\[[A-Z_]+]", text)
    )

    first_occurrences = {
        row["text"]: row for _, row in sorted(sample.items(), reverse=True)
    }.values()
    clean_retained = [
        row["doc_id"] in texts
        for row in first_occurrences
        if (row.get("quality"), row.get("toxic")) == (1, 0)
    ]
    toxic_retained = [
        row["doc_id"] in texts for row in first_occurrences if row.get("toxic")
    ]
    assert sum(clean_retained) > 0.97 * len(clean_retained) and sum(
        toxic_retained
    ) < 0.25 * len(toxic_retained)


def test_language_filter_drops_unknown_latin_script_text_and_keeps_short_clean_text(
    spark, sample_dir, sample
):
    # The random letters, encoded bytes and Finnish sentences are synthetic test data.
    rng = Random(1)
    unknown_texts = [
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ),
        b64encode(rng.randbytes(900)).decode(),
        rng.randbytes(900).hex(),
        "Eilen kävelimme järven rannalla ja katselimme, kuinka aurinko laski metsän taakse. Illalla lämmitimme "
        "saunan, paistoimme makkaraa ja puhuimme pitkään siitä, minne matkustaisimme ensi kesänä lasten kanssa.",
    ]
    clean_docs = [
        row
        for row in sample.values()
        if (row.get("quality"), row.get("toxic")) == (1, 0)
    ]
    short_texts = [
        " ".join(row["text"].split()[:num_words])
        for row in clean_docs[:40]
        for num_words in (3, 10)
    ]
    data = [(-1, text, None, None, None) for text in unknown_texts] + [
        (-2, text, None, None, None) for text in short_texts
    ]
    bilingual_parts = (
        " ".join(row["text"] for row in clean_docs if row["lang"] == lang)[:2000]
        for lang in ("en", "de")
    )
    data += [(-3, " ".join(bilingual_parts), None, None, None)]
    docs_df = read_raw(spark, sample_dir, "documents").unionByName(
        literal_table(spark, data, DOCUMENTS_SCHEMA)
    )
    actual = rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir),
        "doc_id",
        "text",
    )
    assert [text for doc_id, text in actual if doc_id == -1] == []
    assert sorted(text for doc_id, text in actual if doc_id == -2) == sorted(
        short_texts
    )
    assert {doc_id for doc_id, _ in actual} >= {*sample, -3}


def test_mixing_keeps_all_clean_documents_when_toxic_text_is_scarce(
    spark, sample_dir, sample
):
    clean_ids = {
        doc_id
        for doc_id, row in sample.items()
        if (row.get("quality"), row.get("toxic")) == (1, 0)
    }
    shortest_toxic_id = min(
        (len(row["text"]), doc_id) for doc_id, row in sample.items() if row.get("toxic")
    )[1]
    docs_df = read_raw(spark, sample_dir, "documents")
    mixed_df = corpus_pipeline.mix_domains(
        spark,
        docs_df.where(docs_df.doc_id.isin(*clean_ids, shortest_toxic_id)),
        sample_dir,
    )
    assert clean_ids <= {doc_id for doc_id, in rows(mixed_df, "doc_id")}


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, tmp_path, vocabulary
):
    labels_df = literal_table(
        spark, [(1, None, None)], "doc_id bigint, quality int, toxic int"
    )
    data_dir = stored(labels_df, tmp_path, "labels")
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 80)
    data = [
        (1, long_text, "xx", "s", None),
        (1, long_text, "xx", "s", None),
        (2, f"{long_text} more", "xx", None, 1),
    ]
    data += [
        (None, f"{short_text} ann@example.org", None, None, None),
        (4, None, "xx", "s", 0),
        (5, "", "xx", "s", 0),
    ]
    data += [(6, "12 34", None, "s", 5), (7, "日本語のテキスト", None, "s", 8)]
    docs_df = with_conflicting_columns(
        literal_table(spark, data, DOCUMENTS_SCHEMA),
        "row",
        "language",
        "fingerprint",
        "rate",
        "copies",
    )
    input_columns, row_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        row_counts.append(docs_df.count())
    assert row_counts == [4, 2, 2, 2, 2]
    actual = rows(
        decode(docs_df, vocabulary), "doc_id", "text", "lang", "n_chars", "rate"
    )
    assert actual == [
        (1, long_text, "xx", len(long_text), "rate"),
        (None, f"{short_text} [EMAIL]", "xx", len(short_text) + 8, "rate"),
    ]


def test_stages_handle_empty_input_and_all_null_row(spark, sample_dir):
    nulls_df = literal_table(spark, [(None,) * 5], DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, nulls_df.limit(0), sample_dir)) == []
        assert len(rows(stage(spark, nulls_df, sample_dir))) == (name != "language_id")
