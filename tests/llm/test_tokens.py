"""Tests for token counting, encoding and decoding against brute force and the SentencePiece library."""

from __future__ import annotations

import os
import re
import struct
from itertools import pairwise, product
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hemicycle.llm.encoding import decode, encode, segment_words
from hemicycle.llm.queries import TOKENIZER_FILE, token_count, token_ids
from hemicycle.llm.token_counts import (
    PieceTrie,
    count_tokens,
    count_tokens_per_pretoken,
)
from hemicycle.llm.vocabulary import PRETOKEN_BYTES, Vocabulary
from hemicycle.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows

# Synthetic pieces with frequent cost ties. "é" has no piece of its own, so it needs byte fallback.
TOY_COSTS = {"a": 2, "b": 2, "ab": 4, "ba": 3, "aab": 5, "bé": 9, "abab": 7}
TOY_VOCABULARY = Vocabulary(
    tuple(TOY_COSTS), tuple(range(256, 263)), tuple(TOY_COSTS.values()), 263, 0, ""
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def enumerate_segmentations(word: str):
    """Yield every segmentation of a word as (cost, piece start offsets in reverse order, token ids)."""
    if not word:
        yield 0, [], []
    for start in range(len(word)):
        piece = word[start:]
        if piece in TOY_COSTS or len(piece) == 1:
            suffix_ids = (
                [TOY_VOCABULARY.ids[TOY_VOCABULARY.pieces.index(piece)]]
                if piece in TOY_COSTS
                else list(piece.encode())
            )
            for cost, starts, ids in enumerate_segmentations(word[:start]):
                yield cost + TOY_COSTS.get(piece, TOY_VOCABULARY.fallback_cost), [
                    start,
                    *starts,
                ], ids + suffix_ids


def build_unigram_model(vocabulary: Vocabulary) -> bytes:
    """Serialize the vocabulary's pieces as a SentencePiece unigram model with synthetic Zipf frequencies."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    special_pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    normal_pieces = [
        encode_piece(text.replace(" ", "▁"), -log(5 * n), 1)
        for text, n in zip(vocabulary.pieces, vocabulary.ids)
    ]
    byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    return b"".join(
        [*special_pieces, *normal_pieces, byte_fallback_spec, keep_whitespace_spec]
    )


def test_lattice_and_trie_find_minimum_cost_segmentation(spark):
    words = sorted(
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abé", repeat=length)
    )
    expected = [min(enumerate_segmentations(word))[2] for word in words]
    assert rows(
        segment_words(literal_table(spark, zip(words), "word string"), TOY_VOCABULARY)
    ) == list(zip(words, expected))
    assert count_tokens_per_pretoken(
        pa.array(words), PieceTrie.of(TOY_VOCABULARY)
    ).tolist() == list(map(len, expected))


def test_unigram_encoding_matches_sentencepiece(spark, vocabulary, sample, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(vocabulary))
    texts = [" ".join(sample[doc_id]["text"].split()[:12]) for doc_id in range(150)] + [
        "Olá  mundo!\n\t① 日本語 12,5 %"
    ]
    docs_df = make_corpus(spark, texts)
    unigram = Vocabulary.load(str(path))
    encoded = rows(encode(docs_df, unigram))
    assert rows(count_tokens(docs_df, unigram), "doc_id", "n_tokens") == [
        (doc_id, len(ids)) for doc_id, ids in encoded
    ]
    pairs = list(
        zip(
            (ids for _, ids in encoded),
            SentencePieceProcessor(model_file=str(path)).encode(texts),
        )
    )
    # SentencePiece sums scores in 32 bits, so tied pieces (e.g. those of "###") may come out in a different order.
    assert all(
        actual == expected or re.search(r"(.)\1\1", text)
        for text, (actual, expected) in zip(texts, pairs)
    )
    assert all(sorted(actual) == sorted(expected) for actual, expected in pairs)


def test_counting_encoding_and_decoding_are_consistent_on_sample(
    spark, data_root, library
):
    data_dir = f"{data_root}/sf0.001"
    result_df = token_ids(spark, data_dir)
    assert len(re.findall(r"\bExchange", physical_plan(result_df))) == 2
    encoded = rows(result_df)
    texts = [
        text
        for _, text in rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert all(round_trip for *_, round_trip in encoded)
    assert [ids for _, ids, *_ in encoded] == library.encode(texts)
    assert rows(token_count(spark, data_dir)) == [
        (doc_id, count) for doc_id, _, count, _ in encoded
    ]


def test_bpe_encoding_matches_sentencepiece_for_concatenated_and_repeated_pieces(
    spark, vocabulary, library
):
    rng = Random(1)
    pools = [vocabulary.pieces, vocabulary.pieces[:600], " -=*a.\n"]
    texts = ["".join(rng.choices(pools[n % 3], k=6)) for n in range(1500)]
    texts += [
        piece * n + "x" for piece in (" ", "-", "*", "a", "ab") for n in range(1, 40)
    ]
    docs_df = make_corpus(spark, texts)
    expected = library.encode(texts)
    assert rows(encode(docs_df, vocabulary)) == list(enumerate(expected))
    assert rows(count_tokens(docs_df, vocabulary), "doc_id", "n_tokens") == list(
        enumerate(map(len, expected))
    )


def test_encoding_matches_sentencepiece_for_long_runs_without_word_boundaries(
    spark, vocabulary, library
):
    rng = Random(2)
    texts = [
        unit * n + "x"
        for unit in (" ", "-", "=", "a", "ab", "the", "ст", "é")
        for n in (255, 257, 1001, 5003)
    ]
    texts += [
        "".join(rng.choices(letters, k=20_000))
        for letters in ("ACGT", "etaoins", "оеанти", "-=*")
    ]
    docs_df = make_corpus(spark, texts)
    expected = library.encode(texts)
    assert rows(encode(docs_df, vocabulary)) == list(enumerate(expected))
    assert rows(count_tokens(docs_df, vocabulary), "doc_id", "n_tokens") == list(
        enumerate(map(len, expected))
    )


def test_splitting_long_run_preserves_minimum_cost_segmentation(spark):
    rng = Random(3)
    texts = sorted(
        "".join(rng.choices("ab", k=PRETOKEN_BYTES + 50)) + "bé" for _ in range(20)
    )
    unsplit_segmentations = rows(
        segment_words(literal_table(spark, zip(texts), "word string"), TOY_VOCABULARY)
    )
    assert rows(encode(make_corpus(spark, texts), TOY_VOCABULARY)) == [
        (doc_id, ids) for doc_id, (_, ids) in enumerate(unsplit_segmentations)
    ]


def test_edge_case_long_and_duplicate_rows_round_trip_with_small_blocks(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "é" * 100_000,
        " " * 1000,
        generate_text(1, 60_000),
        None,
    ]
    docs_df = make_corpus(spark, texts).selectExpr(
        "nullif(doc_id, 11) AS doc_id", "text"
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df), "row", "block", "words", "ids", "n_tokens"
    )
    decoded = rows(
        decode(encode(docs_df, vocabulary, block_bytes=8), vocabulary),
        "doc_id",
        "text",
        "row",
        "ids",
    )
    assert [row[:3] for row in decoded] == rows(docs_df, "doc_id", "text", "row")
    assert [row[3] for row in decoded[:4]] == [None, None, [], []]
    assert rows(count_tokens(docs_df, vocabulary), "doc_id", "n_tokens") == [
        (row[0], len(row[3] or [])) for row in decoded
    ]


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert (
        rows(encode(make_corpus(spark, []), vocabulary))
        == rows(count_tokens(make_corpus(spark, []), vocabulary))
        == []
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(
    spark, vocabulary, library
):
    # Synthetic corruption: a null, two out-of-range ids and a truncated UTF-8 sequence.
    ids = [
        1,
        *library.encode("to be"),
        None,
        -1,
        10**6,
        vocabulary.first_byte_id + 0xC3,
        2,
    ]
    assert rows(
        decode(literal_table(spark, [(ids,)], "ids array<int>"), vocabulary), "text"
    ) == [("to be\ufffd",)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.builds(str.__mul__, st.text(), st.integers(1, 300)), min_size=1
    )
)
def test_pretokens_have_bounded_length_and_reconstruct_input(vocabulary, texts):
    distinct_pretokens, [(indices, offsets)] = vocabulary.pretokens(
        pa.array(texts, pa.string())
    )
    words = distinct_pretokens.take(indices).to_pylist()
    assert all(0 < len(word.encode()) < PRETOKEN_BYTES + 4 for word in words)
    assert ["".join(words[start:end]) for start, end in pairwise(offsets)] == [
        f" {t}" if t else "" for t in texts
    ]


def test_pretokens_preserve_chunk_with_only_null_and_empty_texts(vocabulary):
    _, chunks = vocabulary.pretokens(pa.array(["a " * 2**20, None, ""]))
    assert [np.diff(offsets).tolist() for _, offsets in chunks] == [[2**20 + 1], [0, 0]]
