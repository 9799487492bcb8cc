"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, by traversing that
reference's suffix automaton. The phrase count times log2 of the reference length estimates the text's encoding cost
in bits, comparably across reference lengths, and the lowest-cost language is predicted. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    iter_row_slices,
    sum_segments,
)
from hemicycle.llm.expressions import find_all_matches, null_to_empty
from hemicycle.llm.shipping import ship_package

UNDETERMINED = "und"

# Parsing is vectorised across all segments of all texts. Neither length affects the results.
_SEGMENT_BYTES, _RUN_UP_BYTES = 256, 64
_PASSAGE_CHARS = 128
_BATCH_BYTES = 4 * 2**20
# A threshold exactly at the low quantile would reject that fraction of valid text, so it is lowered by a margin.
_HELD_OUT_BYTES = 256
_LOW_TAIL = 0.1
_MARGIN = 0.1
# A reference of only a few words has a near-zero held-out match rate, and would otherwise accept any text.
_MIN_THRESHOLD = 0.3
_PADDING, _SPACE = 0, ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint8,
)


class SuffixAutomaton(NamedTuple):
    """A suffix automaton as a dense transition table. A byte that starts a new phrase leads to a state >= ``restarts``."""

    columns: np.ndarray
    table: np.ndarray
    restarts: int

    def phrases(self, segments: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each segment (column). ``is_continuation`` marks those that extend the previous.

        Greedy parses from different offsets converge quickly, so a segment's last bytes almost always predict the
        next segment's entry state. On a misprediction, as in periodic text, it is reparsed from the correct state.
        """
        _, predicted_states = self._walk_all(
            segments[-_RUN_UP_BYTES:], np.zeros(len(is_continuation), self.table.dtype)
        )
        entry_states = np.roll(predicted_states, 1) * is_continuation
        counts, exit_states = self._walk_all(segments, entry_states)
        for i in np.flatnonzero(
            is_continuation & (entry_states != np.roll(exit_states, 1))
        ).tolist():
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and entry_states[i] != exit_states[i - 1]
            ):
                entry_states[i] = exit_states[i - 1]
                counts[i], exit_states[i] = self._walk(
                    segments[:, i], entry_states.item(i)
                )
                i += 1
        return counts

    def _walk(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        count = 0
        for symbol in self.columns.take(segment).tolist():
            state = self.table.item(state, symbol)
            count += state >= self.restarts
        return count, state

    def _walk_all(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(segments.shape[1], np.uint16)
        width = np.int64(self.table.shape[1])
        for row in segments:
            states = self.table.take(states * width + self.columns.take(row))
            counts += states >= self.restarts
        return counts, states


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter, which is required to identify a language."""
    return null_to_empty(text).rlike(r"\p{L}")


def build_reference_texts(
    labelled: DataFrame,
    sample_documents: int = 128,
    sample_chars: int = 2**15,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a reference text per ``lang`` from up to ``sample_chars`` characters of up to ``sample_documents`` texts.

    Sampling depends only on the text content, and duplicates count once. Rows with a null ``lang`` or no letters
    are ignored, so the result may be empty. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """

    def sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
        text_hash = F.xxhash64("text")
        buckets = texts.where(has_letter("text")).groupBy(
            "lang", F.pmod(text_hash, F.lit(sample_size))
        )
        return buckets.agg(F.min_by("text", text_hash).alias("text"))

    documents = sample_per_language(
        labelled.where(F.isnotnull("lang")), sample_documents
    )
    passage = F.explode(find_all_matches(F.col("text"), f"(?s).{{1,{_PASSAGE_CHARS}}}"))
    passages = sample_per_language(
        documents.select("lang", passage.alias("text")),
        max(1, sample_chars // _PASSAGE_CHARS),
    )
    concatenated = passages.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ")
    )
    references = concatenated.limit(max_languages + 1).collect()
    if len(references) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        lang: normalise_texts(pa.array([text]))[0].tobytes()
        for lang, text in sorted(references)
    }


def learn_thresholds(references: Mapping[str, bytes]) -> dict[str, float]:
    """Learn each language's minimum match rate (the fraction of bytes that continue a phrase) for long texts.

    Each chunk of the reference is held out in turn and parsed against the rest, and the threshold is set below a
    low quantile of these match rates. It therefore adapts to the language and the size of its reference.
    """

    def held_out_match_rate(reference: bytes, start: int) -> float:
        end = min(start + _HELD_OUT_BYTES, len(reference))
        training_text = reference[:start] + bytes([_PADDING]) + reference[end:]
        phrase_starts = [start]
        for position in range(start + 1, end):
            if reference[phrase_starts[-1] : position + 1] not in training_text:
                phrase_starts.append(position)
        return 1 - len(phrase_starts) / (end - start)

    def compute_threshold(reference: bytes) -> float:
        match_rates = [
            held_out_match_rate(reference, start)
            for start in range(0, len(reference), _HELD_OUT_BYTES)
        ]
        return max(
            (1 - _MARGIN) * float(np.quantile(match_rates, _LOW_TAIL)), _MIN_THRESHOLD
        )

    return {
        lang: compute_threshold(reference) for lang, reference in references.items()
    }


def identify_language(
    docs: DataFrame,
    references: Mapping[str, bytes],
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``language``, a struct of the predicted ``lang`` and a ``score`` from 0 to 1, based only on ``text``.

    The score is the predicted language's posterior times the match rate (the fraction of bytes that continue a
    phrase). It is about 0.8 for prose in a known language, and low for text matching several languages equally, or none.

    With ``thresholds``, a text is ``und`` with score 0 if its match rate is more than two standard errors below the
    predicted language's threshold. Short texts, whose rate is noisier, therefore get more tolerance. A text that
    mixes known languages may meet the threshold using the best language for each passage.

    Texts are parsed in full. Text that is null or has no letters is ``und`` with score 0, as is all text if there are
    no references. Ties go to the language that sorts first. All rows are preserved, including duplicates, and empty
    input yields empty output. Other columns pass through, but an existing ``language`` column is overwritten.
    """
    ship_package(docs.sparkSession)
    references = dict(sorted(references.items()))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(references))
        scores = np.zeros(len(texts))
        if references:
            for row_slice in iter_row_slices(texts, _BATCH_BYTES):
                lang_indices[row_slice], scores[row_slice] = _predict_languages(
                    texts[row_slice], references, thresholds or {}
                )
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        lang_indices[null_mask], scores[null_mask] = len(references), 0
        labels = pa.array([*references, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    # Mark as nondeterministic, or Spark parses each text twice: for a filter on the result and for the projection.
    predict_udf = predict.asNondeterministic()
    return docs.withColumn(
        "language", predict_udf(F.when(has_letter("text"), F.make_valid_utf8("text")))
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lowercase bytes with a single space around each word, and the offsets between texts."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    data = _BYTE_NORMALISATION_TABLE.take(data)
    keep_mask = np.ones(len(data) + 1, bool)
    keep_mask[1:-1] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep_mask[offsets] = True
    return data[keep_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, references: Mapping[str, bytes]
) -> np.ndarray:
    """Return the phrase count of each normalised text (row) in each language (column)."""
    segment_offsets = lengths_to_offsets(-(-np.diff(offsets) // _SEGMENT_BYTES))
    padded = np.full(segment_offsets[-1] * _SEGMENT_BYTES, _PADDING, np.uint8)
    for padded_start, start, end in zip(
        segment_offsets * _SEGMENT_BYTES, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = data[start:end]
    segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_BYTES).T)
    is_continuation = np.isin(
        np.arange(segment_offsets[-1]), segment_offsets, invert=True
    )
    counts_by_language = (
        suffix_automaton(reference).phrases(segments, is_continuation)
        for reference in references.values()
    )
    return np.column_stack(
        [sum_segments(counts, segment_offsets) for counts in counts_by_language]
    )


def _predict_languages(
    texts: pa.Array, references: Mapping[str, bytes], thresholds: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = normalise_texts(texts)
    phrase_counts = count_phrases(data, offsets, references)
    bits = phrase_counts * np.log2(
        [len(reference) for reference in references.values()]
    )
    lang_indices = bits.argmin(axis=1)
    posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    lengths = np.maximum(np.diff(offsets), 1)
    match_rates = 1 - phrase_counts[np.arange(len(texts)), lang_indices] / lengths
    min_rates = np.array([thresholds.get(lang, 0.0) for lang in references])[
        lang_indices
    ]
    min_rates -= 2 * np.sqrt(min_rates * (1 - min_rates) / lengths)
    is_known = match_rates >= min_rates
    if (rejected := np.flatnonzero(~is_known)).size:
        is_known[rejected] = (
            1
            - _count_mixed_language_phrases(texts.take(rejected), references)
            / lengths[rejected]
            >= min_rates[rejected]
        )
    return (
        np.where(is_known, lang_indices, len(references)),
        posterior * match_rates * is_known,
    )


def _count_mixed_language_phrases(
    texts: pa.Array, references: Mapping[str, bytes]
) -> np.ndarray:
    """Return each text's phrase count when every passage is parsed in its best-matching language."""
    data, offsets = normalise_texts(texts)
    passage_starts = (
        np.arange(start, end, _PASSAGE_CHARS)
        for start, end in zip(offsets, offsets[1:])
    )
    passage_offsets = np.concatenate([*passage_starts, offsets[-1:]])
    return sum_segments(
        count_phrases(data, passage_offsets, references).min(axis=1),
        np.searchsorted(passage_offsets, offsets),
    )


@lru_cache(maxsize=256)
def suffix_automaton(reference: bytes) -> SuffixAutomaton:
    """Build a reference text's automaton. It is cached per Python worker, so only the text is sent to executors."""
    transitions = _build_suffix_transitions(reference)
    alphabet = sorted(transitions[0])
    unknown_column = len(alphabet)
    padding_column = len(alphabet) + 1
    columns = np.full(256, unknown_column, np.uint16)
    columns[alphabet], columns[_PADDING] = range(unknown_column), padding_column

    # Every byte has a restart state, a copy of the state it reaches from the root. The root is never
    # re-entered, so its row is reused as the initial state before the first phrase.
    rows = [
        {},
        *transitions[1:],
        *(transitions[transitions[0][byte]] for byte in alphabet),
        {},
    ]
    table = np.empty((len(rows), padding_column + 1), np.min_scalar_type(len(rows)))
    table[:] = [*range(len(transitions), len(rows)), 0]
    edges = [
        (state, *transition)
        for state, row in enumerate(rows)
        for transition in row.items()
    ]
    states, symbols, targets = np.array(edges, np.int64).reshape(-1, 3).T
    table[states, columns[symbols]] = targets
    return SuffixAutomaton(columns, table, len(transitions))


def _build_suffix_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the transitions of the minimal automaton of a text's substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
