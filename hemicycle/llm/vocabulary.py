"""A SentencePiece vocabulary with piece costs, and pre-tokenization at boundaries that no piece spans.

Token counting and encoding both make one Viterbi pass over a pre-token, keeping one path per prefix. The
model type determines when a longer last piece replaces a shorter one:

- Unigram: when its path has a lower or equal cost.
- BPE, where a cost is a merge rank: when the rest of the piece is formed to the left of the shorter one and is not
  consumed there by a merge of lower or equal rank. This is equivalent to applying all merges in order.

No Unicode normalization is applied to the text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hemicycle.llm.batches import flatten_to_bytes, iter_row_slices

# Longer spans with no split point are split at piece boundaries. This bounds the work per pre-token and preserves ids.
PRETOKEN_BYTES = 256

_SPACE_MARKER = "▁"
_COST_SCALE = 10**6
_FALLBACK_PENALTY = 10 * _COST_SCALE
_BATCH_BYTES = 2**20


class DictionaryEncodedTexts(NamedTuple):
    """A batch of consecutive texts as ``codes`` into a pre-token dictionary, with the text offsets in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and integer costs: merge ranks if ``merges`` is set, else negative log probabilities.

    A character without a piece falls back to byte tokens.
    """

    pieces: tuple[str, ...]
    ids: tuple[int, ...]
    costs: tuple[int, ...]
    size: int
    first_byte_id: int
    prefix: str
    merges: bool = False

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model file. Byte fallback is required so that any text can be encoded."""
        model = SentencePieceProcessor(model_file=path)
        first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte_id):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        return cls(
            pieces=tuple(
                piece.replace(_SPACE_MARKER, " ") for piece in model.id_to_piece(ids)
            ),
            ids=tuple(ids),
            costs=tuple(np.rint(-scores * _COST_SCALE).astype(np.int64).tolist()),
            size=len(model),
            first_byte_id=first_byte_id,
            prefix=(
                " "
                if "".join(model.encode("a", out_type=str)).startswith(_SPACE_MARKER)
                else ""
            ),
            merges=bool(np.all(scores == scores.round())),
        )

    @cached_property
    def longest_piece(self) -> int:
        """The number of characters in the longest piece."""
        return max(map(len, self.pieces))

    @cached_property
    def fallback_cost(self) -> int:
        """The cost of encoding one character with byte fallback."""
        return max(self.costs) + _FALLBACK_PENALTY

    @cached_property
    def _is_cut(self) -> np.ndarray:
        """Whether each byte pair is a safe split point: a character boundary that occurs inside no piece."""
        data, offsets = flatten_to_bytes(pa.array(self.pieces))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        is_split_point = np.ones((256, 256), bool)
        is_split_point[data[inner_positions - 1], data[inner_positions]] = False
        is_split_point[:, 0x80:0xC0] = False
        return is_split_point

    @cached_property
    def _cost_of(self) -> dict[str, int]:
        return dict(zip(self.pieces, self.costs))

    def pretokens(
        self, texts: pa.Array
    ) -> tuple[pa.Array, list[DictionaryEncodedTexts]]:
        """Return the distinct pre-tokens and the dictionary-encoded texts in small batches.

        ``texts`` must have at least one element. A null or empty text has no pre-tokens.
        """
        chunks, chunk_offsets = zip(
            *(
                self._cut(texts[row_slice])
                for row_slice in iter_row_slices(texts, _BATCH_BYTES)
            )
        )
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        return chunks[0].dictionary, [
            DictionaryEncodedTexts(chunk.indices.to_numpy(), offsets)
            for chunk, offsets in zip(chunks, chunk_offsets)
        ]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        prefix, empty = (pa.scalar(text, texts.type) for text in (self.prefix, ""))
        prefixes = pc.if_else(pc.equal(texts, empty), empty, prefix)
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(prefixes, texts, empty)
        )
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        for span_index in np.flatnonzero(np.diff(starts) > PRETOKEN_BYTES):
            span = slice(starts[span_index], starts[span_index + 1])
            is_start[span] = self._starts_piece(data[span])
        starts = np.flatnonzero(is_start).astype(np.int32)
        pretokens = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return pretokens.dictionary_encode(), np.searchsorted(starts, offsets)

    def _starts_piece(self, span_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a piece in the span's best segmentation."""
        lengths = np.fromiter(
            self._last_pieces(span_bytes.tobytes().decode()), np.uint16
        )
        is_start_char = np.zeros(len(lengths), bool)
        end = len(lengths)
        while end:
            end -= lengths.item(end - 1)
            is_start_char[end] = True
        is_start_byte = np.zeros(len(span_bytes), bool)
        is_start_byte[span_bytes & 0xC0 != 0x80] = is_start_char
        return is_start_byte

    def _last_pieces(self, text: str) -> Iterator[int]:
        """Yield the length of each prefix's last piece. Lookback is limited to one piece, so this takes linear time."""
        scores = deque([0], self.longest_piece)
        rank_history = deque([{}], self.longest_piece)
        for end, character in enumerate(text, 1):
            length = 1
            score = scores[-1] + self._cost_of.get(character, self.fallback_cost)
            suffix_ranks = {1: inf}
            for new_length in range(2, len(scores) + 1):
                if (cost := self._cost_of.get(text[end - new_length : end])) is None:
                    continue
                new_score = scores[-new_length] + cost
                is_better = (
                    cost < rank_history[-length].get(new_length - length, -inf)
                    if self.merges
                    else new_score <= score
                )
                if is_better:
                    suffix_ranks[length], suffix_ranks[new_length] = cost, inf
                    length, score = new_length, new_score
            scores.append(score)
            rank_history.append(suffix_ranks)
            yield length
