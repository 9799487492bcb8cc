"""Count tokens without encoding, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore builds a trie of its
distinct pre-tokens, computes the forward score and token count once per node, and sums the counts at the terminal
nodes of each text's pre-tokens. The trie is built level by level, vectorized over the nodes. No shuffle is needed.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    iter_row_slices,
    sum_segments,
)
from hemicycle.llm.shipping import ship_package
from hemicycle.llm.vocabulary import Vocabulary

_TRIE_BYTES = 16 * 2**20
_CHARACTER_BITS = 21
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)
_ROOT, _DEAD = 1, 0
_NO_PIECE_COST = 2**60


class PieceTrie(NamedTuple):
    """A trie of vocabulary pieces: sorted ``edges`` (packed state and character), their ``targets``, and state costs."""

    edges: np.ndarray
    targets: np.ndarray
    costs: np.ndarray
    fallback_cost: int
    longest_piece: int
    merges: bool

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceTrie:
        """Build the trie from a vocabulary."""
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in vocabulary.pieces:
            state = _ROOT
            for character in piece:
                state = transitions.setdefault(
                    state << _CHARACTER_BITS | ord(character), len(transitions) + 2
                )
            terminal_states.append(state)
        costs = np.full(len(transitions) + 2, _NO_PIECE_COST)
        costs[terminal_states] = vocabulary.costs
        edges = np.array(sorted(transitions.items())).T.copy()
        return cls(
            *edges,
            costs,
            vocabulary.fallback_cost,
            vocabulary.longest_piece,
            vocabulary.merges,
        )

    def advance(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return the next states after each row of ``states`` consumes that row's character."""
        active = np.nonzero(states)
        edge_keys = states[active] << _CHARACTER_BITS | characters[active[0]]
        edge_indices = np.searchsorted(self.edges, edge_keys).clip(
            max=len(self.edges) - 1
        )
        next_states = np.full_like(states, _DEAD)
        next_states[active] = np.where(
            self.edges[edge_indices] == edge_keys, self.targets[edge_indices], _DEAD
        )
        return next_states


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``: how many ids :func:`hemicycle.llm.encoding.encode` would give for the whole ``text``.

    A null or empty text has 0. Every row stays, repeated ones too, and an empty table gives an empty one.
    Other columns pass through, except that one named ``n_tokens`` is replaced.
    """
    ship_package(docs.sparkSession)
    pieces = PieceTrie.of(vocabulary)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_row_slices(texts, _TRIE_BYTES):
            distinct_pretokens, batches = vocabulary.pretokens(texts[row_slice])
            token_counts = count_tokens_per_pretoken(distinct_pretokens, pieces)
            counts[row_slice] = np.concatenate(
                [
                    sum_segments(token_counts.take(codes), offsets)
                    for codes, offsets in batches
                ]
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", count(F.make_valid_utf8("text")))


def count_tokens_per_pretoken(pretokens: pa.Array, pieces: PieceTrie) -> np.ndarray:
    """Return the number of tokens in each pre-token.

    In ``values``, ``counts`` and ``states``, row n is node n of the current level, and the columns are its nearest
    ancestors followed by the node itself. They hold each ancestor's forward value, its token count, and the piece
    trie state reached by the characters after it. A forward value is the unigram score or, for BPE, the last piece.
    """
    characters = np.frombuffer(
        flatten_to_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(pretokens).to_numpy())
    token_counts = np.zeros(len(pretokens), np.int32)
    pending = np.arange(len(pretokens))
    nodes = np.zeros(len(pretokens), np.int64)
    depth = 0
    values = np.zeros((1, 1), np.int64)
    counts = np.zeros((1, 1), np.int32)
    states = np.full((1, 1), _ROOT)
    select_last_piece = (
        _MergeRanks(pieces).last_piece
        if pieces.merges
        else partial(_viterbi_step, pieces)
    )
    while len(pending):
        edges, nodes = np.unique(
            nodes << _CHARACTER_BITS | characters[offsets[pending] + depth],
            return_inverse=True,
        )
        parents, last_chars = np.divmod(edges, 1 << _CHARACTER_BITS)
        values = values[parents]
        counts = counts[parents]
        states = pieces.advance(states[parents], last_chars)

        lengths, node_values = select_last_piece(values, states)
        is_byte_fallback = (lengths == 1) & (
            pieces.costs[states[:, -1]] == _NO_PIECE_COST
        )
        added_tokens = np.where(
            is_byte_fallback, np.searchsorted(_UTF8_LIMITS, last_chars, "right"), 1
        ).astype(np.int32)
        node_counts = counts[np.arange(len(edges)), -lengths] + added_tokens

        active_columns = np.logical_or.accumulate(states.any(axis=0))
        values = np.column_stack([values[:, active_columns], node_values])
        counts = np.column_stack([counts[:, active_columns], node_counts])
        states = np.column_stack(
            [states[:, active_columns], np.full(len(edges), _ROOT)]
        )
        depth += 1
        is_finished = offsets[pending] + depth == offsets[pending + 1]
        token_counts[pending[is_finished]] = node_counts[nodes[is_finished]]
        pending = pending[~is_finished]
        nodes = nodes[~is_finished]
    return token_counts


def _viterbi_step(
    pieces: PieceTrie, scores: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each node's last piece and the node's unigram forward score."""
    costs = pieces.costs[states]
    costs[:, -1] = np.minimum(costs[:, -1], pieces.fallback_cost)
    costs += scores
    return states.shape[1] - costs.argmin(axis=1), costs.min(axis=1)


class _MergeRanks:
    """The rank of the BPE merge that consumes each suffix of a piece, by suffix length; 0 if it is never formed.

    A piece is built by the same merges wherever it occurs, so its row is filled lazily when it is encountered.
    """

    def __init__(self, pieces: PieceTrie):
        self.ranks = pieces.costs
        self.used_up = np.zeros((len(pieces.costs), pieces.longest_piece + 2), np.int64)
        self.used_up[:, 1] = _NO_PIECE_COST

    def last_piece(
        self, last_pieces: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and trie state of each node's last piece."""
        nodes = np.arange(len(states))
        lengths = np.ones(len(states), np.int64)
        for new_length in range(2, states.shape[1] + 1):
            ranks = self.ranks[states[:, -new_length]]
            merged_nodes = np.flatnonzero(
                ranks < self.used_up[last_pieces[nodes, -lengths], new_length - lengths]
            )
            merged_pieces = states[merged_nodes, -new_length]
            old_lengths = lengths[merged_nodes]
            self.used_up[merged_pieces] = self.used_up[
                states[merged_nodes, -old_lengths]
            ]
            (
                self.used_up[merged_pieces, old_lengths],
                self.used_up[merged_pieces, new_length],
            ) = (ranks[merged_nodes], _NO_PIECE_COST)
            lengths[merged_nodes] = new_length
        return lengths, states[nodes, -lengths]
