"""Segmentation lattice for tokenizing words with a subword vocabulary."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from martkit.llm.blocks import sizes_to_parent_indices, to_utf8_buffer

# Weight of an out-of-vocabulary byte. Byte fallback guarantees that every word can be segmented.
BYTE_FALLBACK_WEIGHT = 1e-9


@dataclass(frozen=True)
class Pieces:
    """A vocabulary of UTF-8 subword pieces with their `prior` probabilities and a lookup trie.

    A word's first piece starts with a space. The trie edge `256 * node + byte`, at position `i` of
    `edges`, leads to node `i + 1`. `piece_at` maps a node to its piece id, or `len(prior)` if none.
    """

    spellings: list[bytes]
    prior: np.ndarray
    edges: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Pieces":
        """Build a vocabulary by normalizing `weights`, dropping pieces that cannot occur in a word."""
        weights = {bytes([value]): BYTE_FALLBACK_WEIGHT for value in range(256)} | dict(
            weights
        )
        pieces = [p for p in weights if b"".join(p.split()) == p.removeprefix(b" ")]
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(
            len(children) + 1, len(pieces), np.min_scalar_type(len(pieces))
        )
        piece_at[terminal_nodes] = np.arange(len(pieces))
        prior = np.array([weights[piece] for piece in pieces])
        return cls(pieces, prior / prior.sum(), pd.Index(list(children)), piece_at)


def read_pieces(path: str) -> Pieces:
    """Load the vocabulary of a SentencePiece model, weighted by its scores.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they
    are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        weights = np.exp(scores)
    encoded_pieces = (
        piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
    )
    return Pieces.of(dict(zip(encoded_pieces, weights)))


class Lattice:
    """All segmentations of a batch of words, scored by each piece's natural-log probability.

    The forward and backward passes are vectorized across words and advance one byte at a time.
    """

    def __init__(
        self, words: pa.Array, pieces: Pieces, log_probabilities: np.ndarray
    ) -> None:
        # No piece contains a line feed, so it separates the words and gives each an end position.
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(" ", words, "\n", "")
        )
        self._starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        self._scores = np.append(log_probabilities, -np.inf)
        self._arcs = self._find_arcs(np.frombuffer(data, np.uint8), pieces)
        self._forward = self._recurse(self._starts, direction=1)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over segmentations."""
        return self._forward[self._ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        word_log_weights = np.log(word_counts) - self.log_likelihoods()
        word_indices = sizes_to_parent_indices(self._ends + 1 - self._starts)
        backward = self._recurse(self._ends, direction=-1)
        no_piece_id = len(self._scores) - 1
        counts = np.zeros(no_piece_id)
        for size, arcs in enumerate(self._arcs.T, start=1):
            ends = np.flatnonzero(arcs != no_piece_id)
            arc_log_probs = (
                self._forward[ends - size] + self._scores[arcs[ends]] + backward[ends]
            )
            counts += np.bincount(
                arcs[ends],
                np.exp(arc_log_probs + word_log_weights[word_indices[ends]]),
                no_piece_id,
            )
        return counts

    @staticmethod
    def _find_arcs(data: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Return a table where `[end, size - 1]` is the piece id of the `size` bytes before `end`."""
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(ends):
            nodes = pieces.edges.get_indexer(256 * nodes + data[ends]) + 1
            in_trie = np.flatnonzero(nodes)
            ends, nodes = ends[in_trie] + 1, nodes[in_trie]
            matches.append((ends, pieces.piece_at[nodes]))
        max_length = max(len(matches) - 1, 1)
        arcs = np.full(
            (len(data) + max_length, max_length),
            len(pieces.prior),
            pieces.piece_at.dtype,
        )
        for column, (ends, piece_ids) in enumerate(matches[:max_length]):
            arcs[ends, column] = piece_ids
        return arcs

    def _recurse(self, origins: np.ndarray, direction: int) -> np.ndarray:
        """Return, for each position, the total log probability of paths from its word's origin."""
        lengths = self._ends - self._starts
        origins = origins[np.argsort(-lengths, kind="stable")]
        active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        columns = np.arange(self._arcs.shape[1])[:, None]
        arc_offsets = direction * (columns + 1)
        log_probs = np.zeros(len(self._arcs))
        for distance in range(1, len(active_counts)):
            positions = origins[: active_counts[distance]] + direction * distance
            prev_positions = positions - arc_offsets[:distance]
            arcs = self._arcs[
                positions if direction == 1 else prev_positions, columns[:distance]
            ]
            log_probs[positions] = np.logaddexp.reduce(
                log_probs[prev_positions] + self._scores[arcs]
            )
        return log_probs
