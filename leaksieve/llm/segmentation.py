"""Sum over all segmentations of words into subword pieces from a fixed vocabulary, using dynamic programming."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# Longer words are scored in chunks of this size, without truncation. Pieces cannot cross chunk boundaries.
CHUNK_BYTES = 64


class VocabularyTrie:
    """A trie over a byte-level vocabulary. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        vocabulary = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(vocabulary)
        self.ending_at = np.full(len(edges) + 1, -1, np.int32)
        self.ending_at[terminal_nodes] = np.arange(self.size)
        self._edges = pd.Index(list(edges))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> VocabularyTrie:
        """Load a ``.tiktoken`` file, which has one Base64-encoded piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """A segmentation lattice of all piece matches in a batch of words, each prefixed with a space.

    Processing is vectorised across words, one byte at a time. Words are sorted by descending length, so
    those active at any position form a prefix of the batch. Probabilities have shape (pieces, languages).
    """

    def __init__(self, pieces: VocabularyTrie, words: pa.Array) -> None:
        prefixed = pc.binary_replace_slice(words.cast(pa.large_binary()), 0, 0, " ")
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        word_lengths = pc.binary_length(prefixed).to_numpy()
        chunk_counts = -(-word_lengths // CHUNK_BYTES)
        word_ids = np.repeat(np.arange(len(words)), chunk_counts)
        chunk_offsets = (
            np.arange(len(word_ids))
            - (np.cumsum(chunk_counts) - chunk_counts)[word_ids]
        ) * CHUNK_BYTES
        chunk_lengths = np.minimum(word_lengths[word_ids] - chunk_offsets, CHUNK_BYTES)
        order = np.argsort(-chunk_lengths.astype(np.int16), kind="stable")
        chunk_starts = (
            (np.cumsum(word_lengths) - word_lengths)[word_ids] + chunk_offsets
        )[order]
        self._words = len(words)
        self._word = word_ids[order]
        self._lengths = chunk_lengths[order]
        self._reaching = np.cumsum(np.bincount(chunk_lengths)[::-1])[::-1]
        self._arcs = []
        for start in range(len(self._reaching) - 1):
            rows = np.arange(self._reaching[start + 1])
            nodes = np.zeros(len(rows), np.int64)
            for end in range(start + 1, len(self._reaching)):
                num_active = np.searchsorted(rows, self._reaching[end])
                nodes = pieces.step(
                    nodes[:num_active], data[chunk_starts[rows[:num_active]] + end - 1]
                )
                prefix_matches = np.flatnonzero(nodes)
                if not len(prefix_matches):
                    break
                rows = rows[prefix_matches]
                nodes = nodes[prefix_matches]
                piece_ids = pieces.ending_at[nodes]
                full_matches = np.flatnonzero(piece_ids >= 0)
                self._arcs.append(
                    (start, end, rows[full_matches], piece_ids[full_matches])
                )

    def log_likelihoods(self, probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over all segmentations."""
        scale = _compute_scale_factor(probs)
        weights = (
            probs.take(piece_ids, 0) * scale ** (end - start)
            for start, end, _, piece_ids in self._arcs
        )
        totals = self._at_ends(self._forward(weights, probs.shape[1:]))
        log_probs = np.log(totals) - self._lengths[:, None] * np.log(scale)
        return np.column_stack(
            [np.bincount(self._word, column, self._words) for column in log_probs.T]
        )

    def expected_uses(
        self, probs: np.ndarray, word_langs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected counts per piece and language by forward-backward, given each word's language and count."""
        scale = _compute_scale_factor(probs)
        chunk_langs = word_langs[self._word]
        weights = [
            probs[piece_ids, chunk_langs[rows]] * scale ** (b - a)
            for a, b, rows, piece_ids in self._arcs
        ]
        forward = self._forward(weights, ())
        count_scale = word_counts[self._word] / self._at_ends(forward)
        backward = [
            (self._lengths[:n] == position).astype(float)
            for position, n in enumerate(self._reaching)
        ]
        piece_counts = np.zeros_like(probs)
        for (start, end, rows, piece_ids), weight in zip(
            reversed(self._arcs), reversed(weights)
        ):
            suffix_weight = weight * backward[end][rows]
            backward[start][rows] += suffix_weight
            np.add.at(
                piece_counts,
                (piece_ids, chunk_langs[rows]),
                forward[start][rows] * suffix_weight * count_scale[rows],
            )
        return piece_counts

    def _forward(self, weights, shape: tuple[int, ...]) -> list[np.ndarray]:
        """Run the forward pass, summing the weights of all paths to each position in each chunk."""
        forward = [np.zeros((count, *shape)) for count in self._reaching]
        forward[0] += 1
        for (start, end, rows, _), weight in zip(self._arcs, weights):
            forward[end][rows] = (
                forward[end].take(rows, 0) + forward[start].take(rows, 0) * weight
            )
        return forward

    def _at_ends(self, forward: list[np.ndarray]) -> np.ndarray:
        next_active_counts = [*self._reaching[1:], 0]
        return np.concatenate(
            [
                sums[num_active:]
                for sums, num_active in zip(forward[::-1], next_active_counts[::-1])
            ]
        )


def _compute_scale_factor(probs: np.ndarray) -> float:
    """Return a per-byte scale factor that keeps a chunk's path sums within the range of a double."""
    return probs.min() ** -0.5
