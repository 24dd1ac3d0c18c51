"""Word probabilities under a unigram subword model, marginalised over all segmentations.

A word's lattice has one node per byte and one edge per matching piece. Every single byte is also a
piece, so every word has at least one path. See Kudo, "Subword regularization", 2018.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A piece of rank r gets the Zipf weight 1 / (r + offset). The offset flattens the top ranks.
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as a byte trie.

    A piece's id is its node id, and the root represents the end-of-text token.

    Attributes:
        moves: Sorted trie transitions, encoded as ``256 * node + byte``. The transition at index
            ``i`` leads to node ``i + 1``.
        prior: Prior probability of each node's piece, or 0 if the node is only a prefix.
    """

    moves: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from a tokenizer's pieces and scores.

        A leading space marks the start of a word. Unigram tokenizer scores are log probabilities.
        BPE tokenizer scores are integers that only rank the pieces, so they are converted to
        probabilities with Zipf's law. Missing bytes get the minimum piece weight, and the
        end-of-text token gets the mean.
        """
        scores = {
            piece: score for piece, score in scores.items() if b" " not in piece[1:]
        }
        if all(float(score).is_integer() for score in scores.values()):
            ranked = enumerate(
                sorted(scores, key=scores.get, reverse=True), _RANK_OFFSET
            )
            weights = {piece: 1 / rank for rank, piece in ranked}
        else:
            weights = {piece: np.exp(score) for piece, score in scores.items()}
        min_weight = min(weights.values())
        mean_weight = np.mean(list(weights.values()))
        weights = (
            {bytes([byte]): min_weight for byte in range(256)}
            | weights
            | {b"": mean_weight}
        )

        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        transitions = [
            256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]
        ]
        prior = np.array([weights.get(prefix, 0.0) for prefix in sorted_prefixes])
        return cls(np.array(transitions), prior / prior.sum())


class Lattice:
    """Segmentation lattices for a batch of words, with vectorised forward-backward passes.

    A position that no edge spans is a cut point: every path passes through it. Cut points include
    the start of every word and split the lattice into short, independent segments.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        data = np.frombuffer(b" " + b" ".join(words), np.uint8)
        starts, ends, pieces = _find_piece_matches(vocabulary, data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        positions = np.arange(len(max_ends))
        self._is_cut = np.maximum.accumulate(max_ends) == positions
        self._cuts = np.flatnonzero(self._is_cut)
        self._word_of_stretch = np.cumsum(data[self._cuts[:-1]] == ord(" ")) - 1

        segment_ids = np.cumsum(self._is_cut)[starts] - 1
        depths = ends - self._cuts[segment_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._stretches = segment_ids[order]
        depth_offsets = np.cumsum(np.bincount(depths)).tolist()
        self._steps = list(itertools.starmap(slice, itertools.pairwise(depth_offsets)))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        forward, _ = self._sweep(
            self._starts, self._ends, log_probs[self._pieces], self._steps
        )
        return np.bincount(self._word_of_stretch, forward[self._cuts[1:]])

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the count of each word."""
        weights = log_probs[self._pieces]
        forward, log_alpha = self._sweep(self._starts, self._ends, weights, self._steps)
        _, log_beta = self._sweep(self._ends, self._starts, weights, self._steps[::-1])
        posteriors = np.exp(
            log_alpha + weights + log_beta - forward[self._cuts[1:]][self._stretches]
        )
        edge_counts = posteriors * word_counts[self._word_of_stretch][self._stretches]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: list[slice],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log mass of paths from the previous cut point to each position and edge."""
        # Edges that leave a cut point read a trailing sentinel element, which holds log(1).
        log_mass = np.append(np.full(len(self._is_cut), -np.inf), 0.0)
        sources = np.where(self._is_cut[sources], -1, sources)
        for step in steps:
            np.logaddexp.at(
                log_mass, targets[step], log_mass[sources[step]] + weights[step]
            )
        return log_mass, log_mass[sources]


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each match's start, end and piece id, walking the trie from all positions at once."""
    # Spaces only occur at the start of a piece, so a trailing sentinel space ends every traversal.
    data = np.append(data, np.uint8(ord(" ")))
    starts = np.arange(len(data) - 1)
    nodes = data[:-1].astype(np.int64) + 1
    length = 1
    matches = []
    while len(starts):
        is_piece = vocabulary.prior[nodes] > 0
        matches.append((starts[is_piece], starts[is_piece] + length, nodes[is_piece]))
        transition_keys = 256 * nodes + data[starts + length]
        nodes = np.searchsorted(vocabulary.moves, transition_keys, side="right")
        has_transition = vocabulary.moves[nodes - 1] == transition_keys
        starts = starts[has_transition]
        nodes = nodes[has_transition]
        length = length + 1
    return tuple(map(np.concatenate, zip(*matches)))
