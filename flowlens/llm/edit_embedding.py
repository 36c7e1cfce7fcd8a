"""Locality-sensitive hashing for the edit distance of word sequences.

The CGK embedding (Chakraborty et al., 2016) is a random walk over a sequence: each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Walks
over similar sequences resynchronize after an edit, so their outputs have a small Hamming distance.
A signature samples a few output positions, as in EmbedJoin (Zhang and Zhang, 2017).
"""

import math
from typing import NamedTuple, Self

import numpy as np

from flowlens.llm.words import mix64

# Number of positions sampled per signature, and number of signatures per walk.
SAMPLED_PLACES, SIGNATURES_PER_WALK = 3, 4
MAX_WALKS = 1 << 14
# Number of randomly edited sequences used to calibrate the walk count.
NUM_TRIALS = 400

_WALKS_PER_ROUND = 4
# A walk takes two steps per word on average.
_STEPS_PER_WORD = 2


class RandomWalks(NamedTuple):
    """Random parameters, seeded by walk id, for walks over sequences of `length` words."""

    length: int
    coins: np.ndarray
    places: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(cls, length: int, walk_ids: range) -> Self:
        n_steps = _STEPS_PER_WORD * length
        n_positions = SIGNATURES_PER_WALK * SAMPLED_PLACES
        seeds = mix64(np.array(walk_ids) + (length << 32))[:, None]
        draws = mix64(seeds + np.arange(n_steps + n_positions, dtype=np.uint64))
        salts = draws[:, n_steps:].reshape(-1, SIGNATURES_PER_WALK, SAMPLED_PLACES)
        low_bit = np.uint64(1)
        positions = (salts % n_steps).astype(np.int64)
        return cls(length, draws[:, :n_steps].T | low_bit, positions, salts | low_bit)

    def signatures(self, sequences: np.ndarray) -> np.ndarray:
        """Return an (n_sequences, n_signatures) array for rows of `length` word hashes."""
        # The zero padding never advances the pointer, so a finished walk stays on it.
        words = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(len(sequences)) * (self.length + 1), (len(self.places), 1)
        )
        sampled = np.empty((*self.places.shape, len(sequences)), np.uint64)
        for step, multipliers in enumerate(self.coins):
            emitted = words.take(pointers)
            is_sampled = self.places == step
            sampled[is_sampled] = emitted[is_sampled.nonzero()[0]]
            emitted *= multipliers[:, None]
            pointers += emitted.view(np.int64) < 0
        signatures = ((sampled + np.uint64(1)) * self.salts[..., None]).sum(axis=2)
        return signatures.reshape(-1, len(sequences)).T


def estimate_walks_for_recall(length: int, n_edits: int, recall: float) -> int:
    """Estimate the walks needed to reach `recall` on sequences with `n_edits` random edits.

    The miss rate (the fraction sharing no signature with the original) is simulated until it is at
    most 5%, then extrapolated at half the decay rate observed so far.
    """
    if n_edits == 0:
        return 1
    rng = np.random.default_rng(length)
    originals = rng.integers(1, 1 << 63, (NUM_TRIALS, length + n_edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(words, length, n_edits, rng) for words in originals]
    )
    originals = originals[:, :length]
    for n_walks in range(_WALKS_PER_ROUND, MAX_WALKS, _WALKS_PER_ROUND):
        walks = RandomWalks.draw(length, range(n_walks - _WALKS_PER_ROUND, n_walks))
        is_missed = (walks.signatures(originals) != walks.signatures(edited)).all(
            axis=1
        )
        originals, edited = originals[is_missed], edited[is_missed]
        if (miss_rate := (len(originals) + 1) / NUM_TRIALS) <= 0.05:
            return math.ceil(
                n_walks * max(2 * math.log(1 - recall) / math.log(miss_rate) - 1, 1)
            )
    raise ValueError(f"{MAX_WALKS} walks do not find {n_edits} edits in {length} words")


def substring_edit_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return each row's minimum edit distance between the pattern and any substring of the text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    for words in patterns.T:
        substitution_costs = costs[:, :-1] + (texts != words[:, None])
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
    return costs.min(axis=1)


def _apply_random_edits(
    words: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` random deletions, substitutions or insertions, then truncate to `length`."""
    positions = rng.choice(length, n_edits, replace=False)
    repeats = np.ones(len(words), np.int64)
    repeats[positions] = rng.integers(0, 3, n_edits)
    edited = np.repeat(words, repeats)
    changed_positions = (np.cumsum(repeats) - repeats)[
        positions[repeats[positions] > 0]
    ]
    edited[changed_positions] = mix64(edited[changed_positions])
    return edited[:length]
