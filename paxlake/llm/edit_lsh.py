"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current word, and a random bit derived from the step and that word decides whether to advance. Two walks that an
edit has misaligned resynchronize by chance, so a small edit distance maps to a small Hamming distance. Sampling
positions of the embedding then gives a locality-sensitive hash.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_TABLES_PER_WALK, _SAMPLES_PER_TABLE = 8, 3
_WALKS_AT_ONCE, _MAX_WALKS = 4, 256
_NUM_TRIALS = 500
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EditDistanceLSH(NamedTuple):
    """Independent CGK embeddings for fixed-length sequences, each sampled by several hash tables."""

    coins: (
        np.ndarray
    )  # odd multiplier per (step, walk); the top bit of its product with a word advances the walk
    samples: np.ndarray  # sampled steps that form the key, per (walk, table)
    salts: (
        np.ndarray
    )  # odd salt per (walk, table), to avoid key collisions across tables

    @classmethod
    def draw(
        cls, length: int, num_walks: int, rng: np.random.Generator
    ) -> EditDistanceLSH:
        """Sample random LSH parameters. A walk averages two steps per word, so later steps would be mostly padding."""
        num_steps = 2 * length
        return cls(
            rng.integers(2**32, size=(num_steps, num_walks), dtype=np.uint32) | 1,
            rng.integers(
                num_steps, size=(num_walks, _TABLES_PER_WALK, _SAMPLES_PER_TABLE)
            ),
            rng.integers(2**64, size=(num_walks, _TABLES_PER_WALK), dtype=np.uint64)
            | 1,
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Embed rows of word codes, returning the word emitted per (step, walk, sequence), or 0 past the end."""
        num_sequences, length = sequences.shape
        words = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(num_sequences) * (length + 1), (len(self.samples), 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint32)
        for step_output, multipliers in zip(embeddings, self.coins[:, :, None]):
            positions += (
                words.take(positions, out=step_output, mode="clip") * multipliers >> 31
            )
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return each sequence's hash key for every (walk, table). The key is 0 if only padding was sampled."""
        sampled = self.embed(sequences)[
            self.samples, np.arange(len(self.samples))[:, None, None]
        ]
        keys = np.zeros((*self.salts.shape, len(sequences)), np.uint64)
        for sample_idx in range(_SAMPLES_PER_TABLE):
            keys = keys * _HASH_MULTIPLIER + sampled[:, :, sample_idx]
        return (keys * self.salts[:, :, None]).reshape(-1, len(sequences)).T


@cache
def walks_for_recall(
    length: int, edits: int, recall: float, seed: int
) -> EditDistanceLSH:
    """Build an LSH with enough walks to reach ``recall`` on copies with ``edits`` random edits.

    Recall is measured by simulation because the theoretical distortion bounds are far too loose to size the tables.
    """
    rng = np.random.default_rng([seed, length])
    originals = rng.integers(1, 2**32, size=(_NUM_TRIALS, length), dtype=np.uint32)
    edited = _apply_random_edits(originals, edits, rng)
    lsh_batches = []
    has_collision = np.zeros(_NUM_TRIALS, bool)
    while not lsh_batches or has_collision.mean() < recall:
        if len(lsh_batches) * _WALKS_AT_ONCE >= _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at {edits} edits in {length} words"
            )
        lsh_batches.append(lsh := EditDistanceLSH.draw(length, _WALKS_AT_ONCE, rng))
        keys = lsh.keys(originals)
        has_collision |= ((keys == lsh.keys(edited)) & (keys != 0)).any(axis=1)
    multipliers, samples, salts = zip(*lsh_batches)
    return EditDistanceLSH(np.hstack(multipliers), np.vstack(samples), np.vstack(salts))


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses the bit-vector algorithm of Myers (1999). Each column of the distance matrix is stored as two bit vectors
    that mark the rows with a vertical delta of +1 (``v_pos``) and -1 (``v_neg``).
    """
    match_masks: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    v_pos, v_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows_mask
        v_neg = h_pos << 1 & diag_zero & all_rows_mask
    return min_distance


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return randomly edited copies, truncated or padded with random words to keep the original length."""
    num_sequences, length = sequences.shape
    edited = np.hstack(
        [
            sequences,
            rng.integers(1, 2**32, size=(num_sequences, edits + 1), dtype=np.uint32),
        ]
    )
    columns = np.arange(edited.shape[1])
    for _ in range(edits):
        position = rng.integers(length, size=(num_sequences, 1))
        shift = rng.integers(-1, 2, size=(num_sequences, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= position), 0, columns[-1]),
            axis=1,
        )
        random_words = rng.integers(1, 2**32, size=(num_sequences, 1), dtype=np.uint32)
        edited = np.where((columns == position) & (shift < 1), random_words, edited)
    return edited[:, :length]
