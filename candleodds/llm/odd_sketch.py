"""MinHash signatures with LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of its text's sketch. Samples that two texts share cancel when their
sketches are XORed, so the Hamming distance reflects only the samples that differ. The more similar two
texts are, the more accurate the estimate.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from candleodds.llm.arrays import GOLDEN_GAMMA, mix

SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS

# Use the longest band, up to the maximum, that a pair at the threshold matches with at least this probability.
_BAND_MATCH_PROBABILITY = 0.25
_MAX_BAND_LENGTH = 8


class LshScheme(NamedTuple):
    """LSH parameters. Candidate pairs match in a whole band and have a sketch distance of at most ``max_distance``."""

    bands: int
    band_samples: int
    max_distance: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> LshScheme:
        """Return a scheme with at most ``false_negative_rate`` for pairs whose similarity equals ``threshold``."""
        if not 0 < false_negative_rate < 1:
            raise ValueError(
                f"The chance of a miss must lie between 0 and 1, not {false_negative_rate}."
            )
        if threshold == 1:
            return cls(1, _MAX_BAND_LENGTH, 0)
        band_samples = min(
            max(int(math.log(_BAND_MATCH_PROBABILITY, threshold)), 1), _MAX_BAND_LENGTH
        )
        bands = math.ceil(
            math.log(false_negative_rate / 2, 1 - threshold**band_samples)
        )
        tail_probs = np.cumsum(
            _distance_distribution(bands * band_samples, threshold)[::-1]
        )[::-1]
        return cls(
            bands,
            band_samples,
            int(np.flatnonzero(tail_probs > false_negative_rate / 2)[-1]),
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def sign(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys (one per band) and sketch words, with one row per segment of ``hashes``."""
        non_empty = np.flatnonzero(np.diff(offsets))
        elements = (hashes >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        seeds = mix(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        min_hashes = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(elements)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[i, non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        signatures = mix(min_hashes.T + seeds)
        buckets = signatures.reshape(-1, self.bands, self.band_samples).sum(axis=2)
        bit_indices = (signatures % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures))
            & 1
        )
        return buckets.astype(np.int64), np.packbits(parities.astype(bool)).view(
            np.int64
        ).reshape(-1, SKETCH_WORDS)

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from Hamming distance, correcting for bit collisions."""
        parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
        return np.maximum(1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias), 0)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch in ``left`` and each sketch in ``right``."""
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)).sum(
        axis=2, dtype=np.int16
    )


def hamming_distance_expr(left: str, right: str) -> str:
    """Return a SQL expression for the Hamming distance between two sketch columns."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> bit_count(a ^ b)), 0, (total, bits) -> total + bits)"


def _distance_distribution(num_samples: int, similarity: float) -> np.ndarray:
    """Return the probability of each Hamming distance. Each differing sample flips two random bits of the XOR."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_random_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
            probs * set_bit_fraction, -1
        )

    probs = (set_bit_fraction == 0).astype(float)
    for _ in range(num_samples):
        probs = similarity * probs + (1 - similarity) * flip_random_bit(
            flip_random_bit(probs)
        )
    return probs
