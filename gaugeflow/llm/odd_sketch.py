"""Shingling, MinHash sampling and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap per MinHash sample. Samples shared by two sets cancel in
the XOR of their bitmaps, so its population count measures only the samples that differ. The
estimate is therefore most precise at high similarity, where it matters, using two bits per sample.
"""

import math
from collections.abc import Sequence

import numpy as np
import xxhash

NUM_SAMPLES = 512
SKETCH_BITS = 1024
SHINGLE_BATCH_SIZE = 256

# A pair exactly at the threshold shares no band with probability at most MISS_PROBABILITY. It fails
# the sketch test only if its Hamming distance is over SKETCH_MARGIN standard deviations above the mean.
MISS_PROBABILITY = 1e-6
SKETCH_MARGIN = 5.0
MAX_BAND_WIDTH = 6

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text under ``shingle_words`` words is one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_words, 0) + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = (shingles ^ (shingles >> 29)) * GOLDEN_RATIO + hashes[
            offset : offset + num_shingles
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def hamming_distance(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=-1)


def estimate_jaccard_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between odd sketches."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_SAMPLES) * np.log(parity_bias), 0.0)


class Sketcher:
    """Compute band keys and odd sketches, and test similarity against a percentage threshold."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("odd sketches serve similarities from 50 to 100 percent")
        self.percent = percent
        self.band_width, self.bands = _choose_band_parameters(percent / 100)
        self.least_estimate = _min_similarity_estimate(percent / 100)
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(b"", n) for n in range(NUM_SAMPLES)], np.uint64
        )
        self.permutations = (seeds >> 32).astype(np.uint32) | 1
        self.scramblers = seeds | 1

    def summarize(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the LSH band keys and odd sketch of a non-empty shingle set."""
        values = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(NUM_SAMPLES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = values[start : start + SHINGLE_BATCH_SIZE] * self.permutations
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        samples = min_hashes * self.scramblers
        samples = (samples ^ (samples >> 32)) * GOLDEN_RATIO

        band_keys = (
            samples[: self.bands * self.band_width].reshape(self.bands, -1).sum(axis=1)
        )
        flip_counts = np.bincount(
            (samples >> 40).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS
        )
        return band_keys.view(np.int64), np.packbits(flip_counts & 1).tobytes()

    def may_be_similar(
        self, sketch: np.ndarray, other_sketches: np.ndarray
    ) -> np.ndarray:
        return (
            estimate_jaccard_similarity(hamming_distance(sketch, other_sketches))
            >= self.least_estimate
        )

    def are_similar(
        self, shingles: np.ndarray, other_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return whether the exact Jaccard similarity to each of ``other_sets`` meets the threshold."""
        sizes = np.array([len(other) for other in other_sets])
        other_shingles = np.concatenate(other_sets)
        is_shared = (
            shingles.take(shingles.searchsorted(other_shingles), mode="clip")
            == other_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )


def _choose_band_parameters(threshold: float) -> tuple[int, int]:
    """Return the largest feasible band width and the fewest bands that meet ``MISS_PROBABILITY``."""
    return next(
        (band_width, num_bands)
        for band_width in range(MAX_BAND_WIDTH, 0, -1)
        for num_bands in range(1, NUM_SAMPLES // band_width + 1)
        if (1 - threshold**band_width) ** num_bands <= MISS_PROBABILITY
    )


def _min_similarity_estimate(threshold: float) -> float:
    """Return the lowest plausible similarity estimate for a pair exactly at the threshold."""
    load_factor = 2 * NUM_SAMPLES * (1 - threshold) / SKETCH_BITS
    parity_bias = math.exp(-2 * load_factor)
    sampling_var = 4 * NUM_SAMPLES * threshold * (1 - threshold) * parity_bias**2
    collision_var = SKETCH_BITS / 4 * (1 - parity_bias**2 * (1 + 4 * load_factor))
    max_distance = SKETCH_BITS * (1 - parity_bias) / 2 + SKETCH_MARGIN * math.sqrt(
        sampling_var + collision_var
    )
    return float(estimate_jaccard_similarity(np.array(max_distance)))
