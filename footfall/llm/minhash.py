"""MinHash signatures of word shingles, Bayesian candidate pruning and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sizes_to_bounds,
    distinct,
    expand_sizes,
    mix64,
)
from footfall.llm.texts import WHITE_SPACE, TextBatch, shingles

# Signatures store 16 bits per MinHash value.
VALUE_TYPE = np.dtype("<u2")

_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle`-word shingles have a Jaccard similarity
    of at least `threshold`. Words are split on ASCII whitespace, and only A to Z are lowercased. A
    text with fewer words, including an empty one, has a single shingle containing all its words.

    A pair with similarity `s` collides in no band with probability `(1 - s**rows)**bands`. At 0.8
    that is one in four billion, and three in a billion are lost to pruning. Use fewer `rows` for a
    lower threshold.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 56
    rows: int = 5
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        if min(self.shingle, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum match count for a near-duplicate probability of at least `tolerance`.

        With a uniform prior, `m` matches out of `n` give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its tail above the threshold equals the probability of at most `m` successes in
        `n + 1` Bernoulli trials with success probability `threshold`.
        """
        trials, p = num_compared + 1, self.threshold
        pmf = (
            comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    def shingle_hashes(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and each text's offset into them."""
        words = texts.lowered().words(WHITE_SPACE)
        pad_sizes = np.maximum(self.shingle - words.counts(), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_sizes), 0)
        sizes = words.counts() + pad_sizes
        _, hashes = shingles(padded, sizes_to_bounds(sizes), self.shingle)
        return hashes, sizes_to_bounds(sizes - self.shingle + 1)

    def sketch(self, texts: TextBatch) -> pa.StructArray:
        """Compute each text's word `digest`, shingle count (`size`) and MinHash `signature`."""
        hashes, bounds = self.shingle_hashes(texts)
        factors = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        values = hashes.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(values * factor, bounds[:-1])
            for factor in np.uint32(factors | 1)
        ]
        signatures = mix64(np.array(min_hashes, np.uint64).T).astype(VALUE_TYPE)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b].data) for a, b in zip(bounds, bounds[1:])
        ]
        packed = to_binary_array(np.arange(len(bounds)) * len(factors), signatures)
        return pa.StructArray.from_arrays(
            [digests, np.diff(bounds), packed], ["digest", "size", "signature"]
        )


class CandidatePruner:
    """Compares signatures band by band and prunes each candidate pair as early as possible."""

    def __init__(self, config: SimilarityConfig):
        self._shape = config.bands, config.rows
        sample_sizes = range(config.rows, config.bands * config.rows + 1, config.rows)
        self._needed = [config.least_matches(size) for size in sample_sizes]

    def columns(self, signatures: bytes) -> np.ndarray:
        """Unpack signatures into an array of shape (bands, rows, texts)."""
        values = np.frombuffer(signatures, VALUE_TYPE).reshape(-1, *self._shape)
        return np.ascontiguousarray(values.transpose(1, 2, 0))

    def survivors(
        self, columns: np.ndarray, pairs: np.ndarray, source_band: np.ndarray
    ) -> np.ndarray:
        """Return the pairs that pass pruning and whose first matching band is `source_band`."""
        left, right = pairs
        matches = np.zeros(len(left), np.int16)
        for band, (band_rows, min_matches) in enumerate(zip(columns, self._needed)):
            band_matches = np.zeros(len(left), np.int16)
            for row in band_rows:
                band_matches += row[left] == row[right]
            matches += band_matches
            collides = band_matches == len(band_rows)
            keep = (matches >= min_matches) & (
                (source_band < band) | (collides == (source_band == band))
            )
            if not keep.all():
                left, right, matches, source_band = (
                    x[keep] for x in (left, right, matches, source_band)
                )
        return np.array([left, right])


def jaccard(hashes: np.ndarray, bounds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs using bitsets of shared shingles."""
    num_texts = len(bounds) - 1
    _, inverse = np.unique(hashes, return_inverse=True)
    shingle_ids, text_ids = np.divmod(
        distinct(inverse * num_texts + expand_sizes(np.diff(bounds))[0]), num_texts
    )
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bit = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((num_texts, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_ids * bitsets.shape[1] + bit // 64,
        1 << (bit % 64).astype(np.uint64),
    )

    num_batches = pairs.shape[1] * bitsets.shape[1] // _WORDS_PER_BATCH + 1
    intersection_sizes = np.concatenate(
        [
            np.bitwise_count(bitsets[left] & bitsets[right]).sum(axis=1, dtype=np.int64)
            for left, right in np.array_split(pairs, num_batches, axis=1)
        ]
    )
    return intersection_sizes / (set_sizes[pairs].sum(axis=0) - intersection_sizes)
