"""Compute word shingle sets and their MinHash sketches, one batch of texts at a time."""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    extend_hash,
    hash_rows,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    to_binary,
    to_lists,
)
from ledgerflow.llm.texts import TokenizedTexts

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
)
_MAX_STD_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. With the defaults, the probability that a pair shares no band
    is 1 in 150,000 at exactly the threshold, and 1 in 150 billion at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 44
    band_hashes: int = 5

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return self.hashes * threshold - _MAX_STD_DEVIATIONS * sqrt(
            self.hashes * threshold * (1 - threshold)
        )

    def is_link(self, intersection_size, size, other_size):
        """Check the exact Jaccard similarity against the threshold. Accepts numbers, arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets.

        Words are split on ASCII whitespace. A text with fewer words than a shingle yields one shingle.
        """
        words = TokenizedTexts(texts)
        # Zero-pad each text so that a short one still fills a shingle.
        padded_offsets = lengths_to_offsets(words.counts + self.shingle_words - 1)
        word_hashes = np.zeros(padded_offsets[-1] + self.shingle_words, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        windows = hash_rows(
            [word_hashes[i : i + padded_offsets[-1]] for i in range(self.shingle_words)]
        )

        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = windows[concat_ranges(padded_offsets[:-1], counts)].view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        unique_indices = find_run_offsets(shingles, offsets_to_row_indices(offsets))[
            :-1
        ]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def sketch(self, texts: pa.Array) -> list:
        """Return the `SKETCH_SCHEMA` columns: set size, 128-bit set hash, a byte per MinHash and a key per band."""
        shingles, offsets = self.sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        minhashes = self._minima(shingles.astype(np.uint32), offsets).astype(np.uint64)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(minhashes), 1))
        for columns in np.split(minhashes, self.band_hashes, axis=1):
            buckets = extend_hash(buckets, columns)
        signatures = to_binary(mix64(minhashes).astype(np.uint8))
        return [
            np.diff(offsets),
            pa.array(fingerprints),
            signatures,
            to_lists(buckets.view(np.int64)),
        ]

    def _minima(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each hash function `a * key + b` modulo 2^32, with `a` odd."""
        a_coeffs, b_coeffs = (
            mix64(np.arange(2 * self.hashes, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, -1)
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashed = np.empty_like(keys)
        minhashes = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        for hash_index, (a, b) in enumerate(zip(a_coeffs | 1, b_coeffs)):
            np.multiply(keys, a, out=hashed)
            hashed += b
            minhashes[non_empty, hash_index] = np.minimum.reduceat(hashed, starts)
        return minhashes
