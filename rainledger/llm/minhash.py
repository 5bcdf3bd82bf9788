"""Shingling, MinHash signatures and LSH banding for Jaccard similarity."""

import math
from fractions import Fraction

import numpy as np

from rainledger.errors import UsageError
from rainledger.llm.words import hash_words, count_values, window_hashes

# Target probability that two sets exactly at the threshold share no band (a false negative).
# The probability drops steeply above the threshold.
BAND_MISS_RATE = 1e-4
# Reject a pair only if its signature match rate is this many standard deviations below threshold.
SIGNATURE_DEVIATIONS = 5

# Chunk size that keeps the shingles-by-hash-functions matrix in the CPU cache.
_SHINGLES_PER_STEP = 256


class MinHasher:
    """Checks whether the Jaccard similarity of two texts' shingle sets reaches ``threshold``."""

    def __init__(
        self, shingle_words: int = 5, threshold: float = 0.8, num_hashes: int = 256
    ):
        if shingle_words < 1 or num_hashes < 1 or not 0 < threshold <= 1:
            raise UsageError(
                "shingle_words and hashes must be positive, and threshold in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.band_rows = max(
            rows
            for rows in range(1, num_hashes + 1)
            if rows == 1
            or (1 - threshold**rows) ** (num_hashes // rows) <= BAND_MISS_RATE
        )
        self.bands = num_hashes // self.band_rows
        std_dev = math.sqrt(num_hashes * threshold * (1 - threshold))
        self._fewest_agreements = (
            num_hashes * threshold - SIGNATURE_DEVIATIONS * std_dev
        )
        coefficients = hash_words([b"%d" % index for index in range(3 * num_hashes)])
        self._factors, self._offsets, self._band_factors = coefficients.reshape(
            3, num_hashes
        )

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle; a text with no words yields none.
        """
        word_hashes = hash_words(data.lower().split())
        return count_values(
            window_hashes(word_hashes, min(self.shingle_words, len(word_hashes))).view(
                np.int64
            )
        )[0]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each universal hash ``(a * x + b) mod 2^64 div 2^32``."""
        keys = shingles.view(np.uint64) >> np.uint64(32)
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            values = keys[start : start + _SHINGLES_PER_STEP, None] * self._factors
            values += self._offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes >> np.uint64(32)

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Per-band factors avoid collisions across bands."""
        terms = (signature * self._band_factors)[: self.bands * self.band_rows]
        return terms.reshape(self.bands, self.band_rows).sum(axis=1).view(np.int64)

    def may_be_similar(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of ``candidates`` rows close enough to ``signature`` for an exact check."""
        return (
            np.count_nonzero(candidates == signature, axis=1) >= self._fewest_agreements
        )

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two non-empty sorted sets against the threshold."""
        intersection_size = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
