"""Word hashing and dictionary encoding. Words are delimited by ASCII whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rainledger.llm.batches import lengths_to_offsets

# Word delimiters, matching the defaults of bytes.split().
WHITE_SPACE = b" \t\n\x0b\x0c\r"

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each sliding window of ``window_size`` words."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, window_size):
        hashes = hashes * ODD_MULTIPLIER + word_hashes[offset : offset + num_windows]
    return hashes


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        lengths = np.diff(offsets - np.searchsorted(empty_idx, offsets))
        return cls(
            texts,
            encoded.dictionary,
            np.delete(codes, empty_idx),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)
