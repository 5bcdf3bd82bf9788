"""Run pretrained tokenizers on Spark executors.

Vocabulary files are read on the driver and broadcast, so executors do not need a local copy.
"""

import base64
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from rainledger.errors import UsageError
from rainledger.llm.batches import apply_text_udf
from rainledger.llm.corpus import text_or_empty
from rainledger.llm.words import Words

# Default vocabulary files, relative to the directory in the TOKENIZER_DIR environment variable.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Unlike the original pattern, it caps the length of
# whitespace runs because the regex engine fails at a million whitespace characters.
BYTE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,500000}(?!\S)|\s+"

# Approximate number of words in each worker's token ID cache. Other words are encoded on demand.
WORD_CACHE_SIZE = 1_000_000

_ENCODE_BATCH_SIZE = 256
_WORDS_PER_LINE = 64
_PUNCTUATION = ".,;:!?"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_vocabulary(path: str | None, default_name: str) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise UsageError(
            f"name a vocabulary file, or set TOKENIZER_DIR to where {default_name} is"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        "utf-8"
    )


class TextEncoder:
    """Encode full texts with any ``tokenizers`` vocabulary, without adding special tokens."""

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's offsets into them."""
        ids = self._encode_each(words.texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class WordEncoder(TextEncoder):
    """Encoder for vocabularies that mark word endings, drop whitespace and split off punctuation.

    For these vocabularies, a text's token IDs are the concatenation of its words' IDs. Encoding
    each distinct word once gives the same result as encoding the full text and is much faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        # Chunked arrays let the cache grow without copying existing entries.
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        parts = _split_trailing_punctuation(
            words.vocabulary.cast(pa.string())
        ).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_ids = self._spell(parts.dictionary).take(interleaved_indices)
        encoded = pa.ListArray.from_arrays(part_ids.offsets[::2], part_ids.values).take(
            words.codes
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _spell(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word, using the cache where possible."""
        matches = pc.index_in(self._words, unique_words)
        cached_idx = matches.drop_null().to_numpy()
        cached_ids = self._ids.filter(matches.is_valid())
        is_new = np.ones(len(unique_words), bool)
        is_new[cached_idx] = False

        is_alpha = pc.utf8_is_alpha(unique_words).to_numpy(zero_copy_only=False)
        alpha_idx, other_idx = (
            np.flatnonzero(is_new & mask) for mask in (is_alpha, ~is_alpha)
        )
        new_words = [unique_words.take(alpha_idx), unique_words.take(other_idx)]
        new_ids = [
            self._encode_plain(new_words[0].to_pylist()),
            self._encode_each(new_words[1].to_pylist()),
        ]
        if len(self._words) < WORD_CACHE_SIZE and is_new.any():
            self._words = pa.chunked_array(self._words.chunks + new_words)
            self._ids = pa.chunked_array(self._ids.chunks + new_ids)

        positions = np.empty(len(unique_words), np.int32)
        positions[np.concatenate([cached_idx, alpha_idx, other_idx])] = np.arange(
            len(unique_words)
        )
        return pa.concat_arrays(cached_ids.chunks + new_ids).take(positions)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as joined lines, then split the IDs at end-of-word tokens.

        Joining halves the encoding cost. Every word yields at least one end-of-word token; if
        any yields more, fall back to encoding each word separately.
        """
        starts = range(0, len(words), _WORDS_PER_LINE)
        ids = self._encode_each(
            [" ".join(words[i : i + _WORDS_PER_LINE]) for i in starts]
        ).values
        ends = np.flatnonzero(np.isin(ids.to_numpy(), self._word_end_ids)) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)

    @cached_property
    def _word_end_ids(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        vocab = self._tokenizer.get_vocab()
        return np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        )


def load_encoder(path: str | None = None) -> TextEncoder:
    """Load a ``tokenizers`` file, using per-word encoding if a probe text yields the same IDs."""
    definition = read_vocabulary(path, WORD_VOCABULARY)
    tokenizer = Tokenizer.from_str(definition)
    probe = " \n".join(f"Word{punct}" for punct in _PUNCTUATION)
    parts = [part for punct in _PUNCTUATION for part in ("Word", punct)]
    probe_ids, *part_ids = (
        tokenizer.encode(t, add_special_tokens=False).ids for t in (probe, *parts)
    )
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    can_encode_by_word = word_suffix and probe_ids == list(
        chain.from_iterable(part_ids)
    )
    return WordEncoder(definition) if can_encode_by_word else TextEncoder(definition)


def token_count(spark: SparkSession, vocabulary_path: str | None = None) -> Column:
    """Count the tokens in the ``text`` column using a ``tokenizers`` vocabulary."""
    encoder = spark.sparkContext.broadcast(load_encoder(vocabulary_path))

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.value.encode(Words.of(texts))[1]), pa.int64())

    return apply_text_udf(count_tokens, text_or_empty(), "long")


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split off each word's trailing punctuation mark if it follows an ASCII letter.

    Returns all stripped words followed by their marks, with '' where nothing was removed.
    """
    stems = pc.utf8_slice_codeunits(words, 0, -1)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    ends_in_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    has_punct = pc.and_(
        ends_in_letter, pc.is_in(last_chars, pa.array(list(_PUNCTUATION)))
    )
    return pa.concat_arrays(
        [pc.if_else(has_punct, stems, words), pc.if_else(has_punct, last_chars, "")]
    )


class ByteEncoder:
    """Byte-level BPE encoder loaded from a ``tiktoken`` rank file."""

    def __init__(self, path: str | None = None):
        lines = map(str.split, read_vocabulary(path, BYTE_VOCABULARY).splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        vocab_size = max(self._ranks.values()) + 1
        self._new_characters = np.zeros(vocab_size, np.int32)
        self._starts_midway = np.zeros(vocab_size, bool)
        for token, rank in self._ranks.items():
            is_lead_byte = [byte & 0xC0 != 0x80 for byte in token]
            self._new_characters[rank] = sum(is_lead_byte)
            self._starts_midway[rank] = is_lead_byte[:1] == [False]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every token in the text, in code points.

        If a token contains part of a multibyte character, its span covers the whole character.
        """
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        char_counts = self._new_characters[ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._starts_midway[ids], ends

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=BYTE_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
