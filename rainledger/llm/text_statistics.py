"""Per-document text counts and the quality measures derived from them."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rainledger.llm.batches import to_utf8_bytes, apply_text_udf
from rainledger.llm.corpus import text_or_empty
from rainledger.llm.words import WHITE_SPACE, hash_words, count_values, window_hashes

# Byte values included in each count. Every UTF-8 character has exactly one byte outside 80-BF.
_CHARACTER_COUNTS = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, WHITE_SPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
)
_LINE_COUNTS = ("n_lines", "n_dup_lines")
COUNTS = (*_CHARACTER_COUNTS, *_WORD_COUNTS, *_LINE_COUNTS)

REPEAT_WINDOW_WORDS = 3

# Each ratio's numerator and denominator.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
# Quality measures as SQL over a ``counts`` column from text_counts. A 0/0 ratio evaluates to 0.
MEASURES = {
    "words": "double(counts.n_words)",
    **{
        name: f"counts.{a} / greatest(counts.{b}, 1)"
        for name, (a, b) in _RATIOS.items()
    },
}

_BYTE_CLASSES = np.array(
    [
        [value in members for value in range(256)]
        for members in _CHARACTER_COUNTS.values()
    ],
    np.int64,
)


def text_counts(text_col: str = "text") -> Column:
    """Return a struct of the ``COUNTS`` for a text column. All counts are 0 for null text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any trigram that occurs more than once in the text.
    ``n_doubled_words`` counts words equal to the previous word. ``n_top_word`` is the frequency of
    the most common word.
    """
    fields = ", ".join(f"{name}: long" for name in COUNTS)
    return apply_text_udf(_compute_counts, text_or_empty(text_col), f"struct<{fields}>")


def _compute_counts(texts: pa.Array) -> pa.Array:
    rows = [
        (*_count_characters(data), *_count_words(data), *_count_lines(data))
        for data in to_utf8_bytes(texts)
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
    return pa.StructArray.from_arrays(list(columns), COUNTS)


def _count_characters(data: bytes) -> list[int]:
    return (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    ).tolist()


def _count_words(data: bytes) -> tuple[int, ...]:
    words = hash_words(data.split())
    _, counts = count_values(words)
    n_doubled = np.count_nonzero(words[1:] == words[:-1])

    windows = window_hashes(words, REPEAT_WINDOW_WORDS)
    order = windows.argsort()
    equals_previous = windows[order[1:]] == windows[order[:-1]]
    starts = np.concatenate([order[1:][equals_previous], order[:-1][equals_previous]])
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return (
        len(words),
        len(counts),
        counts.max(initial=0),
        n_doubled,
        np.count_nonzero(is_repeated),
    )


def _count_lines(data: bytes) -> tuple[int, int]:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
