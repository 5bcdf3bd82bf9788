"""Small test corpora. All texts and data quality issues are synthetic."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rainledger.session import create_small_df

# Column names that operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "copies",
        "counts",
        "carried",
        "score",
        "words",
        "key",
        "label",
        "quality",
        "kept",
    ),
    *(
        "first_id",
        "keep_id",
        "digest",
        "shard",
        "copy",
        "epoch",
        "id",
        "spans",
        "_salt",
        "a.b",
    ),
)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random words. Different seeds produce almost no shared phrases."""
    rng = Random(seed)
    syllables = "ka lo mi ter on sha pé dru an is vel qua".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def junk(seed: int) -> str:
    noise_fns = [lambda w: f"{w}###", lambda w: f"{w.upper()}!!", lambda w: f"{w} |"]
    return " ".join(map(noise_fns[seed % 3], prose(seed).split()))


LONG_TEXT = prose(1, 60_000)

# Each row is (doc_id, text, lang, source).
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", ""),
    (4, LONG_TEXT, None, "a"),
    (5, "x" * 50_000, "en", "b"),
    (6, "İ. ΟΔΟΣ 中文\xa0😀\x00é <|endoftext|>", "el", None),
    *[(7, prose(7), "en", "b")] * 3,
    (8, prose(8), "en", "b"),
    (8, prose(9), "de", "b"),
    (None, prose(10), "en", "a"),
    (None, prose(7), "en", "a"),
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, quality int")


def write_corpus(data_dir: Path, texts: Sequence[str | None]) -> str:
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))
