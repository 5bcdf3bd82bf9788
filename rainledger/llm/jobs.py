"""Corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from rainledger.llm.corpus import read_table
from rainledger.llm.exact_dedup import find_exact_duplicates
from rainledger.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    learn_weights,
)
from rainledger.llm.mixing import mix_sources
from rainledger.llm.near_dedup import find_near_duplicates
from rainledger.llm.packing import pack_by_retrieval
from rainledger.llm.pii import fit_span_model, redact
from rainledger.llm.pii_examples import generate_synthetic_examples
from rainledger.llm.pii_patterns import BASE_KINDS
from rainledger.llm.quality_rules import screen_documents
from rainledger.llm.rule_ensemble import GOOD_SCORE_THRESHOLD, fit_rule_ensemble
from rainledger.llm.substring_dedup import remove_repeated_passages
from rainledger.llm.token_counts import count_tokens
from rainledger.llm.tokenization import token_count


def repeated_passages(
    spark: SparkSession, data_dir: str, min_run_bytes: int = 120
) -> DataFrame:
    """Remove from each document the passages that already appear in an earlier one."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, min_run_bytes=min_run_bytes)


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "last",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count every document's tokens and attribute them to its sentences."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), rule=rule, vocabulary=vocabulary
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and pick one to keep per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = fit_rule_ensemble(docs, labels.filter(~is_held_out), max_examples).score(
        docs
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and pick one to keep per group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def packing_layout(
    spark: SparkSession,
    data_dir: str,
    window: int = 2048,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack related documents together and return the position of each document segment."""
    docs = read_table(spark, data_dir, "documents")
    return pack_by_retrieval(docs, window, vocabulary=vocabulary, with_ids=False)


def personal_data(
    spark: SparkSession, data_dir: str, min_precision: float = 0.98
) -> DataFrame:
    """List the PII spans in every document and count the high-confidence spans by kind."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_span_model(
        generate_synthetic_examples(docs), min_precision=min_precision
    )

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return redact(docs, model).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, training on pages with an ``<article>`` element."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages, label_by_markup(pages)))


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Screen every document using rules with a provably low false rejection rate per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = screen_documents(docs, labels, stratum, max_false_rejection).verdicts
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    entropy_gain: float = 0.8,
    max_epochs: float = 4.0,
    budget: int | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """List each document occurrence in a mixture that rebalances token shares across sources."""
    docs = read_table(spark, data_dir, "documents")
    token_count_with_eos = token_count(spark, vocabulary) + 1
    return mix_sources(docs, token_count_with_eos, entropy_gain, max_epochs, budget)
