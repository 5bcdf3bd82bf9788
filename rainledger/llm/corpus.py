"""Helpers for reading corpora, assigning unique document ids and persisting intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rainledger.llm.grouping import stored, with_group_aggregates
from rainledger.operators.joins import broadcast_limit, lookup_join, estimate_size_bytes
from rainledger.sources.tables import table_path
from rainledger.workspace import materialize

# Content-derived ids start here so that original ids take precedence in tie-breaks.
DERIVED_ID_BASE = 1 << 62
# A text is hundreds of times the size of its id, so ids are worth broadcasting up to this size.
ID_BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col_name, lit("")).alias("text")


def null_safe_key(col_name: str) -> Column:
    """Build a non-null join key from a column, mapping nulls to a distinct key."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit(""))


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Return one row per document, each with a unique ``doc_id``.

    Rows are deduplicated on id and text. No text is lost: rows with a null id, and all but one of
    the texts that share an id, get a content-derived id of at least 2^62. If the ids are already
    unique and non-null, the only cost is a scan of the id column.
    """
    return (
        docs if _has_unique_ids(docs) else _deduplicate_documents(docs).select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return the unique ``doc_id`` and non-null ``text`` of each document."""
    return with_unique_ids(docs.select("doc_id", text_or_empty()))


def get_texts_with_counts(docs: DataFrame) -> DataFrame:
    """Like :func:`get_document_texts`, but add each document's row count as ``copies``."""
    texts = docs.select("doc_id", text_or_empty())
    if _has_unique_ids(texts):
        return texts.withColumn("copies", lit(1).cast("long"))
    return stored(_deduplicate_documents(texts).select("row.*", "copies"))


def join_by_id(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with large rows, such as texts, to a narrow table on ``doc_id``.

    The narrow table is materialized to estimate its size. If it is small enough, it is broadcast
    to avoid shuffling the texts; otherwise both sides are shuffled by id.
    """
    narrow_df = materialize(narrow_df)
    if should_broadcast(narrow_df):
        narrow_df = broadcast(narrow_df)
    return wide_df.join(narrow_df, "doc_id", how)


def should_broadcast(df: DataFrame) -> bool:
    """Return whether a flat table is small enough to broadcast instead of shuffling the texts."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and estimate_size_bytes(df) <= max(limit, ID_BROADCAST_BYTES)


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` of 0 or 1 per ``doc_id``, dropping missing and conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return mean_labels.filter(col("quality").isin(0, 1))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hash of ``key``, independent of partitioning.

    Rows are pre-filtered by hash, so the final task sees only about twice that many.
    """
    key_hash = pmod(xxhash64(key), lit(1 << 52))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * (1 << 52))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def _has_unique_ids(docs: DataFrame) -> bool:
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    return row_count == distinct_id_count


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``row`` struct per id and text, with its final id and row count (``copies``)."""
    keys = ["given_id", "derived_id"]
    content_hash = shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 2)
    keyed_docs = docs.select(
        null_safe_key("doc_id").alias("given_id"),
        (content_hash + DERIVED_ID_BASE).alias("derived_id"),
        struct("*").alias("row"),
    )
    versions = with_group_aggregates(
        keyed_docs.select(keys).distinct(),
        ["given_id"],
        "derived_id",
        owner=(F.min, "derived_id"),
    )
    needs_new_id = (col("given_id") == "") | (col("derived_id") != col("owner"))
    id_mapping = stored(
        versions.filter(needs_new_id).selectExpr(*keys, "derived_id AS new_id")
    )

    # Duplicate rows may differ in other columns; choosing by hash keeps the result deterministic.
    canonical_row = min_by("row", xxhash64(col("row").cast("string")))
    deduped = keyed_docs.groupBy(keys).agg(
        canonical_row.alias("row"), count("*").alias("copies")
    )
    final_row = col("row").withField("doc_id", coalesce("new_id", "row.doc_id"))
    return lookup_join(deduped, id_mapping, keys, "left").select(
        final_row.alias("row"), "copies"
    )
