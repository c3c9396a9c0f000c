"""Shared corpus helpers for word tokenization, document keys and applying filter decisions.

IDs may be null or duplicated, so a document is identified by the composite key of ``doc_id`` and
``text_key``, a hash of its text. Operators return both, so their decisions need not include the
text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import Scratch, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def tokenize_words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return size(tokenize_words(text)).cast("long")


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish documents with the same ID."""
    return xxhash64(coalesce_empty(text))


def document_join_condition(docs: DataFrame, decisions: DataFrame) -> Column:
    """Build the condition joining documents to decisions on ID (null-safe) and text hash."""
    same_id = docs["doc_id"].eqNullSafe(decisions["doc_id"])
    return same_id & (text_key(docs["text"]) == decisions["text_key"])


def assemble_token_sequences(
    docs: DataFrame, segments: DataFrame, keys: Sequence[str], tokens: Column
) -> DataFrame:
    """Group ``segments`` by ``keys`` and concatenate their tokens in ``offset`` order.

    ``tokens`` evaluates to a document's token array, which each segment slices by ``start`` and
    ``length``. Each group is one sequence, so its size is bounded by the sequence capacity.
    """
    unique_docs = docs.withColumn("text_key", text_key()).dropDuplicates(
        ["doc_id", "text_key"]
    )
    doc_tokens = unique_docs.select("doc_id", "text_key", tokens.alias("tokens"))
    slice_expr = "struct(offset, slice(tokens, int(start) + 1, int(length)) AS part)"
    return (
        join_skewed(segments.filter("length > 0"), doc_tokens, ["doc_id", "text_key"])
        .groupBy(*keys)
        .agg(expr(f"flatten(sort_array(collect_list({slice_expr})).part) AS tokens"))
    )


def drop_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents that have any decision with ``kept`` false. Does not deduplicate."""
    rejected = decisions.filter("NOT kept").select("doc_id", "text_key").distinct()
    return _filter_by_decisions(docs, materialize(rejected), "left_anti")


def drop_rejected_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Like ``drop_rejected``, but deduplicate by ID and text, keeping the row that sorts first.

    ``decisions`` must have one row for each row of ``docs``.
    """
    decision_summary = decisions.groupBy("doc_id", "text_key").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys, num_duplicate_keys = Scratch(docs.sparkSession).save_measured(
        decision_summary.filter("NOT kept OR rows > 1"), count_if("kept")
    )
    unique_docs = _filter_by_decisions(docs, flagged_keys, "left_anti")
    if not num_duplicate_keys:
        return unique_docs
    duplicates = _filter_by_decisions(docs, flagged_keys.filter("kept"), "left_semi")
    deduplicated = duplicates.groupBy("doc_id", text_key()).agg(
        F.min(struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _filter_by_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    return docs.join(
        broadcast_if_small(decisions), document_join_condition(docs, decisions), how
    )
