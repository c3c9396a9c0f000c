"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.embedding_dedup import embedding_duplicates
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.html_text import extract_main_text
from ledgerloom.llm.mixing import mix_sources, count_sampled_words
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.personal_data import (
    find_personal_data,
    summarize_findings,
    train_tagger,
)
from ledgerloom.llm.quality import classify_quality, get_trusted_ids
from ledgerloom.llm.sharding import write_shards
from ledgerloom.llm.simhash import simhash_duplicates
from ledgerloom.llm.spelling import group_spellings, extract_words
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.warc import read_archives, resolve_revisits, write_archives
from ledgerloom.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from ledgerloom.scratch import materialize, new_scratch_path

# Default mixture weights, cycled over the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def plan_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's words to sequences of 512 to 8,192 words."""
    return pack_sequences(read_table(spark, data_dir, "documents"))


def plan_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's links at cosine similarity >= 0.9 and its duplicate group."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def plan_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and its connected component at Hamming distance <= 4."""
    return simhash_duplicates(read_table(spark, data_dir, "documents"))


def plan_document_sharding(
    spark: SparkSession, data_dir: str, max_bytes: int = 16 * 2**20
) -> DataFrame:
    """Write the documents to shards of at most ``max_bytes`` of text and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), max_bytes)


def plan_article_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def plan_personal_data_detection(
    spark: SparkSession, data_dir: str, labelled: DataFrame
) -> DataFrame:
    """Detect personal data in each document using rules and a tagger trained on ``labelled``."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_findings(find_personal_data(docs, train_tagger(labelled)))


def plan_quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model of trusted text and flag those to keep."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def plan_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under the default mixture."""
    return count_sampled_words(
        mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )


def plan_page_archiving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back and index the records."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return resolve_revisits(read_archives(spark, path, payloads=False))


def plan_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the last one with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def plan_token_export(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum.

    Each document ends with token id 0. Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``.
    Special tokens in the text get the tokenizer's default handling.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_file, end_id=0, specials_as_text=False)
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def plan_embedding_whitening(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Return a whitened value and diagnostics for each valid embedding and leading component.

    Entries are quantized in steps of 1 / 1024. ``deviation`` is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, QuantizationGrid(scale=1024, origin=100_000))
    whitened_df = materialize(whiten(embeddings, model, components))
    explained_variance = lit(model.explained[:components].tolist()).cast(
        "array<double>"
    )
    return whitened_df.select(
        "*", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        col("deviation").try_cast("long"),
        col("value").alias("whitened"),
        explained_variance[col("place")].alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def plan_spelling_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling, if one exists."""
    return group_spellings(extract_words(read_table(spark, data_dir, "documents")))
