"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return only the columns of the
documents table. Every stage accepts nulls in any column, very long texts and empty tables; each
documents how it handles empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm.corpus import (
    DOCUMENT_COLUMNS,
    drop_rejected_and_deduplicate,
    read_table,
    drop_rejected,
)
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.mixing import mix_sources, build_mixed_documents
from ledgerloom.llm.packing import pack_sequences, assemble_sequences
from ledgerloom.llm.plans import SOURCE_WEIGHTS
from ledgerloom.llm.quality import classify_quality, get_trusted_ids
from ledgerloom.llm.simhash import simhash_duplicates
from ledgerloom.scratch import release_scratch, new_scratch_path, scratch_scope
from ledgerloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the quality classifier. Duplicates are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    trusted_ids = get_trusted_ids(read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, classify_quality(docs, trusted_ids))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected_and_deduplicate(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words share a group."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected_and_deduplicate(
        docs, simhash_duplicates(docs, shingle_words=4, max_distance=4)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the source weights. Drop texts with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed = build_mixed_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all rows, including duplicates, into sequences. Skip texts with no words."""
    return pack_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each result is written as Parquet under its stage's name, in ``output_dir`` or in scratch space.
    A stage's intermediate tables are deleted as soon as its result is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Assemble training sequences from the stage results in ``output_dir`` and write them."""
    mixed, placements = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[-2:]
    )
    assemble_sequences(mixed, placements).write.parquet(f"{output_dir}/sequences")
    return spark.read.parquet(f"{output_dir}/sequences")


def main() -> None:
    """Run the pipeline from the command line, write its sequences and clean up scratch tables."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "sources", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    options = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, options.sources, options.output)
            write_sequences(spark, options.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
