"""Tests that shard assignment matches recursively splitting buckets one hash bit at a time."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.llm import sharding
from ledgerloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_markov_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset


def corpus(count):
    rng = Random(3)
    return [(n, generate_markov_text(rng, rng.randrange(40))) for n in range(count)]


def split(rows, limit, prefix=""):
    if len(rows) < 2 or sum(size for _, _, size in rows) <= limit:
        return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return split(buckets["0"], limit, prefix + "0") | split(
        buckets["1"], limit, prefix + "1"
    )


def get_shard_assignments(docs, limit):
    return dict(assign_shards(docs, limit).select("doc_id", "shard").collect())


def test_only_oversized_buckets_split_across_directory_pages(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_PAGE_BITS", 3)
    docs = documents(spark, corpus(400))
    hashed = docs.withColumn("size", expr("bigint(octet_length(text))")).selectExpr(
        "doc_id", "lpad(bin(xxhash64(doc_id, xxhash64(text), size)), 64, '0')", "size"
    )
    assert get_shard_assignments(docs, 900) == split(hashed.collect(), 900)


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    before, after = (
        get_shard_assignments(documents(spark, corpus(count)), 2000)
        for count in (200, 300)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_handles_edge_case_rows_and_duplicates_exceeding_shard_limit(
    spark, thin_slices
):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + [(9, "é" * 50)] * 32)
    )
    sharded = assign_shards(docs, 500)
    assert collect_multiset(
        sharded.drop("shard", "shard_depth", "doc_bytes")
    ) == collect_multiset(docs.drop("shard", "doc_bytes"))
    shard_stats = (
        sharded.groupBy("shard").agg(F.sum("doc_bytes"), F.count("*")).collect()
    )
    assert all(size <= 500 or n_rows == 1 for _, size, n_rows in shard_stats)
    assert Counter(n_rows for shard, _, n_rows in shard_stats if "-" in shard) == {
        5: 6,
        2: 1,
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(sharded)
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = documents(spark, corpus(100))
    stored = write_shards(docs, str(tmp_path / "shards"), 2000)
    assert collect_multiset(stored.select(docs.columns)) == collect_multiset(docs)
    file_counts = Counter(path.parent.name for path in tmp_path.rglob("*.parquet"))
    assert (
        file_counts == {f"shard={row.shard}": 1 for row in stored.collect()}
        and len(file_counts) > 3
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0
