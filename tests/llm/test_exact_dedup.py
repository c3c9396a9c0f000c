"""Test exact deduplication against pure-Python and SQL reference implementations."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import duckdb
import pytest

from ledgerloom.llm import exact_dedup, plans, plans_sql
from ledgerloom.llm.exact_dedup import ContentHashTable, find_exact_duplicates
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_markov_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        expected.update(
            (i, keep_id, len(ids), i == keep_id, sha256(text).hexdigest()) for i in ids
        )
    return expected


def test_edge_case_rows(spark):
    rows = make_edge_case_documents()
    result_df = find_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_multiset(result_df.drop("text_key")) == reference_exact_duplicates(
        rows
    )


def test_oversized_buckets_spill_recursively(spark, monkeypatch):
    rng, levels = Random(1), []
    texts = (
        [generate_markov_text(rng, 20) for _ in range(200)] * 2
        + ["Hot " * 300] * 200
        + ["x" * 9000] * 3
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    original_group = exact_dedup._group
    monkeypatch.setattr(
        exact_dedup,
        "_group",
        lambda *args, **kwargs: levels.append(kwargs["level"])
        or original_group(*args, **kwargs),
    )
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(6), bucket_bytes=4000
    )
    assert collect_multiset(result_df.drop("text_key")) == reference_exact_duplicates(
        rows
    )
    assert max(levels) >= 1


def test_hash_collisions_do_not_merge_distinct_content():
    hash_table = ContentHashTable()
    entries = [hash_table.add(7, b"text %d" % (n % 50), n, 1) for n in range(150)]
    assert entries == list(range(50)) * 3
    assert (
        hash_table.keep_ids == list(range(100, 150)) and hash_table.copies == [3] * 50
    )
    assert hash_table.find(7, b"text 50") is None


@pytest.mark.parametrize(("rows", "kept"), [([], 0), ([(1, "a"), (2, "A")], 2)])
def test_empty_input_and_case_sensitive_matching(spark, rows, kept):
    assert (
        find_exact_duplicates(documents(spark, rows), ignore_case=False)
        .filter("kept")
        .count()
        == kept
    )


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = Counter(connection.sql(plans_sql.EXACT_DEDUP_SQL).fetchall())
    assert collect_multiset(plans.plan_exact_dedup(spark, small_dir)) == expected
