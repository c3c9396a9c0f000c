"""Tests that SimHash fingerprints and the trie join match brute-force reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import plans
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.simhash import find_hamming_edges, simhash_duplicates
from ledgerloom.scratch import Scratch
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_markov_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset


def reference_simhash(text):
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_connected_components(fingerprints, edges)


def test_handles_edge_case_rows(spark):
    text = generate_markov_text(Random(6), 900)
    rows = [
        *make_edge_case_documents(34_000),
        (30, text),
        (31, f"{text} more"),
        (32, "a b c d e"),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = brute_force_groups(fingerprints, 4)

    def get_component_id(fp):
        ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if roots[other] == roots[fp]
        )
        return min((i for i in ids if i is not None), default=None)

    expected = [
        (r[0], f"{fp:016x}", get_component_id(fp), r[0] == get_component_id(fp))
        for r, fp in zip(rows, fingerprints)
    ]
    assert (31, f"{fingerprints[-2]:016x}", 30, False) in expected
    actual = simhash_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_multiset(actual.drop("text_key")) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "node_size"), [(4, 10_000), (4, 12), (7, 10_000), (0, 5)]
)
def test_trie_join_matches_brute_force(spark, distance, node_size):
    rng = Random(7)

    def flip_bits(fp, count):
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), count))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = seeds + [
        flip_bits(seed, rng.choice([distance, distance + 1])) for seed in seeds
    ]
    fingerprints += [flip_bits(seeds[2], rng.randint(1, 6)) for _ in range(400)]
    signed = [fp - (fp >> 63 << 64) for fp in fingerprints]
    with Scratch(spark) as scratch:
        edges = find_hamming_edges(
            table(spark, "bits long", zip(signed)), distance, node_size, scratch
        )
        roots = dict(connected_components(edges, scratch).collect())
    assert {fp: roots.get(fp, fp) for fp in signed} == brute_force_groups(
        signed, distance
    )


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    chain = Random(8).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, n) for n in range(300, 400)), (5, 5), (500, 500)]
    with Scratch(session) as scratch:
        components = connected_components(
            table(session, "a long, b long", edges), scratch
        )
        roots = dict(components.collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


def test_sample_corpus_components_match_brute_force(spark, small_dir):
    actual = plans.plan_near_dedup(spark, small_dir).collect()
    roots = brute_force_groups([int(row.fingerprint, 16) for row in actual], 4)
    component_ids = {}
    for row in sorted(actual):
        assert row.component_id == component_ids.setdefault(
            roots[int(row.fingerprint, 16)], row.doc_id
        )
    assert len(component_ids) < len(roots) < len(actual) == 1000


def test_handles_empty_input(spark):
    assert simhash_duplicates(documents(spark, [])).count() == 0
