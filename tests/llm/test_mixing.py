"""Test source mixing: token targets, whole-block sampling, no repeats per epoch, and determinism."""

import re
from collections import Counter, defaultdict
from itertools import batched
from random import Random
from struct import Struct

import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.mixing import (
    assemble_blocks,
    mix_sources,
    build_mixed_documents,
    permuted,
    count_sampled_words,
)
from ledgerloom.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset

BLOCK_SIZE = 16
WEIGHTS = {"web": 1, "news": 3, "code": 2, "rare": 4}


def reference_allocation(sizes, weights, total):
    targets, remaining = {}, {source for source in sizes if weights[source]}
    while remaining:
        share = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if share * weights[source] > 3 * sizes[source]
        }
        targets |= {s: 3 * sizes[s] for s in capped} or {
            s: share * weights[s] for s in remaining
        }
        remaining -= targets.keys()
    return {source: targets.get(source, 0) for source in sizes}


def xxhash64(*values):
    """Reproduce Spark's ``xxhash64`` for strings, longs and 32-bit ints (passed as 1-tuples)."""
    state = 42
    for value in values:
        encoders = {
            str: str.encode,
            int: Struct("<q").pack,
            tuple: lambda v: Struct("<i").pack(*v),
        }
        state = xxh64_intdigest(encoders[type(value)](value), state)
    return state - (state >> 63 << 64)


def reference_mix(rows, weights, shard_blocks, seed=(0,)):
    """Compute the expected words for each (shard, slot) in pure Python."""

    def get_sort_key(row):
        doc_id, text, _, source = row
        return xxhash64(seed, doc_id, xxhash64(text), source, len(words(text)))

    def permute_index(index, count, key):
        for round_id in zip(range(1, 33)):
            swap_index = (xxhash64(key, round_id) - index) % count
            index = (
                swap_index
                if xxhash64(key, round_id, max(index, swap_index)) < 0
                else index
            )
        return index

    streams = defaultdict(list)
    queues = defaultdict(list)
    shards = defaultdict(list)
    for _, text, _, source in sorted(rows, key=get_sort_key):
        streams[source] += words(text)
    sizes = Counter({source: len(stream) for source, stream in streams.items()})
    for source, budget in sorted(
        reference_allocation(sizes, Counter(weights), sizes.total()).items()
    ):
        blocks = list(batched(streams[source], BLOCK_SIZE))
        num_full_blocks = sizes[source] // BLOCK_SIZE
        while budget >= 0.5:
            epoch, step = divmod(len(queues[source]), len(blocks))
            key = xxhash64(seed, source, epoch)
            block = blocks[
                (
                    permute_index(step, num_full_blocks, key)
                    if step < num_full_blocks
                    else step
                )
            ]
            queues[source].append((xxhash64(key, step), block[: int(budget + 0.5)]))
            budget -= len(block)

    block_sources = [source for source, queue in queues.items() for _ in queue]
    full_shard_slots = len(block_sources) // shard_blocks * shard_blocks
    for slot in range(full_shard_slots):
        if queue := queues[block_sources[xxhash64(seed, slot) % len(block_sources)]]:
            shards[slot // shard_blocks].append(queue.pop(0))
    unassigned = sorted(
        (xxhash64(seed, s, n + 1), s) for s in queues for n in range(len(queues[s]))
    )
    for slot, (_, source) in enumerate(unassigned, full_shard_slots):
        shards[slot // shard_blocks].append(queues[source].pop(0))
    return {
        (shard, slot): list(b)
        for shard in shards
        for slot, (_, b) in enumerate(sorted(shards[shard]))
    }


def make_traceable_documents():
    """Build documents in which every word encodes its document ID and position."""
    rng = Random(4)
    sources = ["web"] * 60 + ["news"] * 25 + ["code"] * 15 + ["rare"] * 2 + ["spam"] * 5

    def make_text(doc_id):
        separators = rng.choices(" \n", k=rng.randint(1, 70))
        return "".join(
            f"{doc_id}.{position}{sep}" for position, sep in enumerate(separators)
        )

    return [
        (doc_id, make_text(doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = documents(spark, make_traceable_documents())

    def run_mix(docs_df):
        return mix_sources(docs_df, WEIGHTS, block_tokens=BLOCK_SIZE, shard_blocks=20)

    baseline = run_mix(docs_df)
    return docs_df, baseline._replace(pieces=materialize(baseline.pieces)), run_mix


def test_edge_case_rows_meet_source_targets(spark):
    rows = make_edge_case_documents(300)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_allocation(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sorted_sources)}, sizes.total()
    )

    result_df = count_sampled_words(
        mix_sources(with_conflicting_columns(documents(spark, rows)), (1, 2, 3))
    )
    actual = result_df.collect()
    assert Counter(r[:2] for r in actual) == Counter(
        (r[0], len(words(r[1]))) for r in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row[2:4] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(row.taken <= 3 * row.size for row in source_rows)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_samples_whole_blocks_without_replacement_per_epoch(mixed):
    slots = defaultdict(list)
    shards = defaultdict(Counter)
    for piece in mixed[1].pieces.collect():
        slots[piece.shard, piece.slot].append(piece)
    sampled_blocks, partial_counts = [], Counter()
    for (shard, _), pieces in slots.items():
        (block,) = {(piece.source, piece.epoch, piece.block) for piece in pieces}
        positions = sorted(p.offset + n for p in pieces for n in range(p["length"]))
        assert positions == list(range(len(positions))) and len(positions) <= BLOCK_SIZE
        sampled_blocks.append(block)
        partial_counts[block[:2]] += len(positions) < BLOCK_SIZE
        shards[shard][block[0]] += 1
    assert (
        len(set(sampled_blocks)) == len(sampled_blocks)
        and max(partial_counts.values()) == 1
    )
    assert all(slot < shards[shard].total() for shard, slot in slots)
    assert [shards[shard].total() for shard in range(4)] == [20] * 4
    assert len({shards[shard]["news"] for shard in range(8)}) > 1
    web_blocks = sorted(block for source, _, block in sampled_blocks if source == "web")
    assert web_blocks[-1] > 2 * len(web_blocks)


def test_mixed_output_contains_exactly_the_sampled_words(mixed):
    docs_df, mix, _ = mixed
    rows = build_mixed_documents(docs_df, mix).collect()
    pieces = mix.pieces.collect()
    sampled_words = {
        (p.shard, p.slot, p.offset + n): f"{p.doc_id}.{p.start + n}"
        for p in pieces
        for n in range(p["length"])
    }
    blocks = assemble_blocks(docs_df, mix).collect()
    assert {
        (b.shard, b.slot, n): word for b in blocks for n, word in enumerate(b.tokens)
    } == sampled_words
    assert Counter(word for row in rows for word in words(row.text)) == Counter(
        sampled_words.values()
    )
    assert Counter(r for r in rows if r.source in ("rare", "spam")) == Counter(
        docs_df.where("source = 'rare'").collect() * 3
    )


def test_assembled_blocks_match_reference(mixed):
    docs_df, mix, _ = mixed
    actual = {
        (b.shard, b.slot): b.tokens for b in assemble_blocks(docs_df, mix).collect()
    }
    assert actual == reference_mix(make_traceable_documents(), WEIGHTS, shard_blocks=20)


def test_shards_do_not_overflow_with_one_source_per_document(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b c d' text", "string(id) source"
    )
    pieces_df = mix_sources(docs_df, (1, 2, 3), block_tokens=4).pieces
    num_slots, num_tokens = pieces_df.selectExpr("max(slot) + 1", "sum(length)").first()
    assert num_slots == 128 and num_tokens == pytest.approx(80_000, abs=4)


def test_non_adjacent_passages_are_not_merged(spark):
    long_text = " ".join(map(str, range(400)))
    docs_df = documents(spark, [(1, long_text, "en", "a"), (2, "x " * 100, "en", "b")])
    mixed_df = build_mixed_documents(
        docs_df, mix_sources(docs_df, {"a": 1, "b": 1}, block_tokens=10)
    )
    runs = sorted(
        list(map(int, words(row.text)))
        for row in mixed_df.where("doc_id = 1").collect()
    )
    assert all(run == list(range(run[0], run[-1] + 1)) for run in runs)
    assert all(
        current[0] > previous[-1] + 1 for previous, current in zip(runs, runs[1:])
    )
    assert len(runs) > 1 and sum(map(len, runs)) == 250


def test_mix_is_deterministic_across_partitionings(mixed, thin_slices):
    docs_df, baseline, run_mix = mixed
    assert collect_multiset(
        run_mix(docs_df.repartition(3)).pieces.drop("serial")
    ) == collect_multiset(baseline.pieces.drop("serial"))


def test_permuted_is_a_valid_permutation_for_any_length(spark):
    indexes_df = spark.sql(
        "SELECT n, explode(sequence(0, n - 1)) i FROM VALUES 1, 2, 7, 999 t(n)"
    )
    rows = indexes_df.selectExpr("n", "i", permuted("i", "n", "5")).collect()
    assert sorted((n, new_index) for n, _, new_index in rows) == sorted(
        (n, i) for n, i, _ in rows
    )
    assert sum(i == new_index for _, i, new_index in rows) < 15


def test_empty_input(spark):
    assert (
        count_sampled_words(mix_sources(documents(spark, []), (1, 2, 3))).count() == 0
    )
