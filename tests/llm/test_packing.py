"""Tests that packing places each token exactly once and follows the best-fit algorithm."""

import os
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgerloom.llm import plans
from ledgerloom.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    pack_sequences,
    assemble_sequences,
)
from ledgerloom.llm.tokens import encode_text
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset

COSTS = {4: 6, 10: 11, 16: 20}


def reference_bin_packing(lengths):
    bins = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        slack = [
            size - sum(lengths[p] for p in pieces) - lengths[piece]
            for size, pieces in bins
        ]
        if feasible := [space for space in slack if space >= 0]:
            bins[slack.index(min(feasible))][1].append(piece)
        else:
            bins.append((10 if lengths[piece] <= 10 else 16, [piece]))
    return [
        (min(c for c in COSTS if c >= sum(lengths[p] for p in ps)), ps)
        for _, ps in bins
    ]


def test_best_fit_opens_cheapest_bin_per_token_then_downsizes():
    assert pack_best_fit([12, 7, 4, 3, 3], COSTS) == [
        (16, [0, 2]),
        (10, [1, 3]),
        (4, [4]),
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_reference(lengths):
    assert pack_best_fit(lengths, COSTS) == reference_bin_packing(lengths)


def assert_valid_packing(pieces, capacities):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    assert all(piece["length"] == 0 for piece in sequences.pop(None, []))
    for members in sequences.values():
        filled = 0
        for piece in sorted(members, key=lambda piece: piece.offset):
            assert piece.offset == filled
            filled += piece["length"]
        min_capacity = min(capacity for capacity in capacities if capacity >= filled)
        assert {(piece.filled, piece.capacity) for piece in members} == {
            (filled, min_capacity)
        }


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    pieces = pack_sequences(with_conflicting_columns(documents(spark, rows))).collect()
    assert_valid_packing(pieces, DEFAULT_COSTS)
    sizes = [(doc_id, len(words(text))) for doc_id, text, *_ in rows]
    expected = [
        (i, start, min(8192, n - start))
        for i, n in sizes
        for start in range(0, n or 1, 8192)
    ]
    assert Counter(tuple(piece[:3]) for piece in pieces) == Counter(expected)


def test_duplicate_rows_spread_across_bounded_pools_regardless_of_partitioning(
    spark, thin_slices
):
    rng = Random(2)
    rows = [(n, "", "en", "web", rng.randint(1, 16)) for n in range(200)]
    docs = documents(spark, rows + [(7, "", "en", "web", 3)] * 100)
    options = {"tokens": col("n_chars"), "costs": COSTS, "pool_size": 50}
    packed = pack_sequences(docs, **options)
    pieces = packed.collect()
    assert_valid_packing(pieces, COSTS)
    assert Counter(piece.sequence_id >> 32 for piece in pieces) == dict.fromkeys(
        range(6), 50
    )
    assert collect_multiset(
        pack_sequences(docs.repartition(5), **options)
    ) == collect_multiset(packed)


def test_assembled_sequences_contain_piece_tokens(spark):
    rows = [(1, "a b c d e"), (None, "f\tg"), (2, "h"), (2, "h"), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    sequences = assemble_sequences(
        docs, pack_sequences(docs, costs={2: 3, 3: 4})
    ).collect()
    assert sorted("".join(row.tokens) for row in sequences) == ["abc", "deh", "fgh"]


def test_packing_model_tokens_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Grüße <|endoftext|> 📄 and more"
    docs = documents(spark, [(1, text), (2, None)])
    ids = encode_text("text", path)
    (sequence,) = assemble_sequences(
        docs, pack_sequences(docs, tokens=F.size(ids)), ids
    ).collect()
    assert (
        Tokenizer.from_file(path).decode(sequence.tokens) == text
        and sequence.capacity == 512
    )


def test_sample_corpus_packs_with_little_padding(spark, small_dir):
    sequences = plans.plan_sequence_packing(spark, small_dir).dropDuplicates(
        ["sequence_id"]
    )
    assert sequences.selectExpr("sum(filled) / sum(capacity)").first()[0] > 0.99


def test_handles_empty_input_and_rejects_empty_costs(spark):
    assert pack_sequences(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(documents(spark, []), costs={})
