"""Tests that the k-d tree search matches brute-force edit enumeration. All words are synthetic."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from ledgerloom.llm import plans, spelling
from ledgerloom.llm.count_tree import CountTree, to_code_points
from ledgerloom.llm.spelling import group_spellings, extract_words
from tests.llm.support import (
    documents,
    reference_spellings,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def random_words(rng, count, lengths, alphabet="abcdé📄"):
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


@pytest.mark.parametrize(("length", "deficit"), [(6, 1), (7, 0)])
def test_search_returns_exactly_the_count_vectors_within_l1_distance_two(
    length, deficit
):
    rng = Random(1)
    words = random_words(rng, 400, [6])
    queries = sorted(random_words(rng, 300, [length], "abcdé📄xy"), key=sorted)
    tree, leaves = CountTree.grown(to_code_points(words))
    matches = zip(*tree.search(to_code_points(queries), 1, deficit))
    actual = sorted(
        (query_idx, i)
        for query_idx, leaf in matches
        for i in np.flatnonzero(leaves == leaf)
    )
    assert actual == [
        (query_idx, word_idx)
        for query_idx, a in enumerate(map(Counter, queries))
        for word_idx, b in enumerate(map(Counter, words))
        if (a - b).total() + (b - a).total() <= 2
    ]


def test_sampled_cells_partition_all_words_and_search_prunes_most_cells():
    rng = Random(2)
    sample, words = (
        random_words(rng, 3000, [8], "abcdefghijklmnopqrst" + x) for x in ("", "z")
    )
    cells = CountTree.grown(to_code_points(sample), leaf_size=8)[0].covering()
    rows, cell_ids = cells.search(to_code_points(words), 0, 0)
    assert sorted(rows) == list(range(3000)) and np.bincount(cell_ids).max() < 40
    assert len(cells.search(to_code_points(words), 1, 1)[0]) < 0.1 * 3000 * len(
        set(cell_ids)
    )


@pytest.mark.parametrize(
    "options", [{}, {"cell_words": 40}, {"cell_words": 90, "max_sample": 30}]
)
def test_groups_match_brute_force_regardless_of_partitioning(spark, options):
    rng = Random(3)
    anagrams = map("".join, permutations("abcdé📄"))
    words = sorted({*anagrams, *random_words(rng, 3000, range(1, 8))})
    counts = Counter({word: rng.choice([1, 1, 2, 3, 4, 8, 17]) for word in words})
    occurrences = table(spark, "word string", zip([*counts.elements(), None, ""]))
    expected = reference_spellings(counts)
    assert_rows(
        group_spellings(occurrences, min_length=0, min_count=1, **options), expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_long_words_of_equal_length_are_partitioned_by_character_counts(
    spark, monkeypatch
):
    rng = Random(4)
    original_in_blocks = spelling._in_blocks
    block_sizes = Counter()
    originals = random_words(rng, 400, [320], "acgt")
    counts = Counter(originals * 2 + [word[1:] for word in originals[:20]])

    def spy_in_blocks(*args):
        blocks = original_in_blocks(*args)
        block_sizes.update(
            map(tuple, blocks.select("role", "length", "cell", "block").collect())
        )
        return blocks

    monkeypatch.setattr(spelling, "_in_blocks", spy_in_blocks)
    occurrences = table(spark, "word string", zip(counts.elements()))
    assert_rows(
        group_spellings(occurrences, min_count=1, cell_words=100),
        reference_spellings(counts),
    )
    # A cell sized for 100 typical words holds 20 of these; no word should search all 20 cells.
    assert (
        max(n for (role, *_), n in block_sizes.items() if role == spelling._RESIDENT)
        < 2 * 20
    )
    assert block_sizes.total() < 5 * len(counts)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "Colour,colour COLOUR " + "color " * 6 + "four " * 9 + "seldom seldom"),
        *[(3, "colon9colon-colon colos Émile " * 4)] * 2,
        (4, "colos " * 16 + "émile " * 4),
        (5, f"{long_word} " * 6 + f"{long_word}c " * 3),
    ]
    occurrences = extract_words(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        group_spellings(
            occurrences.selectExpr("*", "0 AS n", "0 AS form", "0 AS other")
        ),
        [
            ("colour", "color", "colon", 3, 1, 6),
            ("color", "colon", "colon", 6, 3, 24),
            ("colon", None, "colon", 24, 2, None),
            ("colos", None, "colos", 24, 2, None),
            ("Émile", None, "Émile", 8, 1, None),
            ("émile", "Émile", "Émile", 4, 1, 8),
            (long_word, None, long_word, 6, 1, None),
            (f"{long_word}c", long_word, long_word, 3, 1, 6),
        ],
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert plans.plan_spelling_grouping(spark, str(tmp_path)).count() == 0
