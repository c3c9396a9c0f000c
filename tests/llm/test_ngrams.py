"""Test compact n-gram representations against plain lists and counters."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.ngrams import (
    CODE_BITS,
    END,
    FIRST_WORD,
    Codebook,
    NgramSumTable,
    pack,
    unpack,
)

LONGS = st.sampled_from([-(2**63), -1, 0, 1, 2**63 - 1]) | st.integers(
    -(2**63), 2**63 - 1
)
WORDS = st.integers(FIRST_WORD, 2**CODE_BITS - 1) | st.integers(-(2**63), -1)


def make_matrix(columns, num_rows):
    return np.array(columns, np.int64).reshape(-1, num_rows).T.copy()


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(LONGS, st.integers(0, 99))), st.lists(LONGS))
def test_sum_table_matches_counter(entries, extra_keys):
    expected = Counter()
    for key, value in entries:
        expected[key] += value
    matrix = make_matrix(entries, 2)
    lookup_keys = [*extra_keys, *expected]
    (actual,) = NgramSumTable(matrix[:1], matrix[1]).of(make_matrix(lookup_keys, 1))
    assert actual.tolist() == [expected[key] for key in lookup_keys]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS, WORDS, LONGS)), st.integers(0, 3))
def test_packing_round_trip(columns, order):
    matrix = make_matrix(columns, 4)
    assert np.array_equal(unpack(pack(matrix, order)), matrix)


def test_encodes_known_words_and_hashes_out_of_vocabulary_words():
    codebook = Codebook.sharded(pa.array(["b", "é"]), np.ones(FIRST_WORD + 2, int), 10)
    (*_, last_codes), _ = codebook.trigrams(pa.array(["é x b x y"]))
    assert last_codes[[0, 2, 5]].tolist() == [FIRST_WORD + 1, FIRST_WORD, END]
    assert (
        last_codes[1] == last_codes[3] != last_codes[4]
        and (last_codes[[1, 4]] < 0).all()
    )
