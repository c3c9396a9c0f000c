"""Tests that each corpus pipeline stage applies its results to the next stage's input."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from ledgerloom.llm.corpus import DOCUMENT_COLUMNS
from ledgerloom.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_markov_text,
    table,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(n, 1, 0) for n in range(100, 160)]
    labels = table(spark, "doc_id long, quality int, toxic int", label_rows)
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    documents(spark, []).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    rng = Random(11)
    trusted = [
        (n, generate_markov_text(rng, 80), "en", ["web", "news"][n % 2])
        for n in range(100, 160)
    ]
    edge_cases = [
        (doc_id, text, None, source)
        for doc_id, text, _, source in make_edge_case_documents(9000)
    ]
    text = generate_markov_text(rng, 900)
    # Synthetic low-quality text, plus a document with an exact duplicate and a near duplicate.
    injected = [
        (50, "$$$ ### " * 30, "en"),
        (51, text),
        (52, text.upper()),
        (53, f"{text} more"),
    ]
    docs = documents(spark, trusted + edge_cases + injected)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir))
        results.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = results

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(trusted + edge_cases + injected) - count_ids(filtered) == Counter(
        [1, 2, 3, 50]
    )
    assert count_ids(filtered) - count_ids(exact_deduped) == Counter([4, None, 20, 51])
    assert count_ids(exact_deduped) - count_ids(near_deduped) == Counter([53])
    assert set(near_deduped) <= set(exact_deduped) <= set(filtered)

    def count_words(rows):
        return sum(len(words(row.text)) for row in rows)

    assert count_words(mixed) == pytest.approx(count_words(near_deduped), abs=3)
    assert (
        count_ids(mixed)[2**62] == 3
        and count_words(row for row in mixed if row.doc_id == -7) < 9000
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert sum(piece["length"] for piece in packed) == count_words(mixed)


def test_downstream_stages_handle_duplicate_rows_and_null_text(spark, data_dir):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, None), (3, ""), (None, "c")])
    deduped = corpus_pipeline.drop_near_copies(spark, docs, data_dir)
    assert Counter(row.doc_id for row in deduped.collect()) == Counter([1, 2, None])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, data_dir)
    assert Counter(row.text for row in mixed.collect()) == Counter(["a b", "a b", "c"])


def test_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_written_sequences_contain_all_words_from_mixed_corpus(
    spark, data_dir, tmp_path
):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (1, "c"), (2, "d " * 9000)])
    docs.write.parquet(str(tmp_path / "source_mixing"))
    placements = corpus_pipeline.pack_for_training(spark, docs, data_dir)
    placements.write.parquet(str(tmp_path / "best_fit_packing"))
    sequences = corpus_pipeline.write_sequences(spark, str(tmp_path)).collect()
    assert Counter(w for row in sequences for w in row.tokens) == Counter(
        "aabbc" + "d" * 9000
    )
