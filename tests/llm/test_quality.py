"""Tests for the sharded language model against a reference model, and for the quality filter."""

import os
from collections import Counter, defaultdict
from itertools import groupby
from math import ceil, exp, log
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ledgerloom.llm import kneser_ney, routing
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.kneser_ney import (
    estimate_discounts,
    compute_perplexities,
    train_language_model,
)
from ledgerloom.llm.ngrams import MAX_RUN_LENGTH, unpack
from ledgerloom.llm.quality import (
    _find_threshold_bins,
    classify_quality,
    get_trusted_ids,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_markov_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in words(text)}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.after, self.discounts = defaultdict(dict), {}
        for order in (3, 2, 1):
            counts_of_counts = map(Counter(counts.values()).get, range(1, 5))
            self.discounts[order] = estimate_discounts(counts_of_counts)
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        padded = [
            "<s>",
            "<s>",
            *(w if w in self.known else "<unk>" for w in words(text)),
            "</s>",
        ]
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        backoff_prob = self.chance(ngram[1:])
        counts = self.after.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = {
            word: self.discounts[len(ngram)][min(n, 3)] for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        return exp(-sum(log(self.chance(ngram)) for ngram in ngrams) / len(ngrams))


def test_discounts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts([5, 0, 0, None]) == pytest.approx([0, 0.5, 1.0, 1.5])


@pytest.mark.parametrize(
    ("codes", "shard_size", "task_size"),
    [(1, 300, 100), (25, 40, 30), (1000, 10**6, 10**6)],
)
def test_perplexity_matches_reference_across_storage_layouts(
    spark, codes, shard_size, task_size
):
    rng = Random(9)
    train_texts = [generate_markov_text(rng, rng.randrange(60)) for _ in range(60)] + [
        "w1 " * 900,
        None,
    ]
    eval_texts = [
        *train_texts[-9:],
        "new words only",
        " ",
        *(generate_markov_text(rng, 50, 70) for _ in range(20)),
    ]
    reference = ReferenceKneserNey(train_texts)
    vocabulary = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.chance(("w1", "w3", word)) for word in vocabulary
    ) == pytest.approx(1)

    train_docs = documents(spark, enumerate(train_texts)).coalesce(2)
    model = train_language_model(train_docs, coded_words=codes, shard_size=shard_size)
    eval_docs = documents(spark, enumerate(eval_texts)).coalesce(2)
    actual = sorted(
        compute_perplexities(eval_docs, model, task_size=task_size).collect()
    )
    assert [row.n_words for row in actual] == [len(words(text)) for text in eval_texts]
    expected = [reference.perplexity(text) for text in eval_texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def test_multi_pass_perplexity_matches_reference_with_numbered_repeats_and_relays(
    spark, tmp_path, monkeypatch
):
    def number_repeats(text):
        runs = (enumerate(run, 1) for _, run in groupby(words(text)))
        return " ".join(
            f"{word}#{min(n, MAX_RUN_LENGTH)}" for run in runs for n, word in run
        )

    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_AT_ONCE", 200)
    rng = Random(8)
    train_texts = [generate_markov_text(rng, 40) for _ in range(30)] + [
        "w1 " * 12,
        "w1 w2 w2",
    ]
    eval_texts = [
        *(generate_markov_text(rng, 50, 70) for _ in range(20)),
        "w1 " * 30,
        "w1",
        "w2 " * 30,
        None,
    ]
    train_docs = documents(spark, enumerate(train_texts)).coalesce(2)
    model = train_language_model(
        train_docs, number_repeats=True, coded_words=20, shard_size=70
    )
    documents(spark, enumerate(eval_texts)).repartition(3).write.parquet(
        str(tmp_path / "docs")
    )
    actual = compute_perplexities(
        spark.read.parquet(str(tmp_path / "docs")), model, passes=2, task_size=30
    )
    reference = ReferenceKneserNey(list(map(number_repeats, train_texts)))
    expected = [reference.perplexity(number_repeats(text)) for text in eval_texts]
    assert [row.perplexity for row in sorted(actual.collect())] == pytest.approx(
        expected, rel=1e-5
    )
    assert expected[-2] > 50 * expected[-4]


def test_each_pass_reads_only_its_own_files(spark, tmp_path):
    spark.range(0, 70, 1, 7).write.parquet(str(tmp_path / "docs"))
    splits = kneser_ney._split_by_file_range(
        spark.read.parquet(str(tmp_path / "docs")).select("id"), 3
    )
    assert [split.count() for split in splits] == [20, 20, 30]
    # Corrupt the files of the later splits so that reading them would fail.
    for file in sorted((tmp_path / "docs").glob("part-*"))[2:]:
        file.write_text("broken")
    assert_rows(splits[0], [(n,) for n in range(20)])
    assert len(kneser_ney._split_by_file_range(splits[0].union(splits[0]), 3)) == 1


def test_training_and_scoring_each_scan_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rng = Random(7)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(
        spark, [(n, generate_markov_text(rng, 30), "en") for n in range(50)]
    ).coalesce(2)
    classify_quality(docs.mapInArrow(count_rows, docs.schema), docs).collect()
    assert rows_read.value == 2 * 50


def test_message_count_is_bounded_by_fan_out_with_many_shards(spark):
    route = routing.Route.to(3000, lambda columns: columns[0] % 3000)
    tables = np.arange(100 * 6000).reshape(100, 1, -1)
    sent = [message for columns in tables for message in route.sent(columns)]
    received = route.delivered(table(spark, routing.MESSAGES, sent)).collect()
    assert len(sent) <= 100 * routing.FAN_OUT and len(received) == 3000
    for shard, _, packed in received:
        assert sorted(unpack(packed)[0]) == list(range(shard, tables.size, 3000))


@pytest.mark.parametrize(
    ("scale", "good", "junk"), [("sf0.01", 0.95, 0.25), ("sf0.1", 0.98, 0.1)]
)
def test_classifies_held_out_documents_correctly(spark, scale, good, junk):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    predictions = classify_quality(docs, get_trusted_ids(labels.filter(~is_held_out)))
    held_out = predictions.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= good and keep_rates[0] <= junk
    assert predictions.select("threshold").distinct().count() == 4


def test_rejects_low_quality_text_regardless_of_volume(spark):
    rng = Random(12)
    trusted_rows = [(n, generate_markov_text(rng, 80), "en") for n in range(100)]
    # Synthetic low-quality text: distinct documents and duplicates, each a third of the rows.
    distinct_noise = [
        (n, f"{generate_markov_text(rng, n % 7)} {f'${n} ' * 40}", "en")
        for n in range(100, 200)
    ]
    duplicate_noise = [(n, "$$$ ### " * 30, "en") for n in range(200, 300)]
    trusted_ids = table(spark, "doc_id long", [row[:1] for row in trusted_rows])
    clean_results, noisy_results = (
        classify_quality(documents(spark, rows).coalesce(2), trusted_ids).collect()
        for rows in (trusted_rows, trusted_rows + distinct_noise + duplicate_noise)
    )
    assert sorted(row.doc_id for row in noisy_results if row.kept) == list(range(100))
    assert {row.threshold for row in noisy_results} == {
        row.threshold for row in clean_results
    }


def test_threshold_formula_is_consistent_across_held_out_sizes(spark):
    sizes = {"a": 199, "b": 200, "c": 201, None: 1}
    rows = [
        (lang, n, 10 * n) for lang, size in sizes.items() for n in range(1, size + 1)
    ]
    duplicates_and_blank = [("b", 200, 2000)] * 100 + [("blank", 0, None)]
    held_out = table(
        spark, "lang string, text_key long, cell long", rows + duplicates_and_blank
    )
    thresholds = dict(_find_threshold_bins(held_out, 0.995, 2).collect())
    assert thresholds == {
        lang: 10 * ceil(0.995 * n) + ceil(1000 * log(2 + 2 / n**0.5))
        for lang, n in sizes.items()
    }
    assert abs(thresholds["a"] - thresholds["b"]) <= 1


def test_handles_edge_case_rows(spark):
    rng = Random(10)
    trusted_rows = [(n, generate_markov_text(rng, 80), "en") for n in range(100, 160)]
    # Synthetic low-quality text, in one language with trusted documents and one without.
    rows = [
        *make_edge_case_documents(),
        *trusted_rows,
        (50, "$$$ ### " * 30, "en"),
        (51, "$$$ ### " * 30, "xx"),
    ]
    trusted_ids = table(
        spark,
        "doc_id long",
        [(None,), (1,), (100,), *(row[:1] for row in trusted_rows)],
    )
    actual = classify_quality(
        with_conflicting_columns(documents(spark, rows)), trusted_ids
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    by_id = {row.doc_id: row for row in actual}
    assert [(by_id[n].perplexity, by_id[n].kept) for n in (1, 2, 3)] == [
        (None, False)
    ] * 3
    assert [by_id[n].kept for n in (50, 51, -7)] == [False, True, True]
    assert [by_id[n].judged for n in (2, 50, 51, -7)] == [True, True, False, True]
    assert by_id[51].threshold is None and by_id[-7].n_words == 70_000
    assert all(
        r.kept == (r.perplexity <= r.threshold)
        for r in actual
        if r.threshold and r.n_words
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_keeps_all_documents_when_none_are_trusted(spark, rows):
    predictions = classify_quality(
        documents(spark, rows), table(spark, "doc_id long", [])
    )
    assert_rows(predictions.select("kept"), [(True,)] * len(rows))


def test_trusted_ids_exclude_conflicting_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
    ]
    labels = table(spark, "doc_id long, quality int, toxic int", rows)
    assert_rows(get_trusted_ids(labels), [(1,), (2,)])
