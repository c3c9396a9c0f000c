"""Tests that results are unchanged by repeated shuffle output loss, as on executor failure."""

from contextlib import contextmanager
from random import Random
from threading import Event, Thread

import numpy as np
import pytest

from ledgerloom.llm import routing
from ledgerloom.llm.embedding_dedup import embedding_duplicates
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.mixing import mix_sources, count_sampled_words
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.quality import classify_quality
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.simhash import simhash_duplicates
from ledgerloom.llm.spelling import group_spellings, extract_words
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.whitening import fit_whitening, whiten
from ledgerloom.scratch import new_scratch_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_markov_text,
    table,
)
from tests.llm.test_token_files import BYTE_LEVEL
from tests.support import collect_multiset


def through_token_files(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, BYTE_LEVEL, 0)
    return read_token_files(docs.sparkSession, path, packed=True)


OPERATORS = {
    "exact copies": lambda docs: find_exact_duplicates(docs, bucket_bytes=8000),
    "near copies": simhash_duplicates,
    "quality": lambda docs: classify_quality(
        docs, docs.filter("doc_id >= 150"), shard_size=4000
    ),
    "mixing": lambda docs: count_sampled_words(
        mix_sources(docs, (1, 2, 3), block_tokens=64)
    ),
    "packing": lambda docs: pack_sequences(docs, pool_size=50),
    "sharding": lambda docs: assign_shards(docs, 9000),
    "token files": through_token_files,
    "spelling": lambda docs: group_spellings(
        extract_words(docs, r"\w+"), min_length=2, cell_words=9
    ),
}


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output during every other job to force upstream stages to rerun."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_jobs = set()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            if (
                new_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 2
                }
                - affected_jobs
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_jobs.update(new_jobs)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_jobs


def assert_recovers_from_shuffle_loss(spark, operator, rows):
    expected = collect_multiset(operator(rows))
    with losing_shuffles(spark):
        assert collect_multiset(operator(rows.repartition(5))) == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_document_operators_recover_from_shuffle_loss(spark, name, monkeypatch):
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    rng = Random(3)
    texts = [generate_markov_text(rng, rng.randrange(20, 400)) for _ in range(90)]
    rows = [
        (100 + n, texts[n % 90] + " more" * (n % 7 == 0), "en", f"site {n % 4}")
        for n in range(200)
    ]
    assert_recovers_from_shuffle_loss(
        spark, OPERATORS[name], documents(spark, rows + make_edge_case_documents(3000))
    )


def whitened(rows):
    result = whiten(rows, fit_whitening(rows), 2)
    return result.selectExpr("vec_id", "deviation", "round(whitened[1], 6)")


@pytest.mark.parametrize("operator", [embedding_duplicates, whitened])
def test_embedding_operators_recover_from_shuffle_loss(spark, operator):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 32)).repeat(5, axis=0) + rng.normal(
        0, 0.3, (300, 32)
    )
    embeddings = table(
        spark, "vec_id long, embedding array<float>", enumerate(vectors.tolist())
    )
    assert_recovers_from_shuffle_loss(spark, operator, embeddings)
