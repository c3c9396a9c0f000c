"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

Each order subtracts one of three discounts from a count, depending on whether it is 1, 2 or more,
and redistributes that mass to the next lower order. Lower orders use continuation counts (the
number of distinct words preceding an n-gram) instead of raw frequencies, and unigrams back off to
a uniform distribution (Chen and Goodman, 1998).

The vocabulary covers every word in the training texts, with no size limit. Scoring joins each
trigram in a corpus to the shard holding the counts for its context. Only statistics for the most
frequent words are collected or broadcast. Bigrams ending in any other (rare) word, called
*endings*, are stored in that word's shard, which the text's next trigram queries anyway; the two
partial results are combined in the per-document aggregation. Queries and responses are shuffled as
packed tables; ``routing`` keeps the message count proportional to the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, lit

from ledgerloom.llm.batches import (
    SharedBroadcast,
    map_rows,
    split_batches,
    limit_arrow_batch_size,
)
from ledgerloom.llm.corpus import coalesce_empty
from ledgerloom.llm.ngrams import (
    CODE_BITS,
    FIRST_WORD,
    START,
    Codebook,
    NgramSumTable,
    pack_by_shard,
    to_vocab_codes,
    count_ngrams,
    hash_ngrams,
    tokenize_for_model,
    pack,
    extract_trigrams,
    unpack,
    unpack_all,
)
from ledgerloom.llm.routing import MESSAGES, Route, coalesce_packed_tables
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.session import setting

_TEXT_BYTES_AT_ONCE = 4 * 2**20
_QUESTIONS_AT_ONCE = 2**16

# Texts are scored in batches. A text ID is its batch ID followed by this many bits of row index.
_PLACE_BITS = 22

# Negative log probabilities are summed in integer millionths of a nat, so sums are order-independent.
_COST_UNITS = 10**6

_FLOORS = [4**power for power in range(12)]

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Packed tables are already compressed and take megabytes each. By default Parquet would compress a
# hundred of them at a time in off-heap buffers, and read as many back at once.
_AS_THEY_ARE = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**21),
    "parquet.page.size.row.check.min": "1",
}

# Message kinds sent to a shard, in the order a task must process them.
_BIGRAMS, _TRIGRAMS, _ENDINGS, _QUESTIONS = range(4)

# Message kinds grouped by batch: document metadata, summed negative log probabilities, and the
# interpolation weights and counts that together give a rare word's probability.
_ROSTER, _COSTS, _WEIGHTS, _RARE_COUNTS = range(4, 8)

# Each row holds either a batch's token IDs and metadata, or a task's query count for one shard.
_LOTS = "lot long, words binary, roster binary, address long, asked long"


class SmoothingParams(NamedTuple):
    """Global smoothing parameters shared by all shards.

    Holds the ``discounts`` by order, each coded word's continuation count (``predecessors``), the
    ``total`` continuation count over all words, and the discounted mass redistributed to each word
    (``dividend``).
    """

    discounts: dict[int, np.ndarray]
    predecessors: np.ndarray
    total: int
    dividend: float

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count at the given n-gram order."""
        return self.discounts[order][np.minimum(counts, 3).astype(np.intp)]

    def unigrams(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given continuation counts."""
        return (
            continuation_counts - self.taken(1, continuation_counts) + self.dividend
        ) / self.total


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` is a scratch table with a few rows per shard."""

    codebook: SharedBroadcast[Codebook]
    counts: DataFrame
    smoothing: SharedBroadcast[SmoothingParams]


def estimate_discounts(counts_of_counts: Iterable[int | None]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams have counts 1 to 4.

    Falls back to half the count when sparse data leaves an estimate undefined or out of range.
    """
    n = np.array([value or 0 for value in counts_of_counts], float)
    count = np.arange(1, 4)
    with np.errstate(all="ignore"):
        estimate = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
    return np.r_[0, np.where((estimate > 0) & (estimate < count), estimate, count / 2)]


def train_language_model(
    texts: DataFrame,
    *,
    number_repeats: bool = False,
    coded_words: int = 500_000,
    shard_size: int = 2**20,
) -> LanguageModel:
    """Train a model on every word in the ``text`` column, preserving case and punctuation.

    One extra vocabulary entry represents unseen words. A trigram model does not penalize long runs
    of one word, so ``number_repeats`` makes each repeat a distinct token, which is in the
    vocabulary only if the training texts contain such a run. The ``coded_words`` most frequent
    words are encoded as short codes instead of hashes, and ``shard_size`` limits the trigrams per
    task; neither setting changes the model. ``texts`` is read once.
    """
    if not 0 < coded_words <= 2**CODE_BITS - FIRST_WORD or shard_size < 1:
        raise ValueError(f"sizes must be positive, and codes fit in {CODE_BITS} bits")
    spark = texts.sparkSession
    model_scratch = Scratch(spark, **_AS_THEY_ARE)
    scratch = Scratch(spark, **_AS_THEY_ARE)
    with setting(spark, _FREE_SHUFFLES, "true"), limit_arrow_batch_size(spark), scratch:
        with Scratch(spark) as input_scratch:
            texts = input_scratch.save(
                texts.select(coalesce_empty("text").alias("text"))
            )
            codebook, vocab_size = _build_codebook(
                texts, number_repeats, coded_words, shard_size, input_scratch
            )
            route = _build_shard_route(codebook, 3)
            count_fn = partial(_count_trigrams, shared=codebook, route=route)
            trigrams, trigram_stats = _merge_partial_counts(
                texts.mapInArrow(count_fn, MESSAGES), route, model_scratch
            )

        def map_shards(
            shards: DataFrame, map_fn: Callable, route: Route
        ) -> tuple[DataFrame, Route]:
            return map_rows(shards, partial(map_fn, route=route), MESSAGES), route

        routed_continuations = map_shards(
            trigrams, _count_continuations, _build_shard_route(codebook, 2)
        )
        bigrams, bigram_stats = _merge_partial_counts(*routed_continuations, scratch)
        replicas = map_rows(
            bigrams, partial(_replicate_bigrams, shared=codebook), MESSAGES
        )
        replicated_bigrams = model_scratch.save(replicas)
        routed_endings = map_shards(
            bigrams, _endings, _build_shard_route(codebook, 2, deciding_row=1)
        )
        endings, rare_stats = _merge_partial_counts(
            *routed_endings, model_scratch, _count_rare_predecessors
        )
        continuation_counts = _count_predecessors(bigrams, len(codebook.value.home))
    unigram_stats = rare_stats + _compute_count_stats(
        continuation_counts[continuation_counts > 0]
    )
    stats_by_order = enumerate((unigram_stats, bigram_stats, trigram_stats), 1)
    discounts = {
        order: estimate_discounts(stats[:4]) for order, stats in stats_by_order
    }
    n1, n2, _, _, num_unigrams, total = unigram_stats.tolist()
    discount_mass = discounts[1][1:] @ (n1, n2, num_unigrams - n1 - n2) if total else 1
    smoothing = SmoothingParams(
        discounts, continuation_counts, total or 1, discount_mass / (vocab_size + 2)
    )
    shards_by_kind = {
        _BIGRAMS: replicated_bigrams,
        _TRIGRAMS: trigrams,
        _ENDINGS: endings,
    }
    counts = (
        shards.withColumn("kind", lit(kind)) for kind, shards in shards_by_kind.items()
    )
    return LanguageModel(
        codebook, reduce(DataFrame.union, counts), SharedBroadcast(spark, smoothing)
    )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, *, passes: int = 6, task_size: int = 2**23
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by ``n_words`` and ``perplexity`` columns.

    Perplexity covers the words and the end-of-text token; null text is treated as empty. Each text
    is read once. A multi-file table is scored in up to ``passes`` groups of files, with only one
    group's trigrams on disk at a time. A shard that receives more than ``task_size`` trigram
    queries is served by several tasks. Neither setting changes the result.
    """
    spark, scored = docs.sparkSession, []
    with setting(spark, _FREE_SHUFFLES, "true"), limit_arrow_batch_size(spark):
        for split_df in _split_by_file_range(docs, passes):
            with Scratch(spark, **_AS_THEY_ARE) as scratch:
                rows = split_df.withColumn("text", coalesce_empty("text"))
                scored.append(
                    materialize(_score_documents(rows, model, task_size, scratch))
                )
    return reduce(DataFrame.union, scored)


def _split_by_file_range(docs: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a table by file name range, so each split scans only its own files."""
    file_names = sorted(path.rpartition("/")[2] for path in docs.inputFiles()) or [""]
    boundaries = {
        file_names[len(file_names) * i // num_splits] for i in range(num_splits)
    } - {file_names[0]}
    if not boundaries:
        return [docs]
    try:
        file_name = coalesce_empty(docs.metadataColumn("_metadata")["file_name"])
    except AnalysisException:
        # Rows produced by an aggregate or a union have no file metadata.
        return [docs]
    split_index = sum(
        (file_name >= boundary).cast("int") for boundary in sorted(boundaries)
    )
    return [docs.filter(split_index == i) for i in range(len(boundaries) + 1)]


def _score_documents(
    rows: DataFrame, model: LanguageModel, task_size: int, scratch: Scratch
) -> DataFrame:
    """Save texts as encoded batches, join their trigrams to the shards, and aggregate by batch."""
    schema = (
        rows.drop("text").selectExpr("*", "0L AS n_words", "0D AS perplexity").schema
    )
    encoded = rows.mapInArrow(partial(_encode_batches, shared=model.codebook), _LOTS)
    encoded, num_batches = scratch.save_measured(encoded, F.count("lot"))
    batches = encoded.filter("lot IS NOT NULL")
    smoothing = model.smoothing
    num_salts = expr(f"ceil(sum(asked) / {task_size}) AS servers")
    salt_counts = scratch.save(
        encoded.filter("lot IS NULL").groupBy("address").agg(num_salts)
    )

    shard_route = _build_shard_route(model.codebook, 3)
    batch_route = Route.to(num_batches, _get_batch_ids)
    query_fn = partial(_emit_trigram_queries, route=shard_route)
    response_fn = partial(_process_shard_queries, shared=smoothing, route=batch_route)
    queries = shard_route.delivered(
        map_rows(batches.select("lot", "words"), query_fn, MESSAGES)
    )
    all_salts = "explode(sequence(0, servers - 1))"
    hash_salt = "pmod(xxhash64(packed), servers)"
    counts, queries = (
        df.join(broadcast_if_small(salt_counts), "address").selectExpr(
            "address", f"{salt} AS server", "kind", "packed"
        )
        for df, salt in ((model.counts, all_salts), (queries, hash_salt))
    )
    colocated = counts.union(queries).repartition("address", "server")
    colocated = colocated.sortWithinPartitions("address", "server", "kind")
    responses = batch_route.delivered(map_rows(colocated, response_fn, MESSAGES))
    by_batch = responses.union(batches.select("lot", lit(_ROSTER), "roster")).groupBy(
        "address"
    )
    return by_batch.applyInArrow(lambda group: _total(group, smoothing.value), schema)


def _build_shard_route(
    shared: SharedBroadcast[Codebook], order: int, deciding_row: int = 0
) -> Route:
    """Build a route that shards n-grams by the word in matrix row ``deciding_row``."""

    def get_shard_ids(table: np.ndarray) -> np.ndarray:
        return shared.value.shard(table[deciding_row], table[1])

    return Route.to(shared.value.shards, get_shard_ids, order)


def _get_batch_ids(answers: np.ndarray) -> np.ndarray:
    return answers[0] >> _PLACE_BITS


def _build_codebook(
    texts: DataFrame, number_repeats: bool, size: int, shard_size: int, scratch: Scratch
) -> tuple[SharedBroadcast[Codebook], int]:
    """Return a codebook of the ``size`` most frequent words and the full vocabulary size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            words, counts = (
                tokenize_for_model(batch["text"], number_repeats)[0]
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words, "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, words.type), "count": [len(batch)]}
            )

    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    thresholds_sql = ", ".join(
        f"count_if(word IS NOT NULL AND count >= {threshold})" for threshold in _FLOORS
    )
    totals_sql = "count(word), sum(nvl2(word, count, 0)), sum(nvl2(word, 0, count))"
    word_counts, (vocab_size, num_tokens, num_texts, words_per_threshold) = (
        scratch.save_measured(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            expr(f"struct({totals_sql}, array({thresholds_sql}))"),
        )
    )
    # Filter out words too rare to qualify first, because the top-k sort ends in a single task.
    min_count = max(
        (threshold for threshold, n in zip(_FLOORS, words_per_threshold) if n >= size),
        default=1,
    )
    candidates = word_counts.filter(f"word IS NOT NULL AND count >= {min_count}")
    top_words = candidates.orderBy(desc("count"), "word").limit(size).toArrow()
    counts = top_words["count"].to_numpy()
    counts = np.r_[num_texts or 0, 0, (num_tokens or 0) - counts.sum(), counts]
    codebook = Codebook.sharded(top_words["word"].combine_chunks(), counts, shard_size)
    return (
        SharedBroadcast(
            texts.sparkSession, codebook._replace(number_repeats=number_repeats)
        ),
        vocab_size,
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], shared: SharedBroadcast[Codebook], route: Route
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
        messages = route.sent(count_ngrams(shared.value.trigrams(batch["text"])[0]))
        yield pa.record_batch(list(zip(*messages)), ["address", "kind", "packed"])


def _compute_count_stats(counts: np.ndarray) -> list[int]:
    """Return how many ``counts`` equal 1, 2, 3 and 4, followed by their length and sum."""
    return [
        *(int((counts == n).sum()) for n in range(1, 5)),
        len(counts),
        int(counts.sum()),
    ]


def _merge_partial_counts(
    messages: DataFrame,
    route: Route,
    scratch: Scratch,
    get_counts: Callable = itemgetter(-1),
) -> tuple[DataFrame, np.ndarray]:
    """Merge and save partial counts as one message per shard, with stats over ``get_counts``."""

    def merge(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (shard, kind), shard_rows in groupby(rows, itemgetter(0, 1)):
            table = unpack_all(map(itemgetter(2), shard_rows), route.order + 1)
            table = count_ngrams(table[:-1], table[-1])
            yield shard, kind, pack(table, route.order), _compute_count_stats(
                get_counts(table)
            )

    partitioned = (
        route.delivered(messages).repartition("address").sortWithinPartitions("address")
    )
    merged, stats = scratch.save_measured(
        map_rows(partitioned, merge, f"{MESSAGES}, census array<long>"),
        array(*(expr(f"coalesce(sum(census[{n}]), 0)") for n in range(6))),
    )
    return merged.drop("census"), np.array(stats)


def _count_continuations(shards: Iterable[tuple], route: Route) -> Iterator[tuple]:
    for *_, packed in shards:
        yield from route.sent(count_ngrams(unpack(packed)[[0, 2]]))


def _replicate_bigrams(
    shards: Iterable[tuple], shared: SharedBroadcast[Codebook]
) -> Iterator[tuple]:
    """Replicate a word's bigrams to all its shards, each with its count and multiplicity.

    The number of bigrams ending in rare words is unbounded, so they are aggregated by discount
    bucket under START, which never ends a bigram. They still contribute to their context's totals.
    """
    for _, kind, packed in shards:
        first, last, counts = table = unpack(packed)
        is_rare = last < 0
        buckets = np.vstack([first[is_rare], np.minimum(counts[is_rare], 3)])
        aggregated = np.vstack(
            [count_ngrams(buckets, counts[is_rare]), count_ngrams(buckets)[-1]]
        )
        aggregated[1] = START
        table = np.hstack(
            [aggregated, np.vstack([table, np.ones_like(counts)])[:, ~is_rare]]
        )
        sort_order = np.argsort(to_vocab_codes(table[0]), kind="stable")
        table = table.take(
            np.repeat(sort_order, shared.value.shard_counts(table[0, sort_order])), 1
        )
        replicas = pack_by_shard(
            shared.value.shard(table[0], np.arange(table.shape[1])), table, 2
        )
        yield from ((shard, kind, replica) for shard, replica in replicas)


def _endings(shards: Iterable[tuple], route: Route) -> Iterator[tuple]:
    for *_, packed in shards:
        table = unpack(packed)
        yield from route.sent(table[:, table[1] < 0])


def _count_rare_predecessors(endings: np.ndarray) -> np.ndarray:
    return count_ngrams(endings[1:2])[-1]


def _count_predecessors(bigrams: DataFrame, size: int) -> np.ndarray:
    """Count the distinct words that precede each coded word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch["packed"]:
                last = unpack(packed.as_py())[1]
                counts += np.bincount(last[last >= 0], minlength=size)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = bigrams.mapInArrow(count_partition, "word long, count long")
    words, sums = partial_counts.groupBy("word").sum("count").toArrow().columns
    counts = np.zeros(size, np.int64)
    counts[words.to_numpy()] = sums.to_numpy()
    return counts


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: SharedBroadcast[Codebook]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's token IDs and non-text columns, then the task's query count per shard."""
    codebook = shared.value
    binary = pa.binary()
    int64 = pa.int64()
    schema = pa.schema(
        dict(lot=int64, words=binary, roster=binary, address=int64, asked=int64)
    )
    query_counts, text_batches = np.zeros(codebook.shards, np.int64), split_batches(
        batches, "text", _TEXT_BYTES_AT_ONCE
    )
    for batch_id, batch in enumerate(
        text_batches, TaskContext.get().partitionId() << 18
    ):
        token_ids = codebook.named(batch["text"])
        trigrams, text_indices = extract_trigrams(token_ids)
        query_counts += np.bincount(
            codebook.shard(*trigrams[:2]), minlength=len(query_counts)
        )
        metadata = batch.drop_columns("text")
        sink = pa.BufferOutputStream()
        metadata = metadata.append_column(
            "n_words", pa.array(np.bincount(text_indices) - 1)
        )
        with pa.ipc.new_stream(sink, metadata.schema) as writer:
            writer.write(metadata)
        row = {
            "lot": batch_id,
            "words": pack(token_ids[None], 1),
            "roster": sink.getvalue().to_pybytes(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
    count_rows = [
        {"address": shard, "asked": n}
        for shard, n in enumerate(query_counts.tolist())
        if n
    ]
    yield pa.RecordBatch.from_pylist(count_rows, schema)


def _emit_trigram_queries(lots: Iterable[tuple], route: Route) -> Iterator[tuple]:
    """Yield query messages containing every trigram, tagged with its text ID."""
    for batch_id, packed_tokens in lots:
        trigrams, text_indices = extract_trigrams(unpack(packed_tokens)[0])
        yield from route.sent(
            np.vstack([trigrams, text_indices + (batch_id << _PLACE_BITS)]), _QUESTIONS
        )


class _DiscountedNgrams:
    """Discounted counts for the n-grams of one order in one shard."""

    def __init__(
        self, packed_tables: Iterable[bytes], order: int, smoothing: SmoothingParams
    ):
        """Build the lookups. Bigram tables have a row of multiplicities after the counts."""
        table = unpack_all(packed_tables, 4)
        ngram_keys = hash_ngrams(table[:order])
        context_keys = hash_ngrams(table[: order - 1]).copy()
        counts = table[order].copy()
        multiplicity = table[3] if order == 2 else 1
        discounts = smoothing.taken(order, counts // multiplicity) * multiplicity
        del table, multiplicity
        self._kept = NgramSumTable([ngram_keys], counts - discounts)
        del ngram_keys
        self._contexts = NgramSumTable([context_keys], counts, discounts)

    def terms(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability, normalization factor and backoff weight."""
        (discounted,), (total, discount_mass) = self._kept.of(
            ngrams
        ), self._contexts.of(ngrams[:-1])
        norm = 1 / np.maximum(total, 1)
        return discounted * norm, norm, np.where(total > 0, discount_mass * norm, 1)


class _ModelShard:
    """In-memory lookup tables for one shard's counts."""

    def __init__(
        self, packed_by_kind: dict[int, list[bytes]], smoothing: SmoothingParams
    ):
        """Pop and unpack one table at a time, so only the lookups stay in memory."""
        self._smoothing = smoothing
        self._trigrams = _DiscountedNgrams(
            packed_by_kind.pop(_TRIGRAMS, ()), 3, smoothing
        )
        self._bigrams = _DiscountedNgrams(
            packed_by_kind.pop(_BIGRAMS, ()), 2, smoothing
        )
        *ngrams, counts = unpack_all(packed_by_kind.pop(_ENDINGS, ()), 3)
        self._endings = NgramSumTable(ngrams, counts)
        self._rare = NgramSumTable(ngrams[1:], np.ones_like(counts))

    def answer(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield negative log probabilities and partial results for rare words, keyed by text ID."""
        middle, first, last, text_ids = queries
        trigram_probs, _, trigram_backoff = self._trigrams.terms([middle, first, last])
        bigram_probs, norm, bigram_backoff = self._bigrams.terms([middle, last])
        weights = np.vstack(
            [
                trigram_probs + trigram_backoff * bigram_probs,
                trigram_backoff * norm,
                trigram_backoff * bigram_backoff,
            ]
        )
        is_rare = last < 0
        unigram_probs = self._smoothing.unigrams(
            self._smoothing.predecessors[last[~is_rare]]
        )
        probs = weights[0, ~is_rare] + weights[2, ~is_rare] * unigram_probs
        yield _COSTS, count_ngrams(
            text_ids[None, ~is_rare], _quantize_neg_log_probs(probs)
        )

        weight_bits = weights[:, is_rare].astype(np.float32).view(np.int32)
        yield _WEIGHTS, np.vstack(
            [
                text_ids[is_rare],
                hash_ngrams([middle[is_rare], last[is_rare]]),
                weight_bits,
            ]
        )

        batch_keys = text_ids >> _PLACE_BITS << _PLACE_BITS
        *endings, batch_keys, _ = count_ngrams(
            np.vstack([first, middle, batch_keys])[:, middle < 0]
        )
        counts = np.int64([*self._endings.of(endings), *self._rare.of(endings[1:])])
        yield _RARE_COUNTS, np.vstack([batch_keys, hash_ngrams(endings), counts])[
            :, counts[1] > 0
        ]


def _process_shard_queries(
    rows: Iterable[tuple], shared: SharedBroadcast[SmoothingParams], route: Route
) -> Iterator[tuple]:
    """Load each shard's counts, then process its queries as a stream."""
    for _, shard_rows in groupby(rows, itemgetter(0, 1)):
        packed_by_kind = {}
        for kind, messages in groupby(shard_rows, itemgetter(2)):
            packed = map(itemgetter(3), messages)
            if kind == _QUESTIONS:
                yield from _query_shard(
                    _ModelShard(packed_by_kind, shared.value), packed, route
                )
            else:
                packed_by_kind[kind] = list(packed)


def _query_shard(
    shard: _ModelShard, packed: Iterable[bytes], route: Route
) -> Iterator[tuple]:
    for queries in coalesce_packed_tables(packed, _QUESTIONS_AT_ONCE):
        for kind, table in shard.answer(queries):
            yield from route.sent(table, kind)


def _quantize_neg_log_probs(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log(probs) * -_COST_UNITS)


def _total(answers: pa.Table, smoothing: SmoothingParams) -> pa.Table:
    """Combine rare-word weights and counts, and return one batch's documents with perplexities."""

    def get_payloads(kind: int) -> list[bytes]:
        return answers.filter(pc.field("kind") == kind)["packed"].to_pylist()

    docs = pa.ipc.open_stream(*get_payloads(_ROSTER)).read_all()
    text_ids, neg_log_probs = unpack_all(get_payloads(_COSTS), 2)
    rare_weights = unpack_all(get_payloads(_WEIGHTS), 5)
    rare_counts = unpack_all(get_payloads(_RARE_COUNTS), 4)
    counts, continuation_counts = NgramSumTable(rare_counts[1:2], *rare_counts[2:]).of(
        rare_weights[1:2]
    )
    base_probs, bigram_weight, unigram_weight = (
        rare_weights[2:].astype(np.int32).view(np.float32)
    )
    discounted = counts - smoothing.taken(2, counts)
    probs = (
        base_probs
        + bigram_weight * discounted
        + unigram_weight * smoothing.unigrams(continuation_counts)
    )
    totals = np.bincount(
        np.r_[text_ids, rare_weights[0]] % 2**_PLACE_BITS,
        np.r_[neg_log_probs, _quantize_neg_log_probs(probs)],
    )
    cross_entropy = totals / _COST_UNITS / (docs["n_words"].to_numpy() + 1)
    return docs.append_column("perplexity", pa.array(np.exp(cross_entropy)))
