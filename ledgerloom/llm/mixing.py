"""Mix sources to target weights in token blocks, using only DataFrame functions.

Each source's documents are concatenated and split into fixed-length blocks. Each output shard
samples how many of its slots each source fills. A source's draws then follow a pseudorandom
permutation of its blocks, reshuffled every epoch, so blocks are sampled without replacement within
an epoch. Blocks are joined to slots on the block index. A token is a word.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. No step
collects a whole source, or the list of sources, into a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerloom.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    assemble_token_sequences,
    document_join_condition,
    text_key,
    word_count,
    tokenize_words,
)
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.operators.ordered import position, add_running_aggregates, running_sum
from ledgerloom.schemas import quoted
from ledgerloom.scratch import Scratch, materialize

_SHUFFLE_ROUNDS = 32
_TICKETS_PER_RANGE = 4096

Weights = Mapping[str | None, float] | Sequence[float]


class Mixture(NamedTuple):
    """The sampling plan for a mixture, without the document text.

    ``documents`` has one row per input row: ``doc_id``, ``text_key``, ``source``, ``size`` and a
    ``serial`` that distinguishes duplicate rows. ``sources`` has ``source``, ``source_size``,
    ``weight`` and ``target``. ``pieces`` maps each ``slot`` of each output ``shard`` to a
    ``block`` of a ``source`` in some ``epoch``. It has one row per document in the block, placing
    ``length`` words from position ``start`` in the document at ``offset`` in the block.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 128,
    seed: int = 0,
) -> Mixture:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) into ``budget`` times their total size.

    ``weights`` is either a mapping from source to weight, where unlisted sources default to 0, or a
    sequence cycled over the sources in code point order, nulls last. A source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Each
    source meets its target to the nearest word: excess draws are dropped, trailing shards fill all
    shortfalls in random order, and the last block drawn is truncated. No shard holds more than
    ``shard_blocks`` blocks.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, and
    long texts span several blocks. Duplicate rows and rows with null IDs count as separate
    documents. Empty input produces an empty mixture; other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget) < 0
        or min(max_epochs, block_tokens, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and the budget must not be negative, and sizes must be positive"
        )
    scratch = Scratch(docs.sparkSession)
    documents = scratch.save(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            "source",
            word_count("text").alias("size"),
        ).selectExpr(
            "*",
            f"xxhash64({seed}, *) AS lot",
            "monotonically_increasing_id() AS serial",
        )
    )
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = scratch.save(
        _add_source_weights(scratch.save(source_sizes), weights)
    )
    targets = _add_quotas(
        _add_targets(weighted_sources, budget, max_epochs), block_tokens
    )
    sources, num_slots = scratch.save_measured(targets, F.sum("quota"))

    counts = scratch.save(
        _sample_shard_counts(sources, num_slots or 0, shard_blocks, seed)
    )
    shortfalls = scratch.save(_find_quota_shortfalls(sources, counts, seed))
    counts = counts.union(
        scratch.save(
            _allocate_shortfall_shards(shortfalls, num_slots or 0, shard_blocks)
        )
    )
    assignments = scratch.save(
        _assign_blocks_to_slots(counts, sources, block_tokens, seed)
    )
    pieces = (
        join_skewed(
            assignments,
            scratch.save(_blocks(documents, block_tokens)),
            ["source", "block"],
        )
        .filter("offset < wanted")
        .withColumn("length", expr("least(length, wanted - offset)"))
        .drop("wanted")
    )
    summary = sources.select("source", "source_size", "weight", "target")
    return Mixture(documents.drop("lot"), summary, pieces)


def count_sampled_words(mixture: Mixture) -> DataFrame:
    """Return each input row's ``size``, source size, ``target`` and sampled words (``taken``)."""
    sampled_counts = mixture.pieces.groupBy("serial").agg(
        F.sum("length").alias("taken")
    )
    doc_counts = mixture.documents.join(sampled_counts, "serial", "left")
    return join_skewed(
        doc_counts, broadcast_if_small(mixture.sources), ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def assemble_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Assemble the mixture into training blocks: ``shard``, ``slot``, ``source`` and ``tokens``."""
    return assemble_token_sequences(
        docs, mixture.pieces, ["shard", "slot", "source"], tokenize_words("text")
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixture as rows of ``docs``, repeating a document for each epoch that samples it.

    A text sampled in full is unchanged. A partially sampled text produces one row per contiguous
    span of sampled words, so separate passages are never spliced together. Each word keeps its
    trailing whitespace. All other columns pass through from ``docs``.
    """
    key_cols = ["doc_id", "text_key", "source"]
    boundary_exprs = (
        "collect_list(start) AS starts",
        "collect_list(start + length) AS ends",
    )
    by_epoch = mixture.pieces.groupBy(*key_cols, "serial", "epoch").agg(
        expr("sum(length) < max(size) AS in_part"), *map(expr, boundary_exprs)
    )
    # Merge adjacent pieces into contiguous spans.
    spans_sql = """zip_with(
        sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts)),
        (start, end) -> named_struct('start', start, 'length', end - start))"""
    samples = materialize(
        by_epoch.selectExpr(*key_cols, f"if(in_part, {spans_sql}, NULL) AS runs")
    )
    if not mixture.documents.groupBy(*key_cols).count().filter("count > 1").isEmpty():
        grouped = docs.groupBy("doc_id", text_key(), "source")
        docs = grouped.agg(F.min(struct("*")).alias("row")).select("row.*")

    def extract_passages(words):
        word_spans = transform(
            samples["runs"], lambda span: F.slice(words, span.start + 1, span["length"])
        )
        return transform(word_spans, lambda span_words: array_join(span_words, ""))

    # Passing the words through ``transform`` tokenizes the text once instead of once per span.
    words = regexp_extract_all(
        docs["text"], lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    passages = when(
        samples["runs"].isNotNull(), transform(array(words), extract_passages)[0]
    )
    text = explode(passages.otherwise(array(docs["text"])))
    join_condition = document_join_condition(docs, samples) & docs["source"].eqNullSafe(
        samples["source"]
    )
    return docs.join(broadcast_if_small(samples), join_condition).select(
        *(
            text.alias(name) if name == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )


def permuted(index: str, count: str, key: str) -> str:
    """Return SQL for a keyed permutation of indices below ``count`` (the swap-or-not shuffle).

    Each round pairs every index with its reflection about a random pivot, and one hash bit per pair
    decides whether they swap. This is a bijection for any ``count`` and needs no lookup table.
    """
    partner = f"pmod(pmod(xxhash64({key}, turn), {count}) - place, {count})"
    should_swap = f"xxhash64({key}, turn, greatest(place, {partner})) < 0"
    return f"""aggregate(sequence(1, {_SHUFFLE_ROUNDS}), CAST({index} AS long),
        (place, turn) -> if({should_swap}, {partner}, place))"""


def _add_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return source_sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    flagged = source_sizes.withColumn("unnamed", isnull("source"))
    weight_index = expr(f"CAST((place - 1) % {len(weights)} AS int)")
    weight = lit([float(weight) for weight in weights])[weight_index].alias("weight")
    return add_running_aggregates(
        flagged, [], ["unnamed", "source"], place=position()
    ).select(*source_sizes.columns, weight)


def _add_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add targets, raising the words per unit weight until uncapped sources absorb the excess."""
    cap, rate = col("source_size") * max_epochs, 0.0
    while True:
        is_capped = cap <= col("weight") * rate
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(cap, col("weight") * rate))
        rate = next_rate


def _add_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's rounded target (``goal``), number of ``blocks`` and block ``quota``."""
    ceil_div_suffix = f"+ {block_tokens - 1}) DIV {block_tokens}"
    quota_sql = f"goal DIV source_size * blocks + (goal % source_size {ceil_div_suffix}"
    return targets.selectExpr(
        "*",
        "CAST(round(target) AS long) AS goal",
        f"(source_size {ceil_div_suffix} AS blocks",
    ).selectExpr("*", f"if(goal = 0, 0, {quota_sql}) AS quota")


def _sample_shard_counts(
    sources: DataFrame, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample multinomial counts per shard: each slot draws a source in proportion to its quota."""
    quotas = sources.filter("quota > 0").select("source", "quota")
    ranges_sql = f"sequence((end - quota) DIV {_TICKETS_PER_RANGE}, (end - 1) DIV {_TICKETS_PER_RANGE})"
    source_ranges = add_running_aggregates(
        quotas, [], ["source"], end=running_sum(col("quota"))
    ).selectExpr("*", f"explode({ranges_sql}) AS range")
    draws = (
        sources.sparkSession.range(num_slots - num_slots % shard_blocks)
        .selectExpr(
            f"id DIV {shard_blocks} shard",
            f"pmod(xxhash64({seed}, id), {num_slots}) ticket",
        )
        .selectExpr("*", f"ticket DIV {_TICKETS_PER_RANGE} AS range")
    )
    return (
        join_skewed(
            draws,
            source_ranges,
            ["range"],
            also="ticket BETWEEN end - quota AND end - 1",
        )
        .groupBy("shard", "source")
        .agg(F.count("*").alias("drawn"))
    )


def _find_quota_shortfalls(
    sources: DataFrame, counts: DataFrame, seed: int
) -> DataFrame:
    """Return one row per block of unfilled source quota, with a random sort key (``lot``)."""
    quota_deltas = sources.select("source", "quota").union(
        counts.select("source", -col("drawn"))
    )
    shortfalls = (
        quota_deltas.groupBy("source")
        .agg(F.sum("quota").alias("short"))
        .filter("short > 0")
    )
    missing_draws = shortfalls.selectExpr(
        "source", "explode(sequence(1, short)) AS turn"
    )
    return missing_draws.withColumn("lot", expr(f"xxhash64({seed}, source, turn)"))


def _allocate_shortfall_shards(
    shortfalls: DataFrame, num_slots: int, shard_blocks: int
) -> DataFrame:
    """Assign shortfalls to extra shards. With many small sources they are a third of all blocks."""
    shard_sql = f"{num_slots // shard_blocks} + (place - 1) DIV {shard_blocks} AS shard"
    numbered = add_running_aggregates(
        shortfalls, [], ["lot", "source", "turn"], place=position()
    )
    assignments = numbered.selectExpr(shard_sql, "source")
    return assignments.groupBy("shard", "source").agg(F.count("*").alias("drawn"))


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Assign a block to each slot, along with its source's remaining word budget (``wanted``)."""
    running_counts = add_running_aggregates(
        counts, ["source"], ["shard"], end=running_sum(col("drawn"))
    )
    draws = (
        join_skewed(
            running_counts,
            broadcast_if_small(sources),
            ["source"],
            also="end - drawn < quota",
        )
        .withColumn(
            "draw", expr("explode(sequence(end - drawn, least(end, quota) - 1))")
        )
        .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS step")
        .selectExpr(
            "*",
            f"xxhash64({seed}, source, epoch) AS key",
            f"source_size DIV {block_tokens} whole",
        )
    )
    # A source's partial block comes last in every epoch, so the word count before a draw is known.
    return draws.selectExpr(
        "shard",
        "row_number() OVER (PARTITION BY shard ORDER BY xxhash64(key, step), source) - 1 AS slot",
        "source",
        "epoch",
        f"if(step < whole, {permuted('step', 'whole', 'key')}, step) AS block",
        f"goal - epoch * source_size - step * {block_tokens} AS wanted",
    )


def _blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Concatenate each source's documents and return one row per document and block it overlaps."""
    non_empty = documents.filter("size > 0")
    with_offsets = add_running_aggregates(
        non_empty, ["source"], ["lot", "serial"], end=running_sum(col("size"))
    )
    block_range_sql = (
        f"sequence((end - size) DIV {block_tokens}, (end - 1) DIV {block_tokens})"
    )
    return (
        with_offsets.withColumn("block", expr(f"explode({block_range_sql})"))
        .withColumn("first", expr(f"greatest(end - size, block * {block_tokens})"))
        .selectExpr(
            "source",
            "block",
            f"first % {block_tokens} AS offset",
            "doc_id",
            "first - (end - size) AS start",
            f"least(end, (block + 1) * {block_tokens}) - first AS length",
            "size",
            "text_key",
            "serial",
        )
    )
