"""Personal data (PII) detection using four regex rules and a trained tagger for free-form entities.

Email addresses, IPv4 addresses, card numbers and international phone numbers are matched and
validated by rule. A conditional random field, trained on a small labelled table, adds spans for
the entity kinds annotated in that table, such as names, street addresses or secrets.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    length,
    lit,
    raise_error,
    sha2,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import split_batches
from ledgerloom.llm.corpus import coalesce_empty
from ledgerloom.llm.shape_tagger import ShapeTagger, Span

_TEXT_BYTES_AT_ONCE = 2**21
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REORDER_SPAN_FIELDS_SQL = (
    "transform(spans, span -> struct(span.kind, span.start, span.end)) AS spans"
)
_DIGIT_PATTERN = re.compile("[0-9]")


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15


# Maps each kind to a regex (group 1 is the candidate) and a validator. A pattern that fails at the
# start of a run fails throughout it, so the last alternative skips the run to keep matching linear.
_RULES = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"([0-9]++(?:\.[0-9]++){3})|[0-9]+", _is_ip),
    "card": (r"([0-9](?:[\x20-]?[0-9])+)", _is_card),
    "phone": (r"(\+[0-9][\x20().0-9-]+[0-9])", _is_phone),
}
RULE_KINDS = tuple(_RULES)


def rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    has_digits = any(digit in text for digit in "0123456789")
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]


def train_tagger(
    labelled: DataFrame, *, max_examples: int = 4000, max_chars: int = 2000
) -> ShapeTagger:
    """Train the tagger on passages with ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Collects at most ``max_examples`` rows, sampled by hash. A passage longer than ``max_chars``
    raises an error. Null texts are treated as empty, and null or incomplete spans are ignored.
    A tagger trained without any spans predicts none.
    """
    length_error = raise_error(
        lit(f"cut labelled texts into passages of {max_chars} characters")
    )
    passages_df = labelled.select(
        when(length("text") > max_chars, length_error)
        .otherwise(coalesce_empty("text"))
        .alias("text"),
        expr(_REORDER_SPAN_FIELDS_SQL),
    )
    sample = (
        passages_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    spans = [
        [tuple(span) for span in row.spans or () if None not in tuple(span)]
        for row in sample
    ]
    return ShapeTagger.fit([row.text for row in sample], spans)


def evaluate_tagger(labelled: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Compute span counts, ``precision`` and ``recall`` for each ``kind``.

    The counts are ``marked`` (labelled), ``found`` (predicted) and ``right`` (true positives).
    ``labelled`` is as for ``train_tagger``, but with no size limit. A prediction is correct only if
    its kind, start and end all match. A metric with a zero denominator is null. To measure
    generalization to new wording, hold out entire phrasings from training, not just rows.
    """

    def compare_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            span_lists = batch["spans"].to_pylist()
            gold_sets = (
                {tuple(span.values()) for span in spans or ()} for spans in span_lists
            )
            outcomes = [
                {"kind": span[0], "marked": span in gold, "found": span in predicted}
                for gold, predicted in zip(
                    gold_sets, map(set, tagger.tag(batch["text"].to_pylist()))
                )
                for span in gold | predicted
                if None not in span
            ]
            if outcomes:
                yield pa.RecordBatch.from_pylist(outcomes)

    passages_df = labelled.select(
        coalesce_empty("text").alias("text"), expr(_REORDER_SPAN_FIELDS_SQL)
    )
    conditions = {"marked": "marked", "found": "found", "right": "marked AND found"}
    return (
        passages_df.mapInArrow(
            compare_spans, "kind string, marked boolean, found boolean"
        )
        .groupBy("kind")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("precision", try_divide("right", "found"))
        .withColumn("recall", try_divide("right", "marked"))
    )


def find_personal_data(
    docs: DataFrame, tagger: ShapeTagger, *, redact: bool = False
) -> DataFrame:
    """Detect personal data in the full text of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``rule_spans`` and ``learned_spans``: arrays of ``kind``, ``start`` and
    exclusive ``end``, in code points. Rule spans take precedence, so a learned span that overlaps
    one is dropped. With ``redact``, also returns ``text`` with each span replaced by its kind in
    brackets.

    Null and empty texts have no spans. Label ties favour leaving a word untagged, then the kind
    that sorts first. Decoding is vectorized across lines and never splits one, so a single very
    long line costs about 30 times as much as the same words in short lines. Duplicate rows and null
    ids pass through. Empty input returns no rows; other columns are ignored.
    """

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            texts = batch["text"].to_pylist()
            rule_matches = list(map(rule_spans, texts))
            learned_spans = list(
                map(_drop_overlapping_spans, tagger.tag(texts), rule_matches)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "rule_spans": pa.array(rule_matches, _SPANS_TYPE),
                "learned_spans": pa.array(learned_spans, _SPANS_TYPE),
            }
            if redact:
                columns["text"] = list(
                    map(_redact_text, texts, rule_matches, learned_spans)
                )
            yield pa.record_batch(columns)

    spans_ddl = "array<struct<kind: string, start: long, end: long>>"
    schema = (
        f"doc_id long, rule_spans {spans_ddl}, learned_spans {spans_ddl}"
        + ", text string" * redact
    )
    texts_df = docs.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    return texts_df.mapInArrow(detect_spans, schema)


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return each document's rule span counts by kind, rule span digest and serialized ``spans``.

    All spans are formatted as kind:start:end and comma-separated, sorted by kind (rule kinds first)
    and then by start. ``n_spans`` is the total count, which is 0 only if nothing was detected.
    """

    def build_sort_key(span: Column) -> Column:
        rule_rank = array_position(lit(list(RULE_KINDS)), span.kind)
        return struct(
            (rule_rank == 0).alias("learned"),
            rule_rank.alias("place"),
            span.alias("span"),
        )

    def serialize_spans(spans: Column | str) -> Column:
        sorted_spans = sort_array(transform(spans, build_sort_key))["span"]
        formatted = transform(
            sorted_spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    counts = (
        f"bigint(size(filter(rule_spans, s -> s.kind = '{k}'))) AS n_{k}"
        for k in RULE_KINDS
    )
    return findings.select(
        "doc_id",
        *map(expr, counts),
        sha2(serialize_spans("rule_spans"), 256).alias("base_sha256"),
        serialize_spans(concat("rule_spans", "learned_spans")).alias("spans"),
        expr("bigint(size(rule_spans) + size(learned_spans)) AS n_spans"),
    )


def _drop_overlapping_spans(spans: list[Span], others: list[Span]) -> list[Span]:
    covered = (
        {offset for _, start, end in others for offset in range(start, end)}
        if spans
        else ()
    )
    return [span for span in spans if covered.isdisjoint(range(*span[1:]))]


def _redact_text(text: str, ruled: list[Span], learned: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(ruled + learned, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
