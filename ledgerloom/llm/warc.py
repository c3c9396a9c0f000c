"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long response is stored as a first segment plus continuation records, which may appear in any file
and in any order. The reader groups segments by origin, sorts them by number, validates the total
length and decodes the chunked transfer encoding. Each file is decompressed once. Only segments are
shuffled; unsegmented records are decoded by the task that reads them. Output uses Spark's built-in
writer, so any file system is supported and failed tasks leave no partial files.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, sha2, unhex

from ledgerloom.llm.batches import map_rows, limit_arrow_batch_size
from ledgerloom.llm.corpus import coalesce_empty
from ledgerloom.llm.task_files import is_local_path, open_input_file
from ledgerloom.llm.warc_format import (
    DAMAGE,
    CorruptRecordError,
    WarcRecord,
    decode_records,
    decode_response,
    encode_record,
    encode_response,
    decompress_members,
    payload_digest,
)
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import materialize
from ledgerloom.sources.folders import qualify_path, name_parts

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 15 * 2**20
_HEAD_BYTES = 2**10

# Internal field holding a record's source file path. It cannot collide with a header name.
_ARCHIVE_FIELD = ":archive"

_SEGMENT_SCHEMA = "origin string, number long, fields map<string,string>, block binary"
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_id string, "
    "payload binary, payload_bytes long, payload_digest string, segments long, damage string, "
    "archive string"
)
_NO_SEGMENT, _NO_CAPTURE = (
    (None,) * len(ddl.split(", ")) for ddl in (_SEGMENT_SCHEMA, _CAPTURE_SCHEMA)
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    file_bytes: int = 2**28,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as .warc.gz files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    (id, url) is written as a response and the rest as revisit records. Responses longer than
    ``segment_bytes`` are segmented. Each record is a separate gzip member, timestamped with
    ``captured_at`` (default: now). Records per file are capped so that a file of full-size records
    comes to about ``file_bytes``.

    Null html becomes an empty payload. A null id or url omits that header field, and null ids rank
    lowest during deduplication. Duplicate rows produce duplicate records, and empty input produces
    none. Other columns are ignored.
    """
    if chunk_bytes < 1 or not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(
            f"sizes must be positive, and segments at most {_MAX_SEGMENT_BYTES} bytes"
        )
    hashed_df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals_df = materialize(
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("max(struct(page_id, url)) AS original"), expr("count(*) AS captures")
        )
        .filter("captures > 1")
    )
    flagged_df = join_skewed(
        hashed_df, broadcast_if_small(originals_df), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "captures IS NOT NULL",
        "original.page_id id",
        "original.url u",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(
        _encode_gzip_members,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    members_df = map_rows(flagged_df, encode, "member binary")
    max_records = file_bytes // (segment_bytes + _HEAD_BYTES) + 1
    writer = members_df.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", max_records
    )
    writer.text(path, "none", lineSep="\0")
    name_parts(pages.sparkSession, path, ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    streamed: bool | None = None,
) -> DataFrame:
    """Read one row per response or revisit record from the .warc.gz files at ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_id``, ``payload``,
    ``payload_bytes``, ``payload_digest``, the number of ``segments``, ``damage``, and the
    ``archive`` where the record starts or is corrupt. Revisits have no payload; see
    ``resolve_revisits``. Duplicate records produce duplicate rows, and other record types are
    skipped. If ``payloads`` is false, payloads are still decoded and validated but not returned.

    A record that is truncated, is missing a segment, or fails length, framing or digest validation
    has a null payload, with the reason in ``damage``. A truncated file or corrupt gzip member also
    produces such a row, with any recoverable header fields. Surrounding records are read normally.

    If ``streamed`` is set, tasks open the files directly (see ``task_files``) and buffer one record
    at a time. This is the default on mounted file systems. Otherwise Spark loads each file in full.
    """
    streamed = (
        is_local_path(qualify_path(spark, path)) if streamed is None else streamed
    )
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files_df = files_df.select(
        "path", lit(None).cast("binary") if streamed else "content"
    )
    with limit_arrow_batch_size(spark):
        decode = partial(_read_captures_and_segments, payloads=payloads)
        decoded_df = materialize(
            map_rows(files_df, decode, f"{_CAPTURE_SCHEMA}, {_SEGMENT_SCHEMA}")
        )
    capture_cols = decoded_df.columns[: len(_NO_CAPTURE)]
    segments_df = (
        decoded_df.filter("record_type IS NULL")
        .drop(*capture_cols)
        .repartition("origin")
    )
    # Sort intact copies of a segment first so that deduplication prefers them.
    sorted_df = segments_df.sortWithinPartitions(
        "origin", "number", col("fields")[DAMAGE]
    )
    reassembled_df = map_rows(
        sorted_df, partial(_reassemble_captures, payloads=payloads), _CAPTURE_SCHEMA
    )
    return (
        decoded_df.filter("record_type IS NOT NULL")
        .select(capture_cols)
        .union(reassembled_df)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Build an index of ``captures``, filling in each revisit's size and digest from its response.

    ``refers_to`` is the ``page_id`` of the referenced response. If that response is missing or
    corrupt, these columns are null and the revisit's ``damage`` records the failure.
    """
    index_df = materialize(captures.drop("payload"))
    responses_df = index_df.filter("record_type <> 'revisit'")
    originals_df = responses_df.filter(
        "damage IS NULL AND record_id IS NOT NULL"
    ).selectExpr(
        "record_id AS refers_to_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = index_df.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = join_skewed(
        revisits_df, originals_df.distinct(), ["refers_to_id"], "left"
    ).withColumn(
        "damage",
        expr("coalesce(damage, if(payload_digest IS NULL, 'no sound response', NULL))"),
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url", "segments", "damage"),
    )


def _make_record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def _encode_gzip_members(
    pages: Iterable[tuple], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple]:
    for page_id, url, payload, has_duplicates, *original_key in pages:
        digest = payload_digest(payload)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
        }
        if has_duplicates and original_key != [page_id, url]:
            fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _make_record_id(*original_key, digest, date)
            records = [encode_record(fields, b"")]
        else:
            fields["Content-Type"] = "application/http; msgtype=response"
            records = _encode_segments(
                fields, encode_response(payload, chunk_bytes), segment_bytes
            )
        for record in records:
            # A gzip member under 16 MiB ends in a zero byte. Strip it here; the text writer adds it
            # back as the line separator, so the output is a standard multi-member gzip file.
            member = zlib.compress(record, level=1, wbits=31)
            if member[-1]:
                raise ValueError(
                    f"the header of page {page_id} is too long for a record"
                )
            yield (member[:-1],)


def _encode_segments(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield encode_record(continuation_fields, block[start:end])


def _read_captures_and_segments(
    files: Iterable[tuple], payloads: bool
) -> Iterator[tuple]:
    for path, content in files:
        with open_input_file(path) if content is None else BytesIO(content) as file:
            for record in decode_records(decompress_members(file)):
                fields = record.fields
                fields[_ARCHIVE_FIELD] = path
                if "warc-segment-number" in fields:
                    origin = fields.get("warc-segment-origin-id") or fields.get(
                        "warc-record-id"
                    )
                    segment_number = record.number("warc-segment-number")
                    yield *_NO_CAPTURE, origin, segment_number, list(
                        fields.items()
                    ), record.block
                else:
                    yield from (
                        row + _NO_SEGMENT
                        for row in _build_capture_rows([record], payloads)
                    )


def _reassemble_captures(segments: Iterable[tuple], payloads: bool) -> Iterator[tuple]:
    for _, record_segments in groupby(segments, itemgetter(0)):
        segments_by_number, num_copies = {}, 0
        for _, segment_number, fields, block in record_segments:
            segments_by_number.setdefault(
                segment_number, WarcRecord(dict(fields), block)
            )
            num_copies += segment_number == 1
        yield from _build_capture_rows(
            list(segments_by_number.values()), payloads, num_copies or 1
        )


def _build_capture_rows(
    segments: list[WarcRecord], payloads: bool, num_copies: int = 1
) -> Iterator[tuple]:
    """Yield a row per copy of a record from its sorted segments, or nothing for skipped types."""
    first = segments[0]
    diagnostic_fields = next(
        (segment for segment in segments if DAMAGE in segment.fields), first
    ).fields
    record_type = first.fields.get("warc-type", "response").replace(
        "continuation", "response"
    )
    if record_type not in ("response", "revisit") and DAMAGE not in diagnostic_fields:
        return
    payload_values = (None, None, None)
    error_message = None
    try:
        block = _assemble_and_verify_block(segments)
        if record_type == "response":
            payload = decode_response(block)
            digest = payload_digest(payload)
            algorithm, _, expected = first.fields.get(
                "warc-payload-digest", ""
            ).partition(":")
            if (
                algorithm == "sha1"
                and len(expected) == len(digest)
                and expected.upper() != digest
            ):
                raise CorruptRecordError("wrong payload digest")
            payload_values = payload if payloads else None, len(payload), digest
    except CorruptRecordError as exc:
        error_message = str(exc)
    record_ids = map(first.fields.get, ("warc-record-id", "warc-refers-to"))
    header_values = (
        first.number("page-id"),
        first.fields.get("warc-target-uri"),
        record_type,
        *record_ids,
    )
    for _ in range(num_copies):
        yield *header_values, *payload_values, len(
            segments
        ), error_message, diagnostic_fields[_ARCHIVE_FIELD]


def _assemble_and_verify_block(segments: list[WarcRecord]) -> bytes:
    for segment in segments:
        if DAMAGE in segment.fields or segment.number("content-length") != len(
            segment.block
        ):
            raise CorruptRecordError(segment.fields.get(DAMAGE, "no valid length"))
    block = b"".join(segment.block for segment in segments)
    if "warc-segment-number" in segments[0].fields:
        segment_numbers = [
            segment.number("warc-segment-number") for segment in segments
        ]
        expected_length = segments[-1].number("warc-segment-total-length")
        if expected_length is None or segment_numbers != list(
            range(1, len(segments) + 1)
        ):
            raise CorruptRecordError("missing segment")
        if expected_length != len(block):
            raise CorruptRecordError("wrong total length")
    return block
