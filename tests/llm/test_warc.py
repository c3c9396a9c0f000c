"""Archives give back exactly what went in. All pages, and all damage, are made up for the tests."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from io import BytesIO

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.llm import plans, warc_format
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.warc import read_archives, resolve_revisits, write_archives
from ledgerloom.llm.warc_format import (
    DAMAGE,
    CorruptRecordError,
    decode_records,
    decode_response,
    encode_record,
    decompress_members,
)
from ledgerloom.operators import joins
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows, collect_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_DELIMITERS = (
    "é📄\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0WARC/1." * 9
)
LONG_HTML = "".join(f"<p>{n}</p>" for n in range(30_000))
ROWS = [
    (1, "http://a.example/", HTML_WITH_WARC_DELIMITERS),
    (2, "http://a.example/WARC/1.1\r\n\r\nPage-ID: 9", "short"),
    (3, None, None),
    (4, "http://b.example/", ""),
    (-5, "http://c.example/", LONG_HTML),
    (None, "http://d.example/", LONG_HTML),
    *[(6, "http://e.example/", HTML_WITH_WARC_DELIMITERS)] * 2,
]


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "archives"
    pages = with_conflicting_columns(table(spark, PAGE_SCHEMA, ROWS)).repartition(2)
    write_archives(pages, str(path), segment_bytes=150, chunk_bytes=41)
    return path


def test_round_trip_preserves_payloads_and_revisits(spark, archives):
    captures = read_archives(spark, str(archives))
    refers_to = {1: 6, 3: 4, None: -5}
    payloads = Counter(
        (i, (html or "").encode()) for i, _, html in ROWS if i not in refers_to
    )
    assert (
        collect_multiset(
            captures.filter("record_type = 'response'").select("page_id", "payload")
        )
        == payloads
    )
    expected = [
        (
            i,
            *get_length_and_digest(html),
            "revisit" if i in refers_to else "response",
            refers_to.get(i),
            None,
        )
        for i, _, html in ROWS
    ]
    assert_rows(resolve_revisits(captures).drop("url", "segments"), expected)


def test_each_record_is_a_gzip_member_with_correct_content_length(archives):
    counts = Counter()
    for file in archives.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            counts[fields["WARC-Type"]] += 1
            remaining = decompressor.unused_data
    assert (counts["response"], counts["revisit"]) == (5, 3) and counts[
        "continuation"
    ] > 1000


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    response = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    response += b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"

    def make_record(block, **fields):
        lines = "".join(
            f"WARC-{name.replace('_', '-')}: {v}\r\n" for name, v in fields.items()
        )
        header = f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    def make_segments(url, total=len(response)):
        continuation = {
            "Type": "continuation",
            "Target_URI": url,
            "Segment_Origin_ID": url,
        }
        return [
            make_record(
                response[:20],
                Type="response",
                Target_URI=url,
                Record_ID=url,
                Segment_Number=1,
            ),
            make_record(response[20:55], Segment_Number=2, **continuation),
            make_record(
                response[55:],
                Segment_Number=3,
                Segment_Total_Length=total,
                **continuation,
            ),
        ]

    records = [
        make_record(b"software: test", Type="warcinfo"),
        *reversed(make_segments("sound")),
        *make_segments("gap")[::2],
        *make_segments("no start")[1:],
        *make_segments("no end")[:2],
        *make_segments("length", total=3),
        make_record(
            response,
            Type="response",
            Target_URI="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_record(b"", Type="revisit", Target_URI="orphan", Refers_To="gap"),
        make_record(response, Type="response", Target_URI="cut")[:-9],
    ]
    for i in range(2):
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(b"".join(records[i::2])))
    index_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows(
        index_df.select("url", "damage", "payload_bytes", "payload_digest"),
        [
            ("sound", None, *get_length_and_digest("abcde")),
            *((url, "missing segment") for url in ("gap", "no start", "no end")),
            ("length", "wrong total length"),
            ("digest", "wrong payload digest"),
            ("orphan", "no sound response"),
            ("cut", "record cut short"),
        ],
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_truncated_archive_returns_valid_records_and_an_error_row(
    spark, tmp_path, streamed
):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "a", "first"), (2, "b", LONG_HTML), (3, "c", LONG_HTML[:9000])],
    )
    write_archives(pages.coalesce(1), str(tmp_path / "out"))
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    truncated_path = tmp_path / "cut short.warc.gz"
    truncated_path.write_bytes(archive.read_bytes()[:-100])
    captures = read_archives(spark, str(truncated_path), streamed=streamed)
    # The file has already been read and must not be read again.
    truncated_path.write_bytes(b"")
    expected = [(1, 5, None), (2, len(LONG_HTML), None), (3, None, "archive cut short")]
    assert_rows(captures.select("page_id", "payload_bytes", "damage"), expected)
    assert collect_multiset(captures.select("archive")) == {
        (f"file:{truncated_path}",): 3
    }


def test_truncation_or_corrupt_byte_is_reported_and_isolated_to_one_member(monkeypatch):
    def read(data):
        records = list(decode_records(decompress_members(BytesIO(data))))
        valid_blocks = [
            record.block for record in records if DAMAGE not in record.fields
        ]
        return valid_blocks, len(records) - len(valid_blocks)

    monkeypatch.setattr(warc_format, "_READ_BYTES", 37)
    blocks = [LONG_HTML[n : n + 200].encode() for n in range(3)]
    first, second, third = (
        gzip.compress(encode_record({}, block), mtime=0) for block in blocks
    )
    assert read(first + second + third) == (blocks, 0)
    for pos in range(1, len(second)):
        assert read(first + second[:pos]) in [(blocks[:1], 1), (blocks[:2], 1)]
        flipped = second[:pos] + bytes([second[pos] ^ 0xFF]) + second[pos + 1 :]
        # Gzip header bytes 4-9 (MTIME, XFL, OS) are not checksummed and do not affect decoding.
        assert read(first + flipped + third) == (
            (blocks, 0) if 4 <= pos < 10 else (blocks[::2], 1)
        )


def test_page_archiving_plan_matches_python_reference(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").orderBy("page_id").collect()
    max_id_by_html = {page.html or "": page.page_id for page in pages}
    expected = [
        (
            p.page_id,
            *get_length_and_digest(p.html),
            *(["response"] if ref_id == p.page_id else ["revisit", ref_id]),
        )
        for p in pages
        for ref_id in [max_id_by_html[p.html or ""]]
    ]
    assert_rows(
        plans.plan_page_archiving(spark, small_dir).drop("url", "segments"), expected
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"-1\r\n", b"g\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    assert decode_response(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    with pytest.raises(CorruptRecordError):
        decode_response(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body)


@pytest.mark.parametrize("rows", [[], [(1, "u", "ab"), (2, "u", "ab")]])
def test_empty_table_and_small_payloads_produce_no_revisits(spark, tmp_path, rows):
    write_archives(
        table(spark, PAGE_SCHEMA, rows), str(tmp_path / "out"), min_revisit_bytes=3
    )
    record_types = read_archives(spark, str(tmp_path / "out")).select("record_type")
    assert_rows(record_types, [("response",)] * len(rows))


def test_skewed_payload_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    num_pages = 24_000
    path = tmp_path / "out"
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "64",
        "files.maxPartitionBytes": "1m",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    pages = session.range(num_pages, numPartitions=8).selectExpr(
        "id AS page_id",
        "md5(string(id)) AS url",
        "if(id % 3 = 0, 'gone', string(id DIV 3)) html",
    )
    write_archives(pages, str(path))
    archives = (gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz"))
    records_per_file = [archive.count(b"WARC-Type") for archive in archives]
    index_df = resolve_revisits(read_archives(session, str(path)))
    rows = collect_multiset(
        index_df.select(spark_partition_id().alias("task"), "refers_to", "url")
    )
    revisits_per_task = Counter(
        task for task, refers_to, _ in rows if refers_to == num_pages - 3
    )
    assert (
        sum(records_per_file) == num_pages
        and revisits_per_task.total() == num_pages // 3 - 1
    )
    assert max(*records_per_file, *revisits_per_task.values()) < num_pages / 6
