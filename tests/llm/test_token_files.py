"""Token files match the tokenizer's output for each full text, ordered by document ID."""

import os
import pickle
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerloom.llm import plans, token_files
from ledgerloom.llm.bulk_encoding import BulkEncoder
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.task_files import new_file
from ledgerloom.llm.token_files import TokenFiles, read_token_files, write_token_files
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

BYTE_LEVEL, WORD_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0\u2003\u3000'sé1à.я📄\0",
    "'ll",
    "t",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_path, texts, specials_as_text=True):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = specials_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("specials_as_text", [False, True])
def test_bulk_encoding_matches_full_text_encoding(specials_as_text):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = specials_as_text
    encoder = BulkEncoder(tokenizer.to_str(), specials_as_text)

    @settings(database=None, deadline=None, max_examples=400)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        ids, end_offsets = encoder.encode(
            pa.chunked_array([pa.array(["skipped ", *texts])[1:]])
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets)] == [*expected, []]

    assert_encodings_match()


@pytest.mark.parametrize(
    ("file", "end_id", "dtype"), [(BYTE_LEVEL, 0, "<u2"), (WORD_LEVEL, 70_000, "<u4")]
)
def test_edge_case_documents_round_trip(
    spark, tmp_path, monkeypatch, file, end_id, dtype
):
    monkeypatch.setattr(token_files, "_TOKENS_AT_ONCE", 50)
    rows = [*make_edge_case_documents(), (8, "a <|endoftext|>")]
    folder = tmp_path / "with space"
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    write_token_files(docs, str(folder), file, end_id)
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()

    encoded = reference_token_ids(file, [row[1] for row in rows])
    expected = Counter((row[0], *ids, end_id) for row, ids in zip(rows, encoded))
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [None] * 2 + sorted(
        r[0] for r in rows if r[0]
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    tokens = [token for row in actual for token in row.ids]
    shards = sorted(folder.glob("*.bin"))
    assert len(shards) > 1 and len(list(folder.iterdir())) == 3 * len(shards) + 1
    assert (
        np.concatenate([np.memmap(shard, dtype, "r") for shard in shards]).tolist()
        == tokens
    )
    doc_lengths = [
        np.diff(np.memmap(shard.with_suffix(".idx"), "<u8", "r")) for shard in shards
    ]
    assert np.concatenate(doc_lengths).tolist() == [len(row.ids) for row in actual]

    view = TokenFiles(str(folder))
    assert [ids.tolist() for ids in view] == [row.ids for row in actual]
    assert view.window(3, len(tokens) - 5).tolist() == tokens[3:-2]
    with pytest.raises(IndexError):
        view.window(1, len(tokens))


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    docs = spark.range(0, 6000, 1, 12).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "'a b' text"
    )
    write_token_files(docs, str(tmp_path), BYTE_LEVEL, 0, shard_bytes=9500)
    doc_counts = [
        row.documents
        for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(doc_counts) == 6000 and max(doc_counts) < 1000


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_LEVEL, 0)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == len(TokenFiles(str(tmp_path)))
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), BYTE_LEVEL, 0)


def test_detects_truncated_shard(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), BYTE_LEVEL, 0
    )
    # Deliberately truncate the shard.
    (shard,) = tmp_path.glob("*.bin")
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not match"):
        read_token_files(spark, str(tmp_path)).collect()


def test_detects_bit_flip_in_any_shard_file(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), BYTE_LEVEL, 0
    )
    assert len(files := sorted(tmp_path.glob("shard-*"))) == 3
    for file in files:
        # Deliberately corrupt the file by flipping one bit.
        original = file.read_bytes()
        file.write_bytes(bytes([original[0] ^ 1]) + original[1:])
        with pytest.raises(ValueError, match="checksums"):
            TokenFiles(str(tmp_path), verify=True).window(0, 1)
        with pytest.raises(PythonException, match="checksums"):
            read_token_files(spark, str(tmp_path)).collect()
        file.write_bytes(original)
    assert len(TokenFiles(str(tmp_path), verify=True)[0]) == 3


def test_view_is_pickled_without_token_data(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "word " * 50_000)]), str(tmp_path), BYTE_LEVEL, 0
    )
    view = TokenFiles(str(tmp_path))
    ids = view[0].tolist()
    assert (
        len(blob := pickle.dumps(view)) < len(ids) / 5
        and pickle.loads(blob)[0].tolist() == ids
    )


def test_failed_write_does_not_overwrite_committed_file(tmp_path):
    with new_file(str(tmp_path / "a.bin")) as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), new_file(str(tmp_path / "a.bin")) as file:
        file.write(b"ha")
        raise RuntimeError("executor lost")
    assert [path.read_bytes() for path in tmp_path.glob("*.bin")] == [b"whole"]


def test_token_export_plan_returns_expected_offsets_and_checksums(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect()
    expected, offset = [], 0
    for doc, ids in zip(
        docs, reference_token_ids(BYTE_LEVEL, [doc.text for doc in docs], False)
    ):
        expected.append(
            (doc.doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        offset += len(ids) + 1
    assert (
        sorted(map(tuple, plans.plan_token_export(spark, tiny_dir).collect()))
        == expected
    )
