"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are sorted by id, concatenated and split into shards. Each shard consists of three
headerless files of little-endian integers:

- ``.bin``: token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``.idx``: 64-bit start offsets of the documents, followed by the end offset of the last one;
- ``.ids``: 64-bit document ids.

The Parquet table ``manifest`` has one row per shard with its base offsets: the number of documents
and tokens in all preceding shards. These are prefix sums over the shard totals, so tasks run
independently and each text is tokenized only once. Each row also holds the CRC-32 of the three
files. The manifest is written last and serves as the completion marker.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id
from tokenizers import Tokenizer

from ledgerloom.llm.batches import coalesce_batches, limit_arrow_batch_size
from ledgerloom.llm.bulk_encoding import BulkEncoder
from ledgerloom.llm.corpus import coalesce_empty, text_key
from ledgerloom.llm.task_files import resolve_filesystem, mmap_array, new_file
from ledgerloom.operators.ordered import add_running_aggregates, running_sum
from ledgerloom.scratch import Scratch
from ledgerloom.sources.folders import qualify_path, entries, create_directory

_TEXT_BYTES_AT_ONCE = 2**23
_TOKENS_AT_ONCE = 2**20
_OPEN_SHARDS = 64

_TOTALS = """shard long, documents long, tokens long, null_ids long, token_bytes long,
             checksums array<long>"""
_MANIFEST = f"{_TOTALS}, first_document long, first_token long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    specials_as_text: bool = True,
    shard_bytes: int = 48 * 2**20,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a new folder, appending ``end_id`` to each.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose contents are shipped to the executors.
    Special tokens in the text are treated as plain text unless ``specials_as_text`` is false. Each
    shard covers about ``shard_bytes`` of text, or less if needed to use all cores. Tasks write the
    files directly; see ``task_files`` for the supported paths.

    Null or empty text is encoded as just ``end_id``, and long texts are not truncated. Null ids
    sort first, ties on id are broken by a hash of the text, and duplicate rows are preserved. Empty
    input produces a manifest with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if not 0 <= end_id < 2**31 or shard_bytes < 1:
        raise ValueError(
            "end_id must be an unsigned integer of 31 bits, and shard_bytes positive"
        )
    if entries(spark, path):
        raise FileExistsError(f"{path} is not empty")
    create_directory(spark, path)
    write_partition = partial(
        _write_shard,
        folder=qualify_path(spark, path),
        new_encoder=partial(BulkEncoder, tokenizer.to_str(), specials_as_text),
        end_id=end_id,
        token_bytes=2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4,
    )
    text_df = docs.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    total_bytes = text_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_shards = max(
        ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    # Including the source partition id lets even exact duplicates spread across shards.
    sort_cols = ["doc_id", "text_key", "origin"]
    sorted_df = (
        text_df.withColumns({"text_key": text_key(), "origin": spark_partition_id()})
        .repartitionByRange(num_shards, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with Scratch(spark) as scratch, limit_arrow_batch_size(spark):
        totals_df = scratch.save(
            sorted_df.select("doc_id", "text").mapInArrow(write_partition, _TOTALS)
        )
        running_totals = {
            f"{name}_so_far": running_sum(col(name)) for name in ("documents", "tokens")
        }
        add_running_aggregates(totals_df, [], ["shard"], **running_totals).selectExpr(
            *totals_df.columns,
            "documents_so_far - documents AS first_document",
            "tokens_so_far - tokens AS first_token",
        ).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, and ``ids``.

    ``ids`` includes the end id and is an array, or little-endian int32 bytes if ``packed`` is set.
    The read fails if any file does not match its checksum.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    read_partition = partial(
        _read_shards, folder=qualify_path(spark, path), packed=packed
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(manifest.count() or 1, "shard").mapInArrow(
        read_partition, schema
    )


class TokenShard:
    """Memory-mapped ``tokens``, ``offsets`` and ``doc_ids`` arrays for one manifest entry.

    Array sizes are always validated. ``verify`` also validates checksums, which reads every page.
    """

    def __init__(self, folder: str, entry: Mapping, verify: bool = False):
        prefix = _shard_path_prefix(folder, entry["shard"])
        self.tokens = mmap_array(f"{prefix}.bin", f"<u{entry['token_bytes']}")
        self.offsets = mmap_array(f"{prefix}.idx", "<i8")
        self.doc_ids = mmap_array(f"{prefix}.ids", "<i8")
        doc_counts_match = (
            len(self.offsets) - 1 == len(self.doc_ids) == entry["documents"]
        )
        if not (
            doc_counts_match and self.offsets[-1] == len(self.tokens) == entry["tokens"]
        ):
            raise ValueError(f"the files of {prefix} do not match the manifest")
        arrays = self.tokens, self.offsets, self.doc_ids
        if verify and list(map(crc32, arrays)) != entry["checksums"]:
            raise ValueError(f"the files of {prefix} do not match their checksums")


class TokenFiles(Sequence):
    """Random-access reader for training, where item n holds the token ids of the n-th document.

    If ``verify`` is set, each shard's checksums are validated when it is opened. Open shards are
    excluded from pickling, so each worker process memory-maps the files itself.
    """

    def __init__(self, folder: str, verify: bool = False):
        fs, manifest_path = resolve_filesystem(f"{folder}/manifest")
        self._manifest = pq.read_table(manifest_path, filesystem=fs).sort_by("shard")
        self._folder = folder
        self._verify = verify
        self._open = {}
        self._documents, self._tokens = (
            np.r_[0, np.cumsum(self._manifest[name].to_numpy())]
            for name in ("documents", "tokens")
        )

    def __getstate__(self) -> dict:
        return {**vars(self), "_open": {}}

    def __len__(self) -> int:
        return int(self._documents[-1])

    def __getitem__(self, number: int) -> np.ndarray:
        shard, index = self._find(self._documents, range(len(self))[number])
        return shard.tokens[shard.offsets[index] : shard.offsets[index + 1]]

    def window(self, start: int, length: int) -> np.ndarray:
        """Return ``length`` token ids from global offset ``start``, across documents and shards."""
        if not 0 <= start <= start + length <= self._tokens[-1]:
            raise IndexError(f"the stream has {self._tokens[-1]} tokens")
        token_ids = np.empty(length, np.uint32)
        num_read = 0
        while num_read < length:
            shard, offset = self._find(self._tokens, start + num_read)
            chunk = shard.tokens[offset : offset + length - num_read]
            token_ids[num_read : num_read + len(chunk)] = chunk
            num_read += len(chunk)
        return token_ids

    def _find(self, base_offsets: np.ndarray, place: int) -> tuple[TokenShard, int]:
        shard_index = int(base_offsets.searchsorted(place, "right")) - 1
        if shard_index not in self._open:
            if len(self._open) == _OPEN_SHARDS:
                del self._open[next(iter(self._open))]
            (entry,) = self._manifest.slice(shard_index, 1).to_pylist()
            self._open[shard_index] = TokenShard(self._folder, entry, self._verify)
        return self._open[shard_index], place - base_offsets[shard_index]


def _shard_path_prefix(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07}"


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    new_encoder,
    end_id: int,
    token_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to its three shard files and yield the shard totals."""
    coalesced_batches = coalesce_batches(batches, _TEXT_BYTES_AT_ONCE)
    if (first_batch := next(coalesced_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = new_encoder()
    prefix = _shard_path_prefix(folder, shard)
    num_docs = 0
    num_tokens = 0
    num_null_ids = 0
    with (
        new_file(f"{prefix}.bin") as token_file,
        new_file(f"{prefix}.idx") as offset_file,
        new_file(f"{prefix}.ids") as id_file,
    ):
        offset_file.write(first_offset := np.zeros(1, "<u8"))
        checksums = [0, crc32(first_offset), 0]
        for batch in chain([first_batch], coalesced_batches):
            token_ids, end_offsets = encoder.encode(batch["text"])
            arrays = (
                np.insert(token_ids.astype(f"<u{token_bytes}"), end_offsets, end_id),
                (num_tokens + end_offsets + np.arange(1, len(batch) + 1)).astype("<u8"),
                batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
            )
            for file, array in zip((token_file, offset_file, id_file), arrays):
                file.write(array)
            checksums = list(map(crc32, arrays, checksums))
            num_docs += len(batch)
            num_tokens += len(token_ids) + len(batch)
            num_null_ids += batch["doc_id"].null_count
    totals = {
        "shard": shard,
        "documents": num_docs,
        "tokens": num_tokens,
        "null_ids": num_null_ids,
    }
    totals |= {"token_bytes": token_bytes, "checksums": checksums}
    yield pa.RecordBatch.from_pylist([totals])


def _read_shards(
    manifest: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = TokenShard(folder, entry, verify=True)
        split_points = (
            np.flatnonzero(np.diff(shard.offsets[:-1] // _TOKENS_AT_ONCE)) + 1
        )
        for doc_indices in np.split(np.arange(entry["documents"]), split_points):
            offsets = shard.offsets[doc_indices[0] : doc_indices[-1] + 2]
            token_ids = shard.tokens[offsets[0] : offsets[-1]].astype("<i4")
            batch_offsets = np.int32(offsets - offsets[0])
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(4 * batch_offsets),
                    pa.py_buffer(token_ids),
                ]
                ids_array = pa.Array.from_buffers(
                    pa.binary(), len(doc_indices), buffers
                )
            else:
                ids_array = pa.ListArray.from_arrays(batch_offsets, token_ids)
            doc_ids = pa.array(
                shard.doc_ids[doc_indices], mask=doc_indices < entry["null_ids"]
            )
            global_offsets = entry["first_token"] + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": global_offsets, "ids": ids_array}
            )
