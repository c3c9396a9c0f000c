"""Merge-on-read tables, updated by adding a small directory instead of rewriting data in place.

Each batch of rows is a *layer*. Readers union the layers and resolve them to the current rows, so
the cost of a write is proportional to its size. Layers are periodically compacted into a new base
directory, which supersedes them atomically. A crash at any point leaves a complete set of layers.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import BooleanType, StructType

from ledgerloom.operators.joins import split_by_bloom_filter
from ledgerloom.schemas import BIGINT, conform_to_schema, build_schema
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.folders import list_data_entries, locate
from ledgerloom.sources.tables import Partitioning, write_partitions

# The number of layers between two compactions.
COMPACT_EVERY = 64

# "layer=batch_7" holds batch 7; "layer=before_7" is the compacted base of all earlier batches.
_FOLDER = "layer"
_BATCH = "batch"
_BASE = "before"

Resolver = Callable[[DataFrame], DataFrame]


def latest_batch_resolver(keys: Sequence[str]) -> Resolver:
    """Return a resolver that keeps the rows of each key's latest batch, excluding tombstones."""

    def resolve(rows: DataFrame) -> DataFrame:
        keyed_df = rows.withColumn("_key", struct(*keys))
        latest_batch_df = keyed_df.groupBy("_key").agg(
            F.max("batch_id").alias("batch_id")
        )
        return keyed_df.filter("is_removal IS NULL").join(
            latest_batch_df, latest_batch_df.columns, "left_semi"
        )

    return resolve


def sparse_update_resolver(keys: Sequence[str]) -> Resolver:
    """Return a ``latest_batch_resolver`` variant for tables where most keys are in a single batch.

    The rows of those keys bypass the shuffle.
    """

    def resolve(rows: DataFrame) -> DataFrame:
        key_flags_df = rows.groupBy(*keys).agg(
            expr("min(batch_id) < max(batch_id) AS _several")
        )
        candidate_df, single_batch_df = split_by_bloom_filter(
            rows, key_flags_df.filter("_several").select(*keys)
        )
        latest_df = latest_batch_resolver(keys)(candidate_df).select(rows.columns)
        return single_batch_df.filter("is_removal IS NULL").union(latest_df)

    return resolve


class LayeredTable:
    """A merge-on-read table, optionally partitioned by period; every row stores its ``batch_id``.

    ``resolve`` reduces the union of the layers to the current rows, and must accept its own output
    as a layer. By default, all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Resolver | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning or Partitioning.whole()
        self._resolve = resolve or (lambda rows: rows)
        self._stored = build_schema(schema, batch_id=BIGINT, is_removal=BooleanType())
        self._own_folders: set[str] = set()

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return not list_data_entries(self.spark, self.path)

    def next_batch_id(self) -> int:
        """Return an ID greater than that of every stored batch."""
        layers = (
            layer
            for partition_dir in self._periods(None)
            for layer in self._layers(partition_dir)
        )
        return max((last_batch_id + 1 for _, last_batch_id in layers), default=0)

    def add(
        self,
        rows: DataFrame,
        batch_id: int,
        removed: DataFrame | None = None,
        watched: str | None = None,
    ) -> list[str | None]:
        """Write a batch, overwriting any previous write with the same ID.

        With ``latest_batch_resolver``, ``removed`` lists keys to tombstone: their existing rows are
        deleted even if the batch has no replacements. Returns the distinct values of the
        low-cardinality column ``watched``.
        """
        if removed is not None:
            tombstones_df = removed.withColumn("is_removal", lit(True))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(
            rows.withColumn("batch_id", lit(batch_id)), _BATCH, batch_id, watched
        )

    def read(
        self, partitions: Iterable | None = None, with_batch_id: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        partition_dirs = self._periods(partitions)
        current_df = self._resolve(
            self._stack(path for p in partition_dirs for path, _ in self._layers(p))
        )
        return current_df.selectExpr(*self.schema.names, *["batch_id"] * with_batch_id)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, filtering before the layers are resolved."""
        layers_df = self._stack(
            path for p in self._periods(None) for path, _ in self._layers(p)
        )
        matched_df = layers_df.join(keys_df, keys_df.columns, "left_semi")
        return self._resolve(matched_df).selectExpr(*self.schema.names)

    def batch(self, batch_id: int, partitions: Iterable) -> DataFrame:
        """Read the rows one batch added to the given partitions, unless it has been compacted."""
        layers = (
            layer
            for partition_dir in self._periods(partitions)
            for layer in self._layers(partition_dir)
        )
        return self._stack(
            path for path, _ in layers if path.endswith(f"{_BATCH}_{batch_id}")
        )

    def compact_if_due(self, batch_id: int) -> None:
        """Compact the table every ``COMPACT_EVERY`` batches. Call this before each batch."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(batch_id)

    def compact(self, before: int) -> None:
        """Compact the layers preceding batch ``before`` in each partition that has more than one.

        Superseded directories written by this instance are deleted. Those from earlier runs are
        left in place and ignored.
        """
        paths_by_partition = (
            [path for path, n in self._layers(p) if n < before]
            for p in self._periods(None)
        )
        paths_to_compact = {
            path for paths in paths_by_partition if len(paths) > 1 for path in paths
        }
        if paths_to_compact:
            current_df = self._resolve(self._stack(paths_to_compact))
            columns = [
                name for name in self._stored.names if name in current_df.columns
            ]
            self._write(current_df.select(columns), _BASE, before)
        for path in paths_to_compact & self._own_folders:
            fs, hadoop_path = locate(self.spark, path)
            fs.delete(hadoop_path, True)
        self._own_folders -= paths_to_compact

    def _periods(self, partitions: Iterable | None) -> set[str]:
        partition_dirs = set(list_data_entries(self.spark, self.path))
        if partitions is None:
            return partition_dirs
        return partition_dirs.intersection(map(self.partitioning.folder, partitions))

    def _layers(self, period: str) -> list[tuple[str, int]]:
        """Return ``(path, last batch ID)`` for a partition's latest base and each later batch."""
        layers_by_kind = {_BATCH: [], _BASE: []}
        for name in list_data_entries(self.spark, f"{self.path}/{period}"):
            kind, number = name.removeprefix(f"{_FOLDER}=").split("_")
            layers_by_kind[kind].append(
                (int(number) - (kind == _BASE), f"{self.path}/{period}/{name}")
            )
        layers = sorted(layers_by_kind[_BASE])[-1:]
        layers += [
            batch
            for batch in layers_by_kind[_BATCH]
            if not layers or batch[0] > layers[0][0]
        ]
        return [(path, last_batch_id) for last_batch_id, path in layers]

    def _stack(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := sorted(paths)):
            return create_small_dataframe(self.spark, [], self._stored)
        reader = self.spark.read.schema(self._stored).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def _write(
        self, rows: DataFrame, kind: str, number: int, watched: str | None = None
    ) -> list:
        layer_name = f"{kind}_{number}"
        partitioning = self.partitioning
        output_df = partitioning.laid_out(
            conform_to_schema(rows, self._stored)
        ).withColumn(_FOLDER, lit(layer_name))
        partition_columns = [partitioning.column, _FOLDER]
        stats_columns = [partitioning.column, *filter(None, [watched])]
        stats = write_partitions(
            output_df, self.path, partition_columns, "overwrite", stats_columns
        )
        self._own_folders |= {
            f"{self.path}/{partitioning.folder(p)}/{_FOLDER}={layer_name}"
            for p in stats[0]
        }
        return list(stats[-1])
