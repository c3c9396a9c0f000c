"""Log tables with small-batch appends, increasing IDs and a monthly archive."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import DATE, build_schema
from ledgerloom.sources.folders import read_small_file, rename, write_file
from ledgerloom.sources.tables import Partitioning, Table


class LogTable(Table):
    """A log table whose first column is its ID.

    The ID high-water mark is kept in a sidecar file, so appends neither list nor scan the log. The
    mark is never too low: whenever it could be, it is cleared and the next caller scans once.
    """

    @property
    def id_column(self) -> str:
        """The name of the ID column."""
        return self.schema.names[0]

    @property
    def archive(self) -> Table:
        """The table of archived entries, partitioned by ``archive_month``."""
        schema = build_schema(self.schema, archive_month=DATE)
        return Table(
            self.spark, f"{self.path}_archive", schema, Partitioning("archive_month")
        )

    def history(self) -> DataFrame:
        """Return live and archived entries; ``archive_month`` is null for live ones."""
        return self.read().unionByName(self.archive.read(), allowMissingColumns=True)

    def greatest(self, column: str) -> int:
        """Scan live and archived entries and return a column's maximum, or 0 if there is none."""
        if self.is_new() and self.archive.is_new():
            return 0
        return self.history().agg(F.max(column)).first()[0] or 0

    def last_id(self) -> int:
        """Return the highest ID ever stored, or 0 if there is none."""
        cached_id = read_small_file(self.spark, self._note)
        if cached_id.endswith("\n"):
            return int(cached_id)
        self._note_id(max_id := self.greatest(self.id_column))
        return max_id

    def append(self, df: DataFrame) -> None:
        """Invalidate the high-water mark and append any number of entries."""
        write_file(self.spark, self._note, b"")
        super().append(df)

    def append_few(self, entries: Sequence[Mapping]) -> None:
        """Atomically append a small batch of entries as one file, without running a Spark job."""
        self._note_id(
            max(self.last_id(), *(entry[self.id_column] for entry in entries))
        )
        buffer = pa.BufferOutputStream()
        file_name = f"entries-{uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(entries, to_arrow_schema(self.schema)), buffer
        )
        write_file(
            self.spark, f"{self.path}/_{file_name}", buffer.getvalue().to_pybytes()
        )
        rename(self.spark, f"{self.path}/_{file_name}", f"{self.path}/{file_name}")

    @property
    def _note(self) -> str:
        return f"{self.path}.last_id"

    def _note_id(self, max_id: int) -> None:
        write_file(self.spark, self._note, b"%d\n" % max_id)
