"""A keyed Parquet table that a stream can update exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from tastegrid.operators.labels import union_with_label
from tastegrid.sources import files
from tastegrid.sources.tables import empty_table, write_table

# Above this many keys, a batch would read most of a table's Parquet pages even with a filter.
_MAX_IN_LIST_KEYS = 2000


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build an IN filter on the batch's values in a bigint column, or an always-true filter if there are too many.

    Predicate pushdown skips non-matching Parquet pages, so a small batch reads little of a table sorted by the column.
    """
    keys = (
        batch.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_KEYS + 1)
        .toArrow()[column]
        .to_pylist()
    )
    in_list = ", ".join(f"{key}L" for key in keys) or "NULL"
    return expr("true" if len(keys) > _MAX_IN_LIST_KEYS else f"{column} IN ({in_list})")


class _LogSegment(NamedTuple):
    """A snapshot (`whole`), one batch's delta (`changes`), or the compacted deltas since the snapshot (`folded`)."""

    batch_id: int
    kind: str


class ChangeLog:
    """A merge-on-read table: each batch writes only its changed rows, and readers take the latest row per key.

    Commits are atomic and idempotent, so replaying a batch after a restart is a no-op. Readers merge at most
    `compact_every` segments. At that limit the deltas are compacted into one segment, or into a new snapshot once they
    reach half the snapshot's size, which keeps write cost proportional to the changes. Segments are sorted by key.
    Rows that fail the SQL condition `live` are tombstones: they are hidden immediately and dropped on full compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        live: str = "true",
        compact_every: int = 16,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._keys = list(keys)
        self._live = live
        self._compact_every = compact_every
        self._own = files.OwnedFolders(spark)

    def _path(self, segment: _LogSegment) -> str:
        return f"{self._root}/{segment.batch_id:010d}-{segment.kind}"

    def _parts(self) -> list[_LogSegment]:
        parsed_names = (
            name.split("-")
            for name in files.list_complete_folders(self._spark, f"{self._root}/*")
        )
        return [_LogSegment(int(batch_id), kind) for batch_id, kind in parsed_names]

    @staticmethod
    def _in_force(segments: list[_LogSegment]) -> list[_LogSegment]:
        """Return the active segments: the latest snapshot, the latest compacted delta after it, and later deltas."""
        active_segments: list[_LogSegment] = []
        for segment in segments:
            active_segments = [
                *{
                    "whole": [],
                    "folded": active_segments[:1],
                    "changes": active_segments,
                }[segment.kind],
                segment,
            ]
        return active_segments

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        latest_row = max_by(struct(deltas[0].columns), "_age").alias("newest")
        return (
            union_with_label("_age", dict(enumerate(deltas)))
            .groupBy(self._keys)
            .agg(latest_row)
            .select("newest.*")
        )

    def _merged(self, tables: list[DataFrame]) -> DataFrame:
        snapshot, *deltas = tables
        if deltas:
            latest_changes = self._newest(deltas)
            snapshot = (
                snapshot.join(latest_changes, self._keys, "left_anti")
                .select(snapshot.columns)
                .union(latest_changes)
            )
        return snapshot.filter(self._live)

    def _tables(self, segments: list[_LogSegment]) -> list[DataFrame]:
        return [
            self._spark.read.schema(self._schema).parquet(self._path(segment))
            for segment in segments
        ]

    def has(self, batch_id: int) -> bool:
        return any(segment.batch_id >= batch_id for segment in self._parts())

    def read(self, before: int | None = None, keys: Column | str = "true") -> DataFrame:
        """Read the rows matching the key filter `keys`, as of the latest batch or just before batch `before`."""
        segments = self._in_force(
            [
                segment
                for segment in self._parts()
                if before is None or segment.batch_id < before
            ]
        )
        tables = [table.filter(keys) for table in self._tables(segments)]
        return (
            self._merged(tables) if segments else empty_table(self._spark, self._schema)
        )

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch's changed rows. `changes` must contain at most one row per key."""
        if self.has(batch_id):
            return
        active_segments = self._in_force(self._parts())
        changes = changes.to(StructType.fromDDL(self._schema))
        if not active_segments:
            self.replace(batch_id, changes.filter(self._live))
        elif len(active_segments) < self._compact_every:
            self._store(_LogSegment(batch_id, "changes"), changes)
        else:
            tables = [*self._tables(active_segments), changes]
            snapshot_bytes, *delta_bytes = (
                files.get_folder_size(self._spark, self._path(segment))
                for segment in active_segments
            )
            if 2 * sum(delta_bytes) < snapshot_bytes:
                self._store(_LogSegment(batch_id, "folded"), self._newest(tables[1:]))
            else:
                self.replace(
                    batch_id, self._merged(tables).repartitionByRange(*self._keys)
                )

    def replace(self, batch_id: int, table: DataFrame) -> None:
        """Write a full snapshot of the table as of `batch_id`."""
        if not self.has(batch_id):
            self._store(
                _LogSegment(batch_id, "whole"),
                table.to(StructType.fromDDL(self._schema)),
            )

    def _store(self, segment: _LogSegment, table: DataFrame) -> None:
        existing_segments = self._parts()
        write_table(
            table.sortWithinPartitions(self._keys), self._own.claim(self._path(segment))
        )
        files.mark_complete(self._spark, self._path(segment))
        if segment.kind != "changes":
            # Retain the previously active segments until the next compaction, as in-flight readers may still need them.
            for superseded in set(existing_segments) - set(
                self._in_force(existing_segments)
            ):
                self._own.release(self._path(superseded))
