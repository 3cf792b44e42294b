"""Keyed merge-on-read tables on plain Parquet, whose upsert cost scales with the batch rather than the table.

Each batch is appended as a separate generation. Readers merge the keys found in those batches and pass all other rows
through. The table is compacted once the batches reach the size of the last compacted snapshot, so each row is rewritten
a constant number of times on average. Snapshots are globally sorted, so a lookup skips most of their files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.types import StructType

from lakeconform.operators.ranges import any_of, covering_ranges, filter_by_keys
from lakeconform.runtime import union_all
from lakeconform.sources.files import Folder
from lakeconform.sources.generations import Generation, GenerationStore

# Compact at this many batches regardless of their size, to limit the number of directories a read opens.
MAX_UNMERGED_BATCHES = 500
# Broadcast the keys of the unmerged batches if the batches' total file size is at most this.
MAX_BROADCAST_BYTES = 16 << 20

type Transform = Callable[[DataFrame], DataFrame]


class UpsertTable:
    """A table with one row per ``key``, sorted by the key columns in ``sorted_by`` (default: the full key).

    ``merge`` reduces rows with the table's schema to one per key. Its result must not depend on how rows are
    grouped into batches. A table without a key is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Transform,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._key = list(key)
        self._order = list(sorted_by or key)
        self._merge = merge
        self._batches = GenerationStore(spark, f"{path}/batches", schema)
        self._merged = GenerationStore(spark, f"{path}/merged", schema)

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return max((batch.number for batch in self._batches.committed()), default=-1)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, *, unique: bool = False
    ) -> None:
        """Upsert ``rows`` as ``batch_id`` (default: the next ID). IDs up to the latest commit are skipped as replays.

        Set ``unique`` to avoid a shuffle when there is already only one row per key.
        """
        last_id = self.last_batch()
        new_id = last_id + 1 if batch_id is None else batch_id
        if new_id <= last_id:
            return
        self._batches.commit(
            self._batches.stage(rows if unique else self._merge(rows), new_id)
        )
        compacted, batches = self._parts(new_id)
        size_threshold_reached = len(compacted) + len(batches) > 2 and _size(
            batches
        ) >= _size(compacted)
        if size_threshold_reached or len(batches) >= MAX_UNMERGED_BATCHES:
            table_df = self.read()
            compacted_df = (
                table_df.orderBy(*self._order)
                if self._order
                else table_df.hint("rebalance")
            )
            self._merged.commit(self._merged.stage(compacted_df, new_id))

    def read(
        self, *, through: int | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch ``through`` (inclusive).

        ``only`` filters rows by their key columns. It is applied before the merge, so other keys are never shuffled.
        """
        compacted, batches = self._parts(
            self.last_batch() if through is None else through
        )
        delta_batches = batches if compacted else batches[1:]
        base_df = (
            self._merged.read(compacted)
            if compacted
            else self._batches.read(batches[:1])
        )
        if not delta_batches:
            return (
                only(base_df).select(*base_df.columns)
                if only and (compacted or batches)
                else base_df
            )
        changes_df = self._batches.read(delta_batches)
        if only:
            return self._merge(
                only(base_df.unionByName(changes_df)).select(*base_df.columns)
            ).select(*base_df.columns)
        if not self._key:
            return base_df.unionByName(changes_df)
        affected_df, unaffected_df = self._split(
            base_df, changes_df, is_small=_size(delta_batches) <= MAX_BROADCAST_BYTES
        )
        return unaffected_df.unionByName(
            self._merge(affected_df.unionByName(changes_df)).select(*base_df.columns)
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single batch, merged within that batch only."""
        return self._batches.read(
            [batch for batch in self._batches.committed() if batch.number == batch_id]
        )

    def lookup(self, keys_df: DataFrame, *, through: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, which holds some or all of the table's key columns.

        Range filters on the first column are pushed down to the scan, so put the table's leading sort column first.
        """
        return self.read(
            through=through, only=lambda rows: filter_by_keys(rows, keys_df)
        )

    def changes(self, batch_id: int, sign: str = "sign") -> DataFrame:
        """Return the changelog for a batch's keys: before images with ``sign`` -1 and after images with ``sign`` 1."""
        batch_df = self.batch(batch_id)
        if not any(self._parts(batch_id - 1)):
            return batch_df.withColumn(sign, lit(1))
        before_df = self.lookup(batch_df.select(*self._key), through=batch_id - 1)
        after_df = self._merge(before_df.unionByName(batch_df))
        return union_all(
            [before_df.withColumn(sign, lit(-1)), after_df.withColumn(sign, lit(1))]
        )

    def superseded(self) -> list[str]:
        """List the paths that can be expired because neither readers nor a replay of the latest batch need them."""
        return [f"{store.folder.path}/{name}" for store, name in self._superseded()]

    def discard_superseded(self) -> None:
        """Delete the ``superseded`` paths written by this instance. Queries planned against them will fail."""
        for store, name in self._superseded():
            store.folder.discard(name)

    def _superseded(self) -> list[tuple[GenerationStore, str]]:
        compacted, _ = self._parts(self.last_batch() - 1)
        last_compacted_id = compacted[0].number if compacted else -1
        cutoffs = (
            (self._merged, last_compacted_id),
            (self._batches, last_compacted_id + 1),
        )
        return [
            (store, name)
            for store, cutoff in cutoffs
            for name in store.names_below(cutoff)
        ]

    def _split(
        self, base_df: DataFrame, changes_df: DataFrame, *, is_small: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``base_df`` into the rows that ``changes_df`` may affect and the rest, without shuffling either."""
        if is_small:
            key = struct(*self._key)
            changed_keys_df = broadcast(changes_df.select(key.alias("_changed")))
            return tuple(
                base_df.join(changed_keys_df, key == col("_changed"), how)
                for how in ("left_semi", "left_anti")
            )
        sort_col = col(self._order[0])
        ranges = covering_ranges(changes_df, self._order[0])
        maybe_affected = any_of(
            [sort_col.isNull(), *(sort_col.between(low, high) for low, high in ranges)]
        )
        return base_df.filter(maybe_affected), base_df.filter(~maybe_affected)

    def _parts(self, through: int) -> tuple[list[Generation], list[Generation]]:
        """Return the latest compacted snapshot, if any, and the batches after it, as of batch ``through``."""
        compacted = [
            snapshot
            for snapshot in self._merged.committed()
            if snapshot.number <= through
        ][-1:]
        last_compacted_id = compacted[0].number if compacted else -1
        return compacted, [
            batch
            for batch in self._batches.committed()
            if last_compacted_id < batch.number <= through
        ]


def create_totals_table(
    spark: SparkSession,
    path: str,
    key_schema: str,
    measures: Sequence[str],
    sorted_by: Sequence[str] = (),
) -> UpsertTable:
    """Create a table that sums signed integer deltas per key. Keys whose totals are all zero are dropped."""
    key = StructType.fromDDL(key_schema).names

    def sum_measures(rows: DataFrame) -> DataFrame:
        totals_df = rows.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return totals_df.filter(any_of([col(name) != 0 for name in measures]))

    schema = ", ".join([key_schema, *(f"{name} bigint" for name in measures)])
    return UpsertTable(spark, path, schema, key, sum_measures, sorted_by)


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the paths that a retention job can expire, for all upsert tables under ``path``."""
    names = Folder(spark, path).names()
    if "batches" in names:
        return UpsertTable(
            spark, path, schema="", key=(), merge=lambda rows: rows
        ).superseded()
    subdirs = (
        name for name in names if name.isidentifier() and not name.startswith("_")
    )
    return [
        stale_path
        for name in subdirs
        for stale_path in list_superseded_paths(spark, f"{path.rstrip('/')}/{name}")
    ]


def _size(generations: Sequence[Generation]) -> int:
    return sum(generation.size for generation in generations)
