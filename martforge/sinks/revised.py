"""Merge-on-read keyed tables that load small batches without a rewrite.

A batch's keys are spread across all hash buckets, so merging it would rewrite most of the table. It is appended to a
separate revisions table instead. Reads merge the two, and a regular job periodically compacts them into the base table.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martforge.functions.names import quoted_col
from martforge.operators import merge
from martforge.operators.compare import diff_rows
from martforge.operators.joins import is_key_non_null
from martforge.operators.merge import LoadMode
from martforge.operators.projection import cast_to_schema
from martforge.sinks.loads import read_candidate_rows
from martforge.sinks.table import PartitionLayout, StoredTable, TableVersion
from martforge.workspace import staging

_REVISION, _IS_ROW = "_revision", "_is_row"
_COMPACTED_THROUGH = "folded_through"


class MergeOnReadTable:
    """A base table at ``path`` with a sibling revisions table, compacted after every ``fold_after`` batches.

    A key's latest revision replaces all its earlier rows. With ``combine``, rows are aggregated instead: it receives
    the existing and appended rows for a set of keys and returns their aggregate. Batches may add new columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        buckets: int,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fold_after: int = 32,
    ):
        self.key = list(key)
        self.folded = StoredTable(spark, path, PartitionLayout.by_bucket(key, buckets))
        self.revisions = StoredTable(spark, f"{self.folded.path}_revisions")
        self._combine = combine
        self._fold_after = fold_after

    @property
    def notes(self) -> dict[str, Any]:
        """The merged commit metadata of all loads so far."""
        return {**self.folded.version().notes, **self.revisions.version().notes}

    def read(self) -> DataFrame:
        pending_df, base = self._versions()
        return self._overlay(self.folded.read(version=base), pending_df)

    def load(
        self, batch: DataFrame, mode: LoadMode, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically load a batch with unique keys. Unchanged rows are not written."""
        merge_fns = {
            LoadMode.APPEND: lambda existing_df, new_df, _: merge.append(
                existing_df, new_df
            ),
            LoadMode.IGNORE: lambda existing_df, new_df, key: merge.append(
                existing_df, merge.anti_join(new_df, existing_df, key)
            ),
            LoadMode.REPLACE: merge.replace,
            LoadMode.UPSERT: merge.upsert,
        }
        self._revise(batch, None, merge_fns[LoadMode(mode)], notes)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the keys in ``keys_df`` with ``df``, which may have any number of rows per key."""
        self._revise(
            df,
            keys_df,
            lambda existing_df, new_df, _: merge.append(
                existing_df.where("false"), new_df
            ),
        )

    def add(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows for ``combine`` to aggregate, without reading existing data."""
        combined_df = self._combine(df)
        if self.folded.is_loaded():
            self._append(combined_df.withColumn(_IS_ROW, lit(True)), notes)
        else:
            self.folded.write(combined_df, notes=notes)

    def fold(self) -> None:
        """Compact pending revisions into the affected buckets. Table contents are unchanged, even if interrupted."""
        revisions_version, (pending_df, base) = (
            self.revisions.version(),
            self._versions(),
        )
        if pending_df is not None:
            buckets = {
                row[0]
                for row in pending_df.selectExpr(base.layout.partition_sql)
                .distinct()
                .collect()
            }
            merged_df = self._overlay(self.folded.read(buckets, base), pending_df)
            self.folded.write(
                merged_df,
                buckets,
                base.widened(merged_df.schema),
                {_COMPACTED_THROUGH: revisions_version.number},
            )
            self.revisions.write(
                pending_df.where("false"),
                revisions_version.partitions,
                revisions_version,
            )

    def _versions(self) -> tuple[DataFrame | None, TableVersion]:
        """Return the uncompacted revisions, if any, and the base table version.

        The revisions version is read first so that a concurrent compaction cannot cause rows to be missed.
        """
        revisions_version = self.revisions.version()
        base = self.folded.version()
        if not revisions_version.number:
            return None, base
        return (
            self.revisions.read(version=revisions_version).where(
                col(_REVISION) > base.notes.get(_COMPACTED_THROUGH, 0)
            ),
            base,
        )

    def _overlay(self, base_df: DataFrame, pending_df: DataFrame | None) -> DataFrame:
        if pending_df is None:
            return base_df
        latest_revisions = pending_df.groupBy(*map(quoted_col, self.key)).agg(
            F.max(_REVISION).alias("_latest")
        )
        if self._combine:
            existing_df = base_df.join(latest_revisions, self.key, "left_semi")
            updated_df = self._combine(
                existing_df.unionByName(pending_df.drop(_REVISION, _IS_ROW))
            )
        else:
            is_current = col(_IS_ROW) & (
                col(_REVISION) == coalesce("_latest", _REVISION)
            )
            updated_df = (
                pending_df.join(latest_revisions, self.key, "left")
                .where(is_current)
                .drop(_REVISION, _IS_ROW, "_latest")
            )
        return merge.anti_join(base_df, pending_df, self.key).unionByName(
            updated_df, allowMissingColumns=True
        )

    def _revise(
        self,
        batch: DataFrame,
        keys_df: DataFrame | None,
        merge_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        pending_df, base = self._versions()
        if not base.number:
            self.folded.write(batch, base=base, notes=notes)
            return
        key_cols = list(map(quoted_col, self.key))
        with staging(self.folded.spark) as stage:
            batch = stage(cast_to_schema(batch, base.schema))
            keys_df = batch.select(*key_cols) if keys_df is None else stage(keys_df)
            candidate_df = self._overlay(
                read_candidate_rows(self.folded, keys_df, self.key, base), pending_df
            )
            existing_df = candidate_df.join(keys_df, self.key, "left_semi")
            existing_df = stage(
                existing_df.unionByName(batch.where("false"), allowMissingColumns=True)
            )
            merged_df = merge_fn(existing_df, batch, self.key)
            changed_keys = stage(
                diff_rows(existing_df, merged_df)
                .select(*key_cols)
                .where(is_key_non_null(self.key))
                .distinct()
            )
            changed_df = merged_df.join(
                changed_keys, self.key, "left_semi"
            ).unionByName(merged_df.where(~is_key_non_null(self.key)))
            # Also write a key-only marker for each changed key. It acts as a tombstone if the key has no rows left.
            revision_df = changed_df.withColumn(_IS_ROW, lit(True)).unionByName(
                changed_keys, allowMissingColumns=True
            )
            self._append(revision_df, notes)

    def _append(self, df: DataFrame, notes: Mapping[str, Any] | None) -> None:
        base = self.revisions.version()
        revision_df = df.withColumn(_REVISION, lit(base.number + 1))
        self.revisions.write(
            revision_df, base=base.widened(revision_df.schema), notes=notes
        )
        if sum(map(len, self.revisions.version().loads.values())) >= self._fold_after:
            self.fold()
