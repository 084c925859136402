"""Versioned Parquet tables with atomic commits.

Each write goes to a new versioned directory under the table path and is committed once Spark
writes its `_SUCCESS` marker. Readers therefore never see partial writes, interrupted writes are
ignored, and a table can be read during a write. Nothing is overwritten or deleted. Each table
supports only one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, equal_null, lit, row_number
from pyspark.sql.types import StructField, StructType

from jobtide.operators.joins import broadcast_if_small, build_key_filter
from jobtide.runtime import cached, estimate_size_bytes
from jobtide.schemas import BOOLEAN
from jobtide.sources import files
from jobtide.sources.buckets import (
    MARK_SUCCESS,
    bucket_count,
    read_bucketed,
    write_bucketed,
)

# Commit kinds: a full snapshot, a delta of changed rows, or a compacted snapshot. A delta with
# "since" in its directory name supersedes all deltas from that version up to its own.
_REPLACED = "replaced"
_CHANGED = "changed"
_COMPACTED = "compacted"
_FOLDER = re.compile(
    rf"(\d+)-({_REPLACED}|{_CHANGED}|{_COMPACTED})(?:-(\d+)buckets)?(?:-since(\d+))?-?(.*)"
)
_REMOVED = "_removed"


class Commit(NamedTuple):
    """Metadata for one table write. Writers can use `label` to record the input they processed."""

    version: int
    kind: str
    buckets: int
    since: int
    label: str
    path: str


class SnapshotTable:
    """A table in which each write is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table does not exist."""
        return next((commit.version for commit in self._history()), 0)

    @property
    def label(self) -> str:
        """The label of the latest commit."""
        return next((commit.label for commit in self._history()), "")

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.version > 0

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table, empty or with `rows`, if it does not already exist."""
        if not self.exists():
            self.replace(self.read() if rows is None else rows)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). A missing table reads as empty."""
        return self._scan(self._live(version), self.schema)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `rows`."""
        self._commit(rows.select(*self.schema.names), _REPLACED, label)

    def superseded(self) -> list[str]:
        """List older directories unused by the current version, for the caller to expire."""
        active = [commit.version for commit in self._live()]
        older = (
            commit
            for commit in self._folders()
            if commit.version < max(active, default=0)
        )
        return [commit.path for commit in older if commit.version not in active]

    def _folders(self) -> list[Commit]:
        matches = filter(
            None, map(_FOLDER.fullmatch, files.list_names(self.spark, self.path))
        )
        return [
            Commit(
                int(m[1]),
                m[2],
                int(m[3] or 0),
                int(m[4] or m[1]),
                m[5],
                f"{self.path}/{m[0]}",
            )
            for m in matches
        ]

    def _next_folder(self, *name_parts: str) -> str:
        version = 1 + max((commit.version for commit in self._folders()), default=0)
        return "-".join([f"{self.path}/{version:010d}", *filter(None, name_parts)])

    def _history(
        self, version: int | None = None, skip_folded: bool = False
    ) -> Iterator[Commit]:
        """Yield the completed commits up to `version`, newest first."""
        for commit in reversed(self._folders()):
            in_range = version is None or commit.version <= version
            if in_range and files.exists(self.spark, f"{commit.path}/_SUCCESS"):
                yield commit
                if skip_folded:
                    version = commit.since - 1

    def _live(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up `version`, oldest first."""
        commits = []
        for commit in self._history(version, skip_folded=True):
            commits.append(commit)
            if commit.kind != _CHANGED:
                break
        return commits[::-1]

    def _scan(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )
        return df if commits else df.limit(0)

    def _bytes(self, commits: Sequence[Commit]) -> int:
        return estimate_size_bytes(self._scan(commits, self.schema))

    def _to_fold(self, deltas: Sequence[Commit]) -> Sequence[Commit]:
        """Select deltas to merge, starting at the first no larger than all later ones combined.

        Each such merge at least doubles the size of a row's delta, limiting write amplification.
        If no delta qualifies, the last two are selected.
        """
        sizes = [self._bytes([delta]) for delta in deltas]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return deltas[next(start_indices, -2) :]

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        rows.write.options(**MARK_SUCCESS).parquet(self._next_folder(kind, label))


class AppendOnlyTable(SnapshotTable):
    """An append-only table that merges small commits once `fold_after` appends accumulate."""

    fold_after = 32

    def append(self, rows: DataFrame, label: str) -> None:
        """Append `rows`, unless there are none or the latest commit already has this label."""
        with cached(rows.select(*self.schema.names)) as new_rows:
            if new_rows.count() and label != self.label:
                self._commit(new_rows, _CHANGED, label)
        appends = [commit for commit in self._live() if commit.kind == _CHANGED]
        if len(appends) >= self.fold_after:
            to_merge = self._to_fold(appends)
            kind = f"{_CHANGED}-since{to_merge[0].since}"
            self._commit(self._scan(to_merge, self.schema), kind, self.label)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key. With `null_keys`, key matching is null-safe.

    An upsert writes only the affected rows as a delta, and readers take the latest row per key.
    Large tables are bucketed by key, so neither merging nor key lookups shuffle them, and files are
    sorted by key for data skipping. Once `compact_after` deltas accumulate, the small ones are
    merged. The whole table is rewritten only when the deltas exceed 25% of the base snapshot size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        null_keys: bool = False,
        compact_after: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.null_keys = null_keys
        self.compact_after = compact_after

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read like `SnapshotTable.read`, optionally filtering to the keys in `matching`.

        Keys in `matching` must be unique. It may contain just a prefix of the key columns.
        """
        commits = self._live(version)
        base, deltas = self._base(commits), self._changes(commits[1:])

        def add_hint(keys: DataFrame) -> DataFrame:
            # A shuffled hash join shuffles only the keys and avoids sorting the buckets.
            return keys.hint("shuffle_hash") if commits[0].buckets else keys

        if commits and matching is not None:
            lookup_keys = matching.select(
                *(name for name in self.key if name in matching.columns)
            )
            key_filter = None if self.null_keys else build_key_filter(lookup_keys)
            if key_filter is not None:
                base, deltas = base.filter(key_filter), [
                    df.filter(key_filter) for df in deltas
                ]
            if key_filter is None or len(lookup_keys.columns) > 1:
                lookup_keys = broadcast_if_small(lookup_keys)
                base = self._join_keys(base, add_hint(lookup_keys), "left_semi")
                deltas = [
                    self._join_keys(df, lookup_keys, "left_semi") for df in deltas
                ]
        if not deltas:
            return base
        unchanged_df = self._join_keys(
            base, add_hint(reduce(DataFrame.union, deltas)), "left_anti"
        )
        return unchanged_df.union(
            self._newest(deltas).filter(~col(_REMOVED)).drop(_REMOVED)
        )

    def upsert(
        self, rows: DataFrame, remove_if: Column | None = None, label: str = ""
    ) -> int:
        """Atomically upsert `rows` by key and return the input row count.

        Keys of rows matching `remove_if` are deleted instead. Empty input writes nothing.
        """
        is_deleted = lit(False) if remove_if is None else remove_if
        with cached(
            rows.select(*self.schema.names, is_deleted.alias(_REMOVED))
        ) as delta_df:
            row_count = delta_df.count()
            if not row_count:
                return 0
            if self.exists():
                self._commit(delta_df, _CHANGED, label)
            else:
                self.replace(delta_df.filter(~col(_REMOVED)), label)
        self._tidy()
        return row_count

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot, so that reads need no join."""
        if len(self._live()) > 1:
            self._commit(self.read(), _COMPACTED, self.label)

    def changed_keys(self, since: int, version: int | None = None) -> DataFrame | None:
        """Return distinct keys changed after version `since`, up to `version` (default: latest).

        Return None if the table was replaced in that range or required commits have been expired.
        """
        baseline = self._live(since)
        newer = list(
            takewhile(lambda commit: commit.version > since, self._history(version))
        )
        is_readable = (
            baseline and baseline[0].kind != _CHANGED and baseline[-1].version == since
        )
        if not is_readable or any(commit.kind == _REPLACED for commit in newer):
            return None
        retained = [
            commit
            for commit in self._folders()
            if commit.version >= baseline[0].version
        ]
        if len(retained) <= retained[-1].version - retained[0].version:
            return None
        deltas = [c for c in newer if c.kind == _CHANGED and c.since == c.version]
        return self._scan(deltas, self.schema).select(*self.key).distinct()

    def changed_rows(self, since: int, version: int) -> DataFrame:
        """Return the rows for `changed_keys` as of `version`, or all rows if the keys are unknown.

        Only deltas after `since` are read, unless they have been compacted with older rows.
        """
        commits = self._live(version)
        newer = [commit for commit in commits if commit.version > since]
        if not newer or any(
            commit.kind != _CHANGED or commit.since <= since for commit in newer
        ):
            return self.read(version, matching=self.changed_keys(since, version))
        # `_version` is a literal in each delta, so the optimizer prunes older deltas from the plan.
        deltas = [
            df.filter(col("_version") > since) for df in self._changes(commits[1:])
        ]
        return self._newest(deltas).filter(~col(_REMOVED)).drop(_REMOVED)

    def _base(self, active: Sequence[Commit]) -> DataFrame:
        if active and active[0].buckets:
            return read_bucketed(
                self.spark, active[0].path, self.schema, self.key, active[0].buckets
            )
        return self._scan(active[:1], self.schema)

    def _changes(self, commits: Sequence[Commit]) -> list[DataFrame]:
        schema = StructType([*self.schema, StructField(_REMOVED, BOOLEAN)])
        return [
            self._scan([c], schema).withColumn("_version", lit(c.version))
            for c in commits
        ]

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change record for each key."""
        merged_df = reduce(DataFrame.union, deltas)
        if len(deltas) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            merged_df = merged_df.withColumn("_age", row_num).filter(col("_age") == 1)
        return merged_df.select(*self.schema.names, _REMOVED)

    def _tidy(self) -> None:
        base, *deltas = self._live()
        at_delta_limit = len(deltas) >= self.compact_after
        if not at_delta_limit and not (
            deltas and bucket_count(self._scan(deltas, self.schema))
        ):
            return
        if 4 * self._bytes(deltas) > self._bytes([base]):
            self.compact()
        elif at_delta_limit:
            to_merge = self._to_fold(deltas)
            kind = f"{_CHANGED}-since{to_merge[0].since}"
            self._commit(self._newest(self._changes(to_merge)), kind, self.label)

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        # Spark cannot use bucketing for null-safe joins.
        buckets = (
            0 if kind.startswith(_CHANGED) or self.null_keys else bucket_count(rows)
        )
        if buckets:
            commit_path = self._next_folder(kind, f"{buckets}buckets", label)
            write_bucketed(rows, commit_path, self.key, buckets)
        else:
            super()._commit(rows.sortWithinPartitions(*self.key), kind, label)

    def _join_keys(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_columns = [name for name in self.key if name in keys.columns]
        if not self.null_keys:
            return rows.join(keys, join_columns, how).select(*rows.columns)
        join_conditions = [
            equal_null(f"rows.{name}", f"keys.{name}") for name in join_columns
        ]
        return rows.alias("rows").join(keys.alias("keys"), join_conditions, how)
