"""Parquet tables that remain readable during writes and after a failed write.

Each write goes to a new ``write=...`` subdirectory and is committed once its marker file exists, so
any Parquet reader sees a completed table as partitioned by a ``write`` column. Streaming jobs version
their commits by micro-batch, which makes retries idempotent: a batch that is already committed is
skipped. A table supports only one writer at a time.

Superseded commits are deleted if this process created them. Commits from earlier runs are never
deleted: they are moved to ``_outdated``, which readers ignore.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from viewtide.functions.time import HOUR, period_index, with_utc_ntz_timestamps
from viewtide.operators.changelog import DELETE_FLAG_COLUMN, latest_by_key
from viewtide.operators.lookup import lookup
from viewtide.sources import files
from viewtide.sources.workspace import create_scratch_dir

MARKER = "_COMMITTED"
NOTES = "_notes.json"
OUTDATED = "_outdated"
# Number of appended commits at the same compaction level that triggers a merge. After n appends, a
# table has O(log n) commit directories and each row has been rewritten O(log n) times.
COMPACT_AFTER = 16
# Hours this far apart share a partition, which bounds the partition count for any range of timestamps.
HOUR_SECTIONS = 8_192

Transform = Callable[[DataFrame], DataFrame]


class PartitionSpec(NamedTuple):
    """Partitions each write into ``name=value`` directories, with each file sorted by ``order``."""

    name: str
    value: Column
    order: Sequence[str] = ()

    def of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``. Their cardinality must be bounded."""
        return rows.agg(collect_set(self.value)).first()[0]


def by_hour(ts: Column | str) -> PartitionSpec:
    return PartitionSpec(
        "hour_section", pmod(period_index(ts, HOUR), lit(HOUR_SECTIONS))
    )


class _Commit(NamedTuple):
    """A commit directory covering versions ``since`` through ``version``, at compaction level ``folds``."""

    version: int
    folds: int
    since: int
    path: str


class Table:
    """A versioned table with atomic appends and overwrites.

    Passing ``before`` reads the snapshot preceding that version, so a micro-batch sees the same
    state on every retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, sections: PartitionSpec | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.sections = sections
        self._own_folders: dict[str, files.ManagedDirectory] = {}

    def exists(self, before: int | None = None) -> bool:
        return bool(self._live(before))

    def read(
        self, before: int | None = None, sections: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table, scanning only the partitions in ``sections`` if given."""
        return self._read(self._live(before), sections)

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows of the latest commit, ``version``, such as the output of a micro-batch."""
        return self._read(
            [
                commit
                for commit in self._writes()
                if (commit.version, commit.folds) == (version, 0)
            ]
        )

    def union(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the union of ``rows`` and the table's existing rows, if any."""
        return rows.unionByName(self.read(before)) if self.exists(before) else rows

    def note(self, name: str, before: int | None = None):
        """Return a metadata value from the latest commit, or None if it is absent."""
        active_commits = self._live(before)
        return (
            self._notes(active_commits[-1].path).get(name) if active_commits else None
        )

    def next_version(self) -> int:
        commits = self._writes()
        return commits[-1].version + 1 if commits else 0

    def replace(
        self, rows: DataFrame, version: int | None = None, **notes
    ) -> DataFrame:
        """Overwrite the table and return its rows. The previous snapshot is retained for retries until ``purge``."""
        version = self._commit(rows, version, replaces=True, notes=notes)
        self._retire(keep=self._live() + self._live(before=version))
        return self.read()

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table, purge superseded commits so that no reader sees them, and return its rows."""
        self._commit(rows, None, replaces=True, notes={})
        self.purge()
        return self.read()

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        compact: Transform | None = None,
        **notes,
    ) -> None:
        """Append ``rows``. ``compact`` reduces earlier commits during compaction and must preserve their semantics."""
        version = self._commit(rows, version, replaces=False, notes=notes)
        while len(commits := self._last_of_one_size(before=version)) >= max(
            COMPACT_AFTER, 2
        ):
            compacted = compact(self._read(commits)) if compact else self._read(commits)
            self._write(
                compacted,
                commits[-1].version,
                commits[0].folds + 1,
                commits[0].since,
                self._notes(commits[-1].path),
            )
            self._retire(keep=self._live())

    def purge(self) -> list[str]:
        """Clean up all superseded commits and return the directories from earlier runs under ``_outdated``."""
        self._retire(keep=self._live())
        return [
            f"{self.path}/{OUTDATED}/{name}"
            for name in files.list_directory(self.spark, f"{self.path}/{OUTDATED}")
        ]

    def _writes(self) -> list[_Commit]:
        names = [
            marker.split("/")[-2]
            for marker in files.glob_paths(self.spark, f"{self.path}/write=*/{MARKER}")
        ]
        return sorted(
            _Commit(
                *map(int, name.partition("=")[2].split("-")[:3]), f"{self.path}/{name}"
            )
            for name in names
        )

    def _live(self, before: int | None = None) -> list[_Commit]:
        """Return the non-superseded commits of the snapshot preceding version ``before``, oldest first."""
        active_commits = []
        for commit in reversed(self._writes()):
            if before is None or commit.version < before:
                active_commits.insert(0, commit)
                before = commit.since
        return active_commits

    def _last_of_one_size(self, before: int) -> list[_Commit]:
        active_commits = self._live(before)
        return list(
            takewhile(
                lambda commit: commit.folds == active_commits[-1].folds,
                reversed(active_commits),
            )
        )[::-1]

    def _read(
        self, commits: Sequence[_Commit], sections: Iterable[int] | None = None
    ) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        directories = [commit.path for commit in commits]
        schema = StructType.fromJson(self._notes(directories[-1])["schema"])
        if sections is not None:
            partition_names = {f"{self.sections.name}={value}" for value in sections}
            directories = [
                f"{path}/{name}"
                for path in directories
                for name in files.list_directory(self.spark, path)
                if name in partition_names
            ]
        return self._load(directories, schema)

    def _notes(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/{NOTES}"))

    def _commit(
        self, rows: DataFrame, version: int | None, replaces: bool, notes: dict
    ) -> int:
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            self._write(rows, version, 0, 0 if replaces else version, notes)
        return version

    def _write(
        self,
        rows: DataFrame,
        version: int,
        compaction_level: int,
        start_version: int,
        notes: dict,
    ) -> None:
        commit_dir = files.ManagedDirectory(
            self.spark,
            f"{self.path}/write={version:012d}-{compaction_level}-{start_version}-{uuid.uuid4().hex}",
        )
        self._own_folders[commit_dir.path] = commit_dir
        self._save(rows, commit_dir.path)
        files.write_text(
            self.spark,
            f"{commit_dir.path}/{NOTES}",
            json.dumps({**notes, "schema": rows.schema.jsonValue()}),
        )
        files.write_text(self.spark, f"{commit_dir.path}/{MARKER}", "")

    def _retire(self, keep: Iterable[_Commit]) -> None:
        retained_paths = {commit.path for commit in keep}
        for name in files.list_directory(self.spark, self.path):
            if (
                name.startswith("write=")
                and (path := f"{self.path}/{name}") not in retained_paths
            ):
                if path in self._own_folders:
                    self._own_folders.pop(path).remove()
                else:
                    self._set_aside(path)

    def _set_aside(self, path: str) -> None:
        files.make_directory(self.spark, f"{self.path}/{OUTDATED}")
        name = path.removeprefix(f"{self.path}/").replace("/", ",")
        files.move(self.spark, path, f"{self.path}/{OUTDATED}/{name}")

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write
        if self.sections:
            name, value, order = self.sections
            writer = (
                rows.withColumn(name, value)
                .sortWithinPartitions(name, *order)
                .write.partitionBy(name)
            )
        writer.mode("append").parquet(folder)

    def _load(self, directories: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *directories, recursiveFileLookup=True
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Changes are appended and deduplicated by key on read, so write cost depends on the size of the
    change, not of the table. Without ``order``, the last write wins. With ``order``, the row with
    the highest values in those columns wins, regardless of arrival order. Deletes are retained as
    tombstones so that an older row can't restore a deleted key.
    """

    def __init__(self, table: Table, keys: Sequence[str], order: Sequence[str] = ()):
        self.changelog = table
        self.keys = list(keys)
        self._order = list(order)

    def upsert(self, changes: DataFrame, version: int | None = None, **notes) -> None:
        """Upsert ``changes``. Rows where ``is_delete`` is true delete their key."""
        version = self.changelog.next_version() if version is None else version
        if DELETE_FLAG_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETE_FLAG_COLUMN, lit(False))
        if not self._order:
            changes = changes.withColumn("_version", lit(version).cast("long"))
        self.changelog.append(changes, version, compact=self._latest, **notes)

    def exists(self, before: int | None = None) -> bool:
        return self.changelog.exists(before)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among`` on a subset of the key columns.

        If the table is partitioned, ``among`` must determine the partition values, and only those
        partitions are scanned.
        """
        if among is None:
            changes = self.changelog.read(before)
        else:
            partitions = self.changelog.sections and self.changelog.sections.of(among)
            changes = lookup(
                self.changelog.read(before, partitions),
                among.distinct(),
                among.columns,
                "left_semi",
            )
        return (
            self._latest(changes)
            .filter(~col(DELETE_FLAG_COLUMN))
            .drop(DELETE_FLAG_COLUMN, "_version")
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return latest_by_key(changes, self.keys, self._order or ["_version"])


class OutputDirectory:
    """The directory for a job's tables. Defaults to a scratch directory that lasts until the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, sections: PartitionSpec | None = None) -> Table:
        return Table(self.spark, self.path(name), sections)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with a final result and return it. Timestamps are written as UTC ``TIMESTAMP_NTZ``."""
        return self.table(name).publish(with_utc_ntz_timestamps(rows))
