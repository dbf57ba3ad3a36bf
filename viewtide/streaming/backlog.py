"""Process a backlog in bounded micro-batches, with results independent of batch size.

Files arrive in arbitrary order, so the first file of a backlog may contain the end of the log. Advancing
the stream clock that far would make every other file late. Rows are therefore buffered until no unread
file can contain an earlier row. A backlog whose files are already ordered passes straight through.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from viewtide.schemas import Dataset
from viewtide.sources import files
from viewtide.sources.logs import read_files, list_dataset_files
from viewtide.sources.tables import Table


class OrderedSource(NamedTuple):
    """A streaming dataset and the integer ``position`` expression that orders its rows."""

    data_dir: str
    dataset: Dataset
    position: Column


class UnreadFiles:
    """Tracks source files that are not yet recorded in a stream's checkpoint.

    Files are listed once at construction; with ``keep_looking``, files added later are also tracked.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        sources: Sequence[OrderedSource],
        keep_looking: bool,
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._sources = sources
        self._listing = None if keep_looking else self._list()
        self._logs: set[str] = set()
        self._known: set[str] = set()
        self._least_positions: dict[str, int] = {}

    def least_position(self) -> int | None:
        """Return the minimum position of the unread rows, or None if there are none. Each file is scanned once."""
        self._forget_read_files()
        for source, paths in zip(self._sources, self._listing or self._list()):
            if new_paths := [
                path for path in paths if _normalize_path(path) not in self._known
            ]:
                by_file = read_files(self._spark, source.dataset, new_paths).groupBy(
                    "_metadata.file_path"
                )
                min_positions = by_file.agg(F.min(source.position)).collect()
                self._least_positions |= {
                    _normalize_path(path): position for path, position in min_positions
                }
                self._known.update(map(_normalize_path, new_paths))
        return min(self._least_positions.values(), default=None)

    def _list(self) -> list[list[str]]:
        return [
            list_dataset_files(self._spark, source.data_dir, source.dataset)
            for source in self._sources
        ]

    def _forget_read_files(self) -> None:
        for log_path in (
            set(files.glob_paths(self._spark, f"{self._checkpoint}/sources/*/[0-9]*"))
            - self._logs
        ):
            _, *entries = files.read_text(self._spark, log_path).splitlines()
            for path in (
                _normalize_path(json.loads(entry)["path"]) for entry in entries
            ):
                self._known.add(path)
                self._least_positions.pop(path, None)
            self._logs.add(log_path)


def release_ordered_rows(
    batch: DataFrame,
    batch_id: int,
    position: Column,
    buffer: Table,
    get_min_unread: Callable[[], int | None],
) -> DataFrame | None:
    """Return the new and buffered rows that precede all unread rows, and keep the rest in ``buffer``.

    Rows with a null position are never buffered. Returns None if there is nothing to process in this batch.
    """
    prev_frontier = buffer.note("frontier", before=batch_id)
    if (frontier := get_min_unread()) is None:
        buffer.replace(batch.limit(0), batch_id, frontier=None)
    else:
        frontier = frontier if prev_frontier is None else max(frontier, prev_frontier)
        pending = batch.filter(position >= frontier)
        buffer.append(
            pending,
            batch_id,
            lambda df: df.filter(position >= lit(prev_frontier)),
            frontier=frontier,
        )
    # Use the persisted frontier so that a retried batch emits the same rows.
    frontier = buffer.note("frontier")
    if prev_frontier is not None:
        batch = batch.unionByName(
            buffer.read(before=batch_id).filter(position >= prev_frontier)
        )
    if frontier is None:
        return batch
    ready = batch.filter(position.isNull() | (position < frontier))
    return None if batch_id and ready.isEmpty() else ready


def _normalize_path(address: str) -> str:
    return unquote(urlsplit(address).path)
