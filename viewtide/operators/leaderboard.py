"""Replay a live leaderboard view by view, in parallel.

A large ranking is split into chunks by arrival order. Each chunk is initialized with the totals of
the pages it updates and of the top inactive pages, since no others can affect its top k.
Running totals are computed in the JVM, and only views that may affect the top k are replayed.
"""

import bisect
import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from viewtide.operators.lookup import lookup
from viewtide.operators.ordered import CHUNK, IS_CUT, OrderedGroups
from viewtide.operators.ranking import DEPTH, NO_FLOOR, view_time_order, top_k
from viewtide.schemas import ARRIVAL_ORDER, LOG_POSITION

RANK_CHANGE_SCHEMA = pa.schema({"old_rank": pa.int32(), "new_rank": pa.int32()})
# The lower bound used for pruning needs one running maximum per rank, which isn't worth it beyond this depth.
MAX_FLOORED_DEPTH = 50


def compute_rank_updates(
    views: DataFrame, group_cols: Sequence[str], depth: int = DEPTH
) -> DataFrame:
    """Return the views that move their page into, within or out of their group's top k.

    ``views`` must be deduplicated, and is read several times.
    """
    ordered_groups = OrderedGroups(views, group_cols, ARRIVAL_ORDER)
    df = ordered_groups.chunked()
    if ordered_groups.last_chunk:
        # Initial totals have a null log position, so they sort before their chunk's views.
        initial_totals = _get_chunk_initial_totals(
            df.where(IS_CUT), group_cols, ordered_groups.last_chunk, depth
        )
        df = df.unionByName(initial_totals, allowMissingColumns=True)
    df = get_top_k_candidate_updates(df, [*group_cols, CHUNK], depth)
    schema = StructType(df.schema.fields + from_arrow_schema(RANK_CHANGE_SCHEMA).fields)
    rank_changes = df.mapInArrow(
        lambda batches: _replay_updates(batches, depth), schema
    )
    return rank_changes.select(
        *LOG_POSITION, *group_cols, "pageid", "totalviewtime", *RANK_CHANGE_SCHEMA.names
    )


def get_top_k_candidate_updates(
    views: DataFrame, chunk_cols: Sequence[str], depth: int
) -> DataFrame:
    """Return the views that may affect their chunk's top k, in order, with each page's running ``totalviewtime``.

    Pages are hashed into ``depth`` buckets. Once every bucket has a page whose total will never again fall
    below some lower bound, a page that is below it both before and after a view can't be in the top k.
    """
    page_window = Window.partitionBy(*chunk_cols, "pageid")
    chunk_window = Window.partitionBy(*chunk_cols).orderBy(*ARRIVAL_ORDER)
    total = coalesce("totalviewtime", lit(NO_FLOOR))
    running_totals = (
        views.repartition(*chunk_cols)
        .withColumn(
            "totalviewtime", F.sum("viewtime").over(page_window.orderBy(*ARRIVAL_ORDER))
        )
        .withColumn(
            "_reach",
            greatest(total, lag(total).over(page_window.orderBy(*ARRIVAL_ORDER))),
        )
        .withColumn(
            "_secured",
            F.min(total).over(page_window.orderBy(*map(desc, ARRIVAL_ORDER))),
        )
    )
    lower_bound = lit(NO_FLOOR)
    if depth <= MAX_FLOORED_DEPTH:
        bucket = pmod(F.hash("pageid"), lit(depth))
        prior_rows = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        bucket_bounds = [
            F.max(when(bucket == i, F.col("_secured"))).over(prior_rows)
            for i in range(depth)
        ]
        lower_bound = array_min(
            array(*[coalesce(bound, lower_bound) for bound in bucket_bounds])
        )
    return (
        running_totals.withColumns(
            {"opens_chunk": row_number().over(chunk_window) == 1, "_floor": lower_bound}
        )
        .where(F.col("_reach") >= F.col("_floor"))
        .sortWithinPartitions(*chunk_cols, *ARRIVAL_ORDER)
        .select(*chunk_cols, *LOG_POSITION, "pageid", "totalviewtime", "opens_chunk")
    )


def _get_chunk_initial_totals(
    chunked: DataFrame, group_cols: Sequence[str], last_chunk: int, depth: int
) -> DataFrame:
    """Return the ``viewtime`` accumulated before each chunk, for the pages it updates and the top inactive pages.

    A page can be inactive for a range of chunks. To avoid replicating it to each, the range is decomposed
    into aligned blocks of 1, 2, 4... chunks, and only a block's top k pages are replicated to its chunks.
    """
    page_window = Window.partitionBy(*group_cols, "pageid").orderBy(CHUNK)
    page_totals = (
        chunked.groupBy(*group_cols, "pageid", CHUNK)
        .agg(F.sum("viewtime").alias("viewtime"))
        .withColumns(
            {
                "totalviewtime": F.sum("viewtime").over(page_window),
                "next_visit": lead(CHUNK).over(page_window),
            }
        )
    )
    group_ends = chunked.groupBy(*group_cols).agg((F.max(CHUNK) + 1).alias("end"))
    low = expr(f"shiftright({CHUNK}, level) + 1")
    high = expr("shiftright(coalesce(next_visit, end), level)")
    boundary_blocks = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    blocks = (
        lookup(page_totals, group_ends, group_cols)
        .withColumn("level", explode(lit(list(range(last_chunk.bit_length())))))
        .where(low < high)
        .select(
            *group_cols,
            "level",
            explode(boundary_blocks).alias("block"),
            "pageid",
            "totalviewtime",
        )
    )
    chunk_ids = explode(
        expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
    )
    inactive = top_k(
        blocks, [*group_cols, "level", "block"], view_time_order(), depth
    ).withColumn(CHUNK, chunk_ids)
    active = page_totals.where(isnotnull("next_visit")).withColumn(
        CHUNK, F.col("next_visit")
    )
    columns = [*group_cols, CHUNK, "pageid", F.col("totalviewtime").alias("viewtime")]
    return inactive.select(*columns).union(active.select(*columns))


class _Leaderboard:
    """A sorted top-k list, backed by a heap of the remaining pages to promote when a top page's total drops."""

    def __init__(self, depth: int):
        self._depth = depth
        self._top = []
        self._rest = []
        self._entries = {}

    def move(
        self, page: str | None, total: int | None
    ) -> tuple[int | None, int | None]:
        """Update a page's total and return its old and new rank, each None if outside the top k."""
        top = self._top
        heap = self._rest
        old_entry = self._entries.get(page)
        old_rank = old_entry and self._rank(old_entry)
        if old_rank:
            del top[old_rank - 1]
        new_entry = self._entries[page] = (
            total is None,
            -(total or 0),
            page is not None,
            page,
            total,
        )
        heapq.heappush(heap, new_entry)
        while heap and (len(top) < self._depth or heap[0] < top[-1]):
            candidate = heapq.heappop(heap)
            if self._entries[candidate[-2]] is candidate:
                bisect.insort(top, candidate)
            if len(top) > self._depth:
                heapq.heappush(heap, top.pop())
        return old_rank, self._rank(new_entry)

    def _rank(self, entry: tuple) -> int | None:
        return self._top.index(entry) + 1 if entry <= self._top[-1] else None


def _replay_updates(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch["opens_chunk"],
            batch["log_offset"].is_valid(),
            batch["pageid"],
            batch["totalviewtime"],
        )
        changes = {}
        for index, (is_chunk_start, is_view, page, total) in enumerate(
            zip(*[col.to_pylist() for col in columns])
        ):
            if is_chunk_start:
                leaderboard = _Leaderboard(depth)
            old_rank, new_rank = leaderboard.move(page, total)
            if is_view and old_rank != new_rank:
                changes[index] = old_rank, new_rank
        if changes:
            ranks = pa.record_batch(list(zip(*changes.values())), RANK_CHANGE_SCHEMA)
            yield pa.record_batch(
                batch.take(list(changes)).columns + ranks.columns,
                batch.schema.names + RANK_CHANGE_SCHEMA.names,
            )
