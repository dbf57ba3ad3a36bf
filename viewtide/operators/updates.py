"""Compute changelogs of windowed totals, including every intermediate value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from viewtide.operators.lookup import HotKeys
from viewtide.operators.ordered import (
    IS_CUT,
    OrderedGroups,
    add_non_null,
    prefix_bit_or,
    prefix_sum,
)
from viewtide.operators.profiles import enrich_views
from viewtide.operators.sizes import compute_task_count
from viewtide.operators.windows import SPAN_COLUMNS, WindowBlocks, Windows, clip_spans
from viewtide.schemas import ARRIVAL_ORDER, LOG_POSITION
from viewtide.sources.workspace import materialize

VIEWER_KEY = ("gender", "pageid", "userid")
STRIP_PAGE = ("_strip", "gender", "pageid")
STRIP_VIEWER = ("_strip", *VIEWER_KEY)
# Bitmask of the slots where the row's user is new to the page. ``_seen`` marks slots that already count the user.
NEW_USER_SLOT_MASK = "if(userid IS NULL, 0, _used & ~coalesce(_seen, 0))"


def compute_running_totals(
    views: DataFrame, users: DataFrame, windows: Windows
) -> DataFrame:
    """Return one row per view and window, with running totals by gender and page in arrival order.

    Redelivered views are deduplicated. A first scan over each user's views of a page flags the
    windows where the user is new, which turns the distinct count into a running sum as well.
    Both scans share one shuffle, unless a page has too many views in a window block for one task.
    """
    blocks = WindowBlocks(windows)
    enriched = enrich_views(
        views.select(*ARRIVAL_ORDER, "ts", "userid", "pageid", "viewtime"), users
    )
    block_rows = blocks.enter(materialize(windows.span(enriched).drop("ts")))
    increments = (
        blocks.spread("viewtime")
        | _unpack_bitmask(blocks, "_used")
        | _unpack_bitmask(blocks, "_new")
    )

    page_groups = OrderedGroups(block_rows, STRIP_PAGE, ARRIVAL_ORDER)
    regular_rows, hot_rows = (
        page_groups.chunked()
        .filter(col(IS_CUT) == is_chunked)
        .select(*block_rows.columns)
        for is_chunked in (False, True)
    )
    prefix_sums = _compute_prefix_sums_by_page(
        regular_rows.repartition(compute_task_count(block_rows), *STRIP_PAGE),
        increments,
    )
    if page_groups.last_chunk:
        prefix_sums = prefix_sums.unionByName(
            _compute_prefix_sums_chunked(materialize(hot_rows), increments)
        )
    return blocks.leave(prefix_sums).select(
        "window_start",
        *LOG_POSITION,
        "gender",
        "pageid",
        add_non_null(blocks.pick("_used"), lit(1)).alias("version"),
        add_non_null(blocks.pick("viewtime"), col("viewtime")).alias("totalviewtime"),
        add_non_null(blocks.pick("_new"), bit_get("_new", "_slot"))
        .cast("int")
        .alias("usercount"),
        blocks.pick("viewtime").alias("old_totalviewtime"),
    )


def _compute_prefix_sums_by_page(
    df: DataFrame, increments: Mapping[str, str]
) -> DataFrame:
    """Deduplicate and sum ``increments`` over preceding views. Expects input partitioned by window block and page."""
    position = struct(*ARRIVAL_ORDER)
    preceding_frame = (Window.unboundedPreceding, -1)
    viewer_window, page_window = (
        Window.partitionBy("_hash", *keys).orderBy(*ARRIVAL_ORDER)
        for keys in (STRIP_VIEWER, STRIP_PAGE)
    )
    flag_columns = {
        "_seen": bit_or("_used").over(viewer_window.rowsBetween(*preceding_frame)),
        "_is_copy": lag(position).over(viewer_window).eqNullSafe(position),
    }
    deduplicated = (
        _with_sort_hash(df, STRIP_VIEWER)
        .withColumns(flag_columns)
        .filter(~col("_is_copy"))
    )
    updates = _with_sort_hash(
        deduplicated.withColumn("_new", F.expr(NEW_USER_SLOT_MASK)).drop(
            "userid", *flag_columns
        ),
        STRIP_PAGE,
    )
    # Sort explicitly; otherwise Spark would add all the increment columns first and sort wider rows.
    updates = updates.sortWithinPartitions("_hash", *STRIP_PAGE, *ARRIVAL_ORDER)
    sums = {
        name: F.sum(F.expr(expr)).over(page_window.rowsBetween(*preceding_frame))
        for name, expr in increments.items()
    }
    return updates.withColumns(sums).drop("_hash")


def _compute_prefix_sums_chunked(
    df: DataFrame, increments: Mapping[str, str]
) -> DataFrame:
    """Deduplicate and compute prefix sums for arbitrarily skewed pages and users, at the cost of a shuffle per scan."""
    viewer_groups = OrderedGroups(df, STRIP_VIEWER, ARRIVAL_ORDER)
    deduplicated = viewer_groups.preceding(
        {"_seen": prefix_bit_or(col("_used"))}, drop_copies=True
    )
    updates = materialize(
        deduplicated.withColumn("_new", F.expr(NEW_USER_SLOT_MASK)).drop(
            "userid", "_seen"
        )
    )
    sums = {name: prefix_sum(F.expr(expr)) for name, expr in increments.items()}
    return OrderedGroups(updates, STRIP_PAGE, ARRIVAL_ORDER).preceding(sums)


def per_viewer(spanned: DataFrame, *keys: str) -> DataFrame:
    """Sum ``viewtime`` by span, gender, page, user and ``keys``."""
    return spanned.groupBy(*SPAN_COLUMNS, *VIEWER_KEY, *keys).agg(
        F.sum("viewtime").alias("viewtime")
    )


def clip_to_first_seen_windows(
    viewers: DataFrame, previous_viewers: DataFrame | None
) -> DataFrame:
    """Clip the spans of distinct ``viewers`` to the windows where the user is new to the page.

    ``previous_viewers`` holds the unclipped spans that were already counted. Even a very active user
    has at most one row per hop.
    """
    df = _with_sort_hash(
        viewers.filter(isnotnull("userid")).select(
            *SPAN_COLUMNS, *VIEWER_KEY, lit(True).alias("_is_new")
        ),
        VIEWER_KEY,
    )
    if previous_viewers is not None:
        # Hash collisions also pass the semi join, but only form groups with no new rows.
        returning_viewers = _with_sort_hash(previous_viewers, VIEWER_KEY).join(
            df.select("_hash").hint("merge"), "_hash", "left_semi"
        )
        df = df.unionByName(returning_viewers.withColumn("_is_new", lit(False)))
    descending_window = Window.partitionBy("_hash", *VIEWER_KEY).orderBy(
        *map(desc, [*SPAN_COLUMNS, "_is_new"])
    )
    later_spans_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    bounds = {
        "_from": lead("last_window").over(descending_window) + 1,
        "_until": F.min(when(~col("_is_new"), col("first_window"))).over(
            later_spans_window
        )
        - 1,
    }
    return clip_spans(
        df.withColumns(bounds).filter("_is_new"), col("_from"), col("_until")
    ).select(*SPAN_COLUMNS, *VIEWER_KEY)


def compute_totals_changelog(
    previous_viewers: DataFrame,
    new_views: DataFrame,
    windows: Windows,
    step_column: str,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return the new or changed totals, with their old values, after each step in ``step_column``.

    ``new_views`` must have span columns, and ``previous_viewers`` holds the ``per_viewer`` rows already counted.
    Views are shuffled once, by page and window block, and the remaining work runs within each partition.
    Hot pages are instead aggregated in stages, down to one row per step. If ``new_views`` is expensive
    to compute, pass its source ``log``, with span columns, to use for hot page detection.
    """
    blocks = WindowBlocks(windows)

    def union_with_previous(views: DataFrame, *columns: str) -> DataFrame:
        return blocks.enter(
            views.select(*SPAN_COLUMNS, *columns).unionByName(
                previous_viewers, allowMissingColumns=True
            )
        )

    page_keys = union_with_previous(
        new_views if log is None else log, "pageid", "userid"
    )
    is_hot = HotKeys(page_keys, ["_strip", "pageid"], "userid").is_hot
    block_rows = union_with_previous(new_views, *VIEWER_KEY, step_column, "viewtime")
    hot_rows = (
        block_rows.filter(is_hot)
        .groupBy(*STRIP_VIEWER, step_column, "_used")
        .agg(F.sum("viewtime").alias("viewtime"))
    )
    return _compute_step_changes(
        block_rows.filter(~is_hot).repartition(*STRIP_PAGE), blocks, step_column
    ).union(_compute_step_changes(hot_rows, blocks, step_column))


def _compute_step_changes(
    df: DataFrame, blocks: WindowBlocks, step_column: str
) -> DataFrame:
    """Return the totals changed by each step. Needs no shuffle if ``df`` is partitioned by window block and page."""
    preceding_window = (
        Window.partitionBy("_hash", *STRIP_VIEWER)
        .orderBy(step_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increments = blocks.spread("viewtime") | _unpack_bitmask(blocks, "_new")
    step_deltas = (
        _with_sort_hash(df, STRIP_VIEWER)
        .withColumn("_seen", bit_or("_used").over(preceding_window))
        .withColumn("_new", F.expr(NEW_USER_SLOT_MASK))
        .groupBy(*STRIP_PAGE, step_column)
        .agg(
            bit_or("_used").alias("_used"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in increments.items()],
        )
    )
    measures = {
        "totalviewtime": blocks.pick("viewtime"),
        "usercount": blocks.pick("_new"),
    }
    step_window = Window.partitionBy("_hash", "window_start", *STRIP_PAGE).orderBy(
        step_column
    )
    return (
        blocks.leave(_with_sort_hash(step_deltas, STRIP_PAGE))
        .select(
            "_hash",
            "window_start",
            *STRIP_PAGE,
            step_column,
            *[delta.alias(name) for name, delta in measures.items()],
        )
        .withColumns({name: F.sum(name).over(step_window) for name in measures})
        .withColumn("usercount", col("usercount").cast("int"))
        .withColumns({f"old_{name}": lag(name).over(step_window) for name in measures})
        .filter(
            isnotnull(step_column)
            & (array(*measures) != array(*[f"old_{name}" for name in measures]))
        )
        .drop("_hash", "_strip")
    )


def _unpack_bitmask(blocks: WindowBlocks, mask: str) -> dict[str, str]:
    return {f"{mask}_{slot}": f"bit_get({mask}, {slot})" for slot in blocks.slots}


def _with_sort_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_hash`` as a leading sort key, since sorting is fastest when the first column distinguishes the groups."""
    return df.withColumn("_hash", xxhash64(*keys))
