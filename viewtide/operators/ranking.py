"""Page totals and their rankings."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewtide.functions.time import add_seconds, floor_div
from viewtide.operators.lookup import HotKeys, lookup, salted_lookup
from viewtide.operators.ordered import OrderedGroups, prefix_sum
from viewtide.operators.sizes import estimate_input_bytes
from viewtide.operators.windows import (
    SPAN_COLUMNS,
    WindowBlocks,
    Windows,
    aggregate_by_window,
)
from viewtide.sources.workspace import materialize

DEPTH = 10
PRUNE_BYTES_SETTING = "spark.viewtide.pruneRankingsFromBytes"
DEFAULT_PRUNE_BYTES = 32 * 2**20
# Groups in the same hash bucket share their lowest pruning threshold, which bounds the broadcast size.
FLOOR_BUCKETS = 2**18
NO_FLOOR = -(2**63)
# Broadcast up to this many requested spans; above that, Spark chooses the join strategy.
MAX_BROADCAST_SPANS = 500_000


def view_time_order() -> list[Column]:
    """Return the ranking sort order: view time descending with nulls last, then page id."""
    return [desc_nulls_last("totalviewtime"), asc_nulls_first("pageid")]


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    depth: int = DEPTH,
) -> DataFrame:
    """Return the top ``depth`` rows of each group, with a 1-based ``rank``.

    Spark's window group limit keeps ``depth`` rows per group in each task before the shuffle, so no
    task receives a whole group. That optimization only applies up to a configured threshold; above
    it, this function first takes the top rows of each salted subgroup.
    """
    if depth < 1:
        raise ValueError(f"depth must be at least 1, got {depth}")
    value_cols = [name for name in rows.columns if name not in group_cols]

    def take_top_rows(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        )
        return candidates.select(*group_cols, rank.alias("rank"), *value_cols).filter(
            F.col("rank") <= depth
        )

    conf = rows.sparkSession.conf
    if depth > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        rows = take_top_rows(rows, pmod(xxhash64(*value_cols), lit(num_salts)))
    return take_top_rows(rows)


class TopKPruner(NamedTuple):
    """Prunes window totals to the items that can be among a group's top ``depth`` by ``measure``.

    Sorting all totals dominates the cost of a ranking. To avoid it, items are hashed into ``depth`` bins, and
    the smallest per-bin maximum becomes the threshold: at least ``depth`` items reach it, so nothing below
    it can rank. About three times ``depth`` items remain per group. Small inputs are faster to sort unpruned.
    """

    groups: Sequence[str]
    item: str
    measure: str
    depth: int

    def __call__(self, totals: DataFrame, blocks: WindowBlocks) -> DataFrame:
        if estimate_input_bytes(totals) < int(
            totals.sparkSession.conf.get(PRUNE_BYTES_SETTING, str(DEFAULT_PRUNE_BYTES))
        ):
            return totals
        group_cols = ["_strip", *self.groups]
        slot_cols = list(blocks.spread(self.measure))
        bucket = pmod(F.hash(*group_cols), lit(FLOOR_BUCKETS)).alias("_bucket")
        # Passing whole rows prevents column pruning, so the thresholds reuse the shuffles that produce the totals.
        thresholds = (
            totals.select(inline(array(struct("*"))))
            .groupBy(*group_cols, pmod(xxhash64(self.item), lit(self.depth)))
            .agg(*[expr(f"max({col}) AS {col}") for col in slot_cols])
            .groupBy(*group_cols)
            .agg(
                *[
                    expr(
                        f"if(count({col}) = {self.depth}, min({col}), {NO_FLOOR}) AS {col}"
                    )
                    for col in slot_cols
                ]
            )
            .groupBy(bucket)
            .agg(*[expr(f"min({col}) AS floor_{col}") for col in slot_cols])
        )
        prune_bits = [
            f"if(coalesce({col}, {NO_FLOOR}) < floor_{col}, {2**slot}, 0)"
            for slot, col in enumerate(slot_cols)
        ]
        joined = totals.select("*", bucket).join(
            broadcast(thresholds), "_bucket", "left"
        )
        return joined.withColumn(
            "_used", expr(f"_used & ~({' | '.join(prune_bits)})")
        ).filter("_used != 0")


def page_totals(
    spanned: DataFrame,
    windows: Windows,
    segment: str = "gender",
    only: TopKPruner | None = None,
) -> DataFrame:
    """Compute ``totalviewtime`` and exact ``usercount`` per window, audience segment and page."""
    sums = {"totalviewtime": F.col("viewtime")}
    return aggregate_by_window(
        spanned, windows, [segment, "pageid"], sums, ("usercount", "userid"), prune=only
    )


def rank_pages(
    spanned: DataFrame, windows: Windows, depth: int = DEPTH, segment: str = "gender"
) -> DataFrame:
    """Return the top pages by view time for each window and segment."""
    totals = page_totals(
        spanned,
        windows,
        segment,
        TopKPruner([segment], "pageid", "totalviewtime", depth),
    )
    return top_k(totals, ["window_start", segment], view_time_order(), depth)


def rank_by_view_time(
    spanned: DataFrame, windows: Windows, depth: int = DEPTH
) -> DataFrame:
    """Like ``rank_pages`` without the user count, which saves a shuffle."""
    sums = {"totalviewtime": F.col("viewtime")}
    pruner = TopKPruner(["gender"], "pageid", "totalviewtime", depth)
    totals = aggregate_by_window(
        spanned, windows, ["gender", "pageid"], sums, prune=pruner
    )
    return top_k(totals, ["window_start", "gender"], view_time_order(), depth)


def rank_partial_totals(
    spanned: DataFrame, windows: Windows, depth: int = DEPTH
) -> DataFrame:
    """Like ``rank_pages``, for partial aggregates with additive ``viewtime`` and ``new_users`` columns."""
    sums = {"totalviewtime": F.col("viewtime"), "usercount": F.col("new_users")}
    pruner = TopKPruner(["gender"], "pageid", "totalviewtime", depth)
    totals = aggregate_by_window(
        spanned, windows, ["gender", "pageid"], sums, prune=pruner
    )
    totals = totals.withColumn("usercount", F.col("usercount").cast("int"))
    return top_k(totals, ["window_start", "gender"], view_time_order(), depth)


def rank_on_time_and_complete(
    spanned: DataFrame, windows: Windows, depth: int = DEPTH
) -> tuple[DataFrame, DataFrame]:
    """Return two ``rank_pages`` results: one excluding late views and one including them.

    The first counts each view in the windows open at its ``stream_time``, the second in its whole span.
    Both sets of totals are computed as columns of one row and materialized. This shuffles the views once,
    except for hot pages, which are partitioned by user first. ``spanned`` is read several times.
    """
    blocks = WindowBlocks(windows)
    page_keys = ["gender", "pageid", "_strip"]
    masks = ("_on_time", "_used")
    measures = ("totalviewtime", "usercount")
    pruner = TopKPruner(["gender"], "pageid", "totalviewtime", depth)

    def build_slot_aggs(measure: str, template: str) -> list[Column]:
        conditions = {
            f"{measure}{mask}_{slot}": f"bit_get({mask}, {slot}) = 1"
            for mask in masks
            for slot in blocks.slots
        }
        return [
            expr(template.format(cell=col, used=condition)).alias(col)
            for col, condition in conditions.items()
        ]

    def aggregate_views(views: DataFrame) -> DataFrame:
        mask_aggs = [bit_or(mask).alias(mask) for mask in masks]
        per_user = views.groupBy(*page_keys, "userid").agg(
            *mask_aggs,
            *build_slot_aggs("totalviewtime", "sum(if({used}, viewtime, NULL))"),
        )
        user_counts = build_slot_aggs(
            "usercount", "int(count(if({used}, userid, NULL)))"
        )
        return per_user.groupBy(*page_keys).agg(
            *mask_aggs, *build_slot_aggs("totalviewtime", "sum({cell})"), *user_counts
        )

    first_open = greatest("first_window", windows.first_open("stream_time"))
    num_closed = f"int(least(greatest(_first_open - _strip * {blocks.width}, 0), {blocks.width}))"
    rows = blocks.enter(spanned.withColumn("_first_open", first_open)).selectExpr(
        *page_keys,
        "userid",
        "viewtime",
        "_used",
        f"shiftleft(shiftright(_used, {num_closed}), {num_closed}) AS _on_time",
    )
    is_hot = HotKeys(rows, ["_strip", "pageid"], "userid").is_hot
    totals = materialize(
        aggregate_views(rows.filter(~is_hot).repartition(*page_keys)).union(
            aggregate_views(rows.filter(is_hot))
        )
    )

    def build_ranking(mask: str) -> DataFrame:
        slot_exprs = [
            f"{name}{mask}_{slot} AS {name}_{slot}"
            for name in measures
            for slot in blocks.slots
        ]
        slots = blocks.leave(
            pruner(
                totals.selectExpr(*page_keys, f"{mask} AS _used", *slot_exprs), blocks
            )
        )
        window_totals = slots.select(
            "window_start",
            "gender",
            "pageid",
            *[blocks.pick(name).alias(name) for name in measures],
        )
        return top_k(
            window_totals, ["window_start", "gender"], view_time_order(), depth
        )

    return build_ranking("_on_time"), build_ranking("_used")


def with_user_counts(
    ranked: DataFrame, spanned: DataFrame, windows: Windows
) -> DataFrame:
    """Add the exact ``usercount`` to pages that are already ranked. ``ranked`` is read twice.

    This scans the views a second time but counts users only for the ranked pages, which pays off
    when windows overlap heavily.
    """
    page_keys = ["gender", "pageid"]
    top_page_views = salted_lookup(
        spanned,
        ranked.select(*page_keys).distinct(),
        page_keys,
        "userid",
        how="left_semi",
    )
    counts = aggregate_by_window(
        top_page_views, windows, page_keys, distinct=("usercount", "userid")
    )
    return lookup(ranked, counts, ["window_start", *page_keys], "inner")


def get_affected_windows(
    spanned: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``window_start`` and ``keys`` combinations that the rows contribute to."""
    return windows.explode(spanned.select(*keys, *SPAN_COLUMNS).distinct()).distinct()


def rerank(
    spanned: DataFrame,
    wanted: DataFrame,
    windows: Windows,
    depth: int = DEPTH,
    rank: Callable = rank_pages,
) -> DataFrame:
    """Recompute the rankings listed in ``wanted`` by ``window_start`` and, optionally, ``gender``.

    Only views that contribute to those rankings are aggregated, and their window range is pushed
    down to the scan as a filter. ``wanted`` is read several times.
    """
    window_index = windows.last("window_start")
    num_rankings, *bounds = wanted.agg(
        count("*"), F.min(window_index), F.max(window_index)
    ).first()
    first, last = (lit(bound).cast("long") for bound in bounds)
    in_range = spanned.filter(
        (F.col("last_window") >= first) & (F.col("first_window") <= last)
    )
    if "ts" in spanned.columns:
        in_range = in_range.filter(
            F.col("ts").between(
                windows.start(first), windows.start(last + windows.overlap)
            )
        )
    span_ends = windows.span_ends(wanted).drop("window_start").distinct()
    if num_rankings * windows.overlap <= MAX_BROADCAST_SPANS:
        span_ends = broadcast(span_ends)
    relevant_views = lookup(in_range, span_ends, span_ends.columns, "left_semi")
    return lookup(
        rank(relevant_views, windows, depth), wanted, wanted.columns, "left_semi"
    )


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based row number in its group as ``rank``, ascending by ``order``, for groups of any size."""
    counted = OrderedGroups(rows, group_cols, order).preceding(
        {"rank": prefix_sum(lit(1))}
    )
    return counted.withColumn("rank", coalesce("rank", lit(0)) + 1)


def ranking_lists(
    totals: DataFrame, group_cols: Sequence[str], part_length: int | None = None
) -> DataFrame:
    """Collect each group's full ranking into a record with a sorted ``pages`` array and its ``list_size``.

    The job fails if a record exceeds Spark's 2 GiB limit. With ``part_length``, each list is ranked
    across tasks and split into records of that many pages, with ``ranks_before`` as the offset of
    each part. ``totals`` is then read several times.
    """
    entry = struct(*[name for name in totals.columns if name not in group_cols])
    # Sorting ascending by these columns gives the ranking order; unlike negation, bitwise NOT can't overflow.
    order = ["_no_total", "_flipped", "pageid"]
    with_sort_keys = totals.withColumns(
        {
            "_entry": entry,
            "_no_total": isnull("totalviewtime"),
            "_flipped": bitwise_not("totalviewtime"),
        }
    )
    pages = sort_array(collect_list(struct(*order, "_entry")))["_entry"].alias("pages")
    if part_length is None:
        lists = with_sort_keys.groupBy(*group_cols).agg(
            count("*").alias("list_size"), pages
        )
        return lists.select(
            *group_cols, "list_size", lit(0).cast("long").alias("ranks_before"), "pages"
        )
    ranks_before = (floor_div(F.col("rank") - 1, part_length) * part_length).alias(
        "ranks_before"
    )
    parts = (
        with_rank(with_sort_keys, group_cols, order)
        .groupBy(*group_cols, ranks_before)
        .agg(pages)
    )
    sizes = totals.groupBy(*group_cols).agg(count("*").alias("list_size"))
    return lookup(parts, sizes, group_cols).select(
        *group_cols, "list_size", "ranks_before", "pages"
    )


def compute_rank_changes(rankings: DataFrame, windows: Windows) -> DataFrame:
    """Return the pages whose rank changed since the previous window, with their ``movement``."""
    null_rank = lit(None).cast("int")
    current_entry = struct("window_start", "rank", null_rank.alias("previous_rank"))
    next_window_entry = struct(
        add_seconds("window_start", windows.hop).alias("window_start"),
        null_rank.alias("rank"),
        F.col("rank").alias("previous_rank"),
    )
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("rank"), "left")
        .when(F.col("rank") < F.col("previous_rank"), "up")
        .otherwise("down")
    )
    return (
        rankings.select(
            "gender", "pageid", inline(array(current_entry, next_window_entry))
        )
        .groupBy("window_start", "gender", "pageid")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
        .filter(~F.col("rank").eqNullSafe(F.col("previous_rank")))
        .withColumn("movement", movement)
    )


def compute_streaks(rankings: DataFrame, windows: Windows) -> DataFrame:
    """Find the runs of consecutive windows in which a page is ranked. Assumes at most one row per page and window."""
    row_number = F.row_number().over(
        Window.partitionBy("gender", "pageid").orderBy("window_start")
    )
    return (
        rankings.withColumn("_streak", windows.last("window_start") - row_number)
        .groupBy("gender", "pageid", "_streak")
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
        )
        .drop("_streak")
    )
