"""Maintain tables incrementally from streams in which an update can retract an earlier one."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from viewtide.operators.changelog import DELETE_FLAG_COLUMN, diff_tables, latest_by_key
from viewtide.operators.lookup import lookup
from viewtide.operators.ranking import (
    DEPTH,
    view_time_order,
    rank_partial_totals,
    rerank,
    top_k,
    get_affected_windows,
)
from viewtide.operators.sketches import merge_page_counters
from viewtide.operators.updates import clip_to_first_seen_windows, per_viewer
from viewtide.operators.windows import SPAN_COLUMNS, Windows
from viewtide.sources.tables import (
    KeyedTable,
    OutputDirectory,
    PartitionSpec,
    Transform,
    by_hour,
)
from viewtide.streaming.closing import unchanged
from viewtide.streaming.runs import StreamRun


def replace_rankings(
    table: KeyedTable,
    affected_df: DataFrame,
    ranks_df: DataFrame,
    version: int | None = None,
    **metadata
) -> None:
    """Replace the rankings of the groups in ``affected_df`` with ``ranks_df``.

    Only changed rows are written, and ranks that no longer exist are deleted.
    """
    if table.exists(before=version):
        changes_df = diff_tables(
            table.read(before=version, among=affected_df), ranks_df, table.keys
        )
        ranks_df = changes_df.withColumn(
            DELETE_FLAG_COLUMN, col("action") == "delete"
        ).drop("action")
    table.upsert(ranks_df, version, **metadata)


def upsert_latest(
    changes_df: DataFrame,
    run: StreamRun,
    name: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> KeyedTable:
    """Upsert the latest row per key according to ``order_cols``, regardless of arrival order."""
    table = KeyedTable(run.table(name), keys, order_cols)
    run.each_batch(
        changes_df,
        lambda batch_df, batch_id: table.upsert(
            latest_by_key(batch_df, keys, order_cols), batch_id
        ),
    )
    return table


def upsert_aggregates(
    aggregated_df: DataFrame, run: StreamRun, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Publish each changed row of a streaming aggregation as an upsert."""
    table = KeyedTable(run.table(name), keys)
    run.each_result(aggregated_df, table.upsert, "update")
    return table


def maintain_member_counts(
    changes_df: DataFrame,
    run: StreamRun,
    key: str,
    order_cols: Sequence[str],
    group_col: str,
) -> KeyedTable:
    """Maintain ``usercount`` per ``group_col``, decrementing the old group when a key moves or is deleted."""
    members = KeyedTable(run.table("members"), [key], order_cols)
    counts = KeyedTable(run.table("counts"), [group_col])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        members.upsert(latest_by_key(batch_df, [key], order_cols), batch_id)
        changed_keys_df = batch_df.select(key)
        deltas_df = members.read(among=changed_keys_df).select(
            group_col, lit(1).alias("usercount")
        )
        if members.exists(before=batch_id):
            deltas_df = deltas_df.union(
                members.read(before=batch_id, among=changed_keys_df).select(
                    group_col, lit(-1)
                )
            )
        deltas_df = deltas_df.withColumn("change", col("usercount"))
        if counts.exists(before=batch_id):
            deltas_df = deltas_df.unionByName(
                counts.read(before=batch_id), allowMissingColumns=True
            )
        totals_df = deltas_df.groupBy(group_col).agg(
            F.sum("usercount").alias("usercount"), F.sum("change").alias("change")
        )
        totals_df = totals_df.filter(col("change") != 0).drop("change")
        counts.upsert(
            totals_df.withColumn(DELETE_FLAG_COLUMN, col("usercount") == 0), batch_id
        )

    run.each_batch(changes_df, process_batch)
    return counts


def maintain_rankings_from_totals(
    totals_df: DataFrame,
    run: StreamRun,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    depth: int = DEPTH,
    partition_spec: PartitionSpec | None = None,
    enrich: Transform = unchanged,
) -> KeyedTable:
    """Maintain each group's top pages from a stream where each ``totalviewtime`` replaces the page's previous total.

    A null total deletes the page. All pages are kept in state, since a page can re-enter the ranking
    when other totals decrease. If ``partition_spec`` partitions the groups, each micro-batch reads only
    the affected partitions. ``enrich`` adds columns to each micro-batch.
    """
    page_keys = [*group_cols, "pageid"]
    scratch_dir = OutputDirectory(run.spark)
    page_totals = KeyedTable(
        run.table("page_totals", partition_spec), page_keys, order_cols
    )
    rankings = KeyedTable(run.table("rankings", partition_spec), [*group_cols, "rank"])
    affected_groups = scratch_dir.table("touched")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = latest_by_key(
            enrich(batch_df).select(*page_keys, "totalviewtime", *order_cols),
            page_keys,
            order_cols,
        )
        page_totals.upsert(
            updates_df.withColumn(DELETE_FLAG_COLUMN, isnull("totalviewtime")), batch_id
        )
        affected_df = affected_groups.replace(
            page_totals.changelog.read_version(batch_id).select(*group_cols).distinct()
        )
        current_df = page_totals.read(among=affected_df).select(
            *page_keys, "totalviewtime"
        )
        replace_rankings(
            rankings,
            affected_df,
            top_k(current_df, group_cols, view_time_order(), depth),
            batch_id,
        )

    run.each_batch(totals_df, process_batch)
    return rankings


def maintain_rankings_from_views(
    views_df: DataFrame,
    run: StreamRun,
    windows: Windows,
    depth: int = DEPTH,
    enrich: Transform = unchanged,
) -> KeyedTable:
    """Maintain the top pages per window and gender, including arbitrarily late views.

    Each micro-batch adds its view time and new users to the stored page totals, using the ``audience``
    table to identify new users. Only the affected rankings are recomputed from those totals. All
    tables are partitioned by hour, so a late view reads its own hour's partition and skips those in between.
    """
    run.pin(windows)
    hourly_spec = by_hour(windows.start(col("last_window")))
    scratch_dir = OutputDirectory(run.spark)
    page_totals = run.table("page_totals", hourly_spec)
    audience = run.table("audience", hourly_spec)
    rankings = KeyedTable(
        run.table("rankings", by_hour("window_start")),
        ["window_start", "gender", "rank"],
    )
    batch_viewers = scratch_dir.table("viewers")
    affected_rankings = scratch_dir.table("touched")

    def sum_partial_totals(partials_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("viewtime", "new_users")]
        return partials_df.groupBy(*SPAN_COLUMNS, "gender", "pageid").agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        viewers_df = batch_viewers.replace(per_viewer(windows.span(enrich(batch_df))))
        affected_df = affected_rankings.replace(
            get_affected_windows(viewers_df, windows, ["gender"])
        )
        affected_partitions = hourly_spec.of(windows.span_ends(affected_df))
        known_users_df = (
            audience.read(batch_id, affected_partitions)
            if audience.exists(before=batch_id)
            else None
        )
        new_users_df = clip_to_first_seen_windows(
            viewers_df, known_users_df
        ).withColumn("new_users", lit(1))
        deltas_df = viewers_df.withColumn("new_users", lit(0)).unionByName(
            new_users_df, allowMissingColumns=True
        )
        page_totals.append(
            sum_partial_totals(deltas_df), batch_id, compact=sum_partial_totals
        )
        audience.append(
            viewers_df.dropna(subset="userid").drop("viewtime"),
            batch_id,
            lambda df: df.distinct(),
        )
        ranks_df = rerank(
            page_totals.read(sections=affected_partitions),
            affected_df,
            windows,
            depth,
            rank_partial_totals,
        )
        replace_rankings(rankings, affected_df, ranks_df, batch_id)

    run.each_batch(views_df, process_batch)
    return rankings


def track_frequent_pages(
    views_df: DataFrame,
    run: StreamRun,
    group_cols: Sequence[str],
    min_share: float,
    enrich: Transform = unchanged,
) -> DataFrame:
    """Track and return each group's frequent pages (heavy hitters) using a fixed number of counters.

    Every page with at least ``min_share`` of its group's views is returned, and none with under half of that.
    ``views`` undercounts by less than ``min_share / 2`` of the group's views; ``group_views`` is exact.
    """
    summaries = KeyedTable(run.table("summaries"), group_cols)
    max_counters = math.ceil(2 / min_share)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counters_df = enrich(batch_df).select(
            *group_cols, "pageid", lit(1).alias("views")
        )
        group_totals_df = counters_df.drop("pageid")
        if summaries.exists(before=batch_id):
            previous_df = summaries.read(
                before=batch_id, among=counters_df.select(*group_cols)
            )
            counters_df = counters_df.union(
                previous_df.select(*group_cols, inline("counters"))
            )
            group_totals_df = group_totals_df.union(
                previous_df.select(*group_cols, "group_views")
            )
        merged_counters = merge_page_counters(
            counters_df, group_cols, max_counters
        ).groupBy(*group_cols)
        merged_counters = merged_counters.agg(
            collect_list(struct("pageid", "views")).alias("counters")
        )
        group_totals_df = group_totals_df.groupBy(*group_cols).agg(
            F.sum("views").alias("group_views")
        )
        summaries.upsert(lookup(group_totals_df, merged_counters, group_cols), batch_id)

    run.each_batch(views_df.filter(isnotnull("pageid")), process_batch)
    pages_df = summaries.read().select(*group_cols, inline("counters"), "group_views")
    return pages_df.filter(col("views") >= min_share / 2 * col("group_views"))
