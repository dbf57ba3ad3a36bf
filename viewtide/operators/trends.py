"""Trend metrics that compare a page's traffic with its history."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit, pmod

from viewtide.functions.time import add_seconds, floor_div
from viewtide.operators.ranking import DEPTH, top_k
from viewtide.operators.windows import SPAN_COLUMNS, Windows

# Fraction of the EWMA baseline retained from one window to the next.
DECAY_FACTOR = 0.9


def build_period_pair_windows(period: int, grace: int = 0) -> Windows:
    """Build hopping windows that cover two consecutive periods and close with the second one."""
    return Windows(2 * period, period, grace)


def rank_by_audience_growth(
    spanned: DataFrame, pair_windows: Windows, depth: int = DEPTH
) -> DataFrame:
    """Return the top pages by ``usercount`` growth between the two periods of each window.

    ``pair_windows`` comes from ``build_period_pair_windows``. Each view must have a ``period`` index column.
    The output ``window_start`` is the start of the second period.
    """
    visits = pair_windows.explode(
        spanned.select(*SPAN_COLUMNS, "period", "pageid", "userid").distinct()
    )
    is_later = col("period") > pair_windows.last("window_start")
    growth = (
        visits.withColumns(
            {
                "is_later": is_later,
                "window_start": add_seconds("window_start", pair_windows.hop),
            }
        )
        .groupBy("window_start", "pageid")
        .agg(
            count_if("is_later").cast("int").alias("usercount"),
            count_if(~col("is_later")).cast("int").alias("previous_usercount"),
        )
        .withColumn("gain", col("usercount") - col("previous_usercount"))
        .filter(col("gain") > 0)
    )
    return top_k(growth, ["window_start"], [desc("gain"), asc("pageid")], depth)


def with_ewma_baseline(
    traffic: DataFrame, windows: Windows, decay: float = DECAY_FACTOR
) -> DataFrame:
    """Add ``baseline``, each page's exponentially weighted moving average (EWMA) of ``weight``.

    ``traffic`` has one row per page and window. The average covers all preceding windows, including
    empty ones, and is computed as a running sum of weights scaled by ``decay ** -window``. To avoid
    overflow, windows are indexed within blocks long enough that values two blocks back have decayed
    by a factor of 1e-100.
    """
    block_size = math.ceil(math.log(1e-100, decay))
    window_index = windows.last("window_start")
    blocks = traffic.withColumns(
        {
            "_block": floor_div(window_index, block_size),
            "_age": pmod(window_index, lit(block_size)),
        }
    )
    scaled_sum = F.sum(col("weight") * F.pow(lit(decay), -col("_age")))
    page_window = Window.partitionBy("pageid")
    block_window = (
        Window.partitionBy("pageid", "_block")
        .orderBy("_age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_block_sum = (
        coalesce(
            scaled_sum.over(page_window.orderBy("_block").rangeBetween(-1, -1)),
            lit(0.0),
        )
        * decay**block_size
    )
    preceding_sum = col("_carried") + coalesce(scaled_sum.over(block_window), lit(0.0))
    baseline = (1 - decay) * preceding_sum * F.pow(lit(decay), col("_age") - 1)
    return blocks.withColumn("_carried", previous_block_sum).select(
        *traffic.columns, baseline.alias("baseline")
    )
