import math
import random
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tests.helpers import collect_row_counts
from viewtide.functions.time import MICROS_PER_SECOND, floor_div
from viewtide.operators.throttle import (
    IntervalStartBounds,
    filter_candidate_starts,
    throttle,
)


def intervals(timestamps, duration):
    groups = []
    for ts in sorted(timestamps):
        if not groups or ts >= groups[-1][0] + duration:
            groups.append([])
        groups[-1].append(ts)
    return groups


@settings(database=None, deadline=None, max_examples=500)
@given(st.integers(1, 4), st.integers(1, 39), st.randoms(use_true_random=True))
def test_bounds_contain_every_interval_start(limit, gap_limit, rng):
    # Timestamps in this test are in tenths of a second.
    duration = 10 * limit
    timestamps = list(
        accumulate(rng.randint(1, min(gap_limit, duration - 1)) for _ in range(300))
    )
    bounds = IntervalStartBounds(timestamps[0], duration)
    candidates = set()
    for bucket in (
        list(group) for _, group in groupby(timestamps, lambda ts: ts // 10)
    ):
        max_gap = max(
            (current - previous for previous, current in pairwise(bucket)), default=None
        )
        lower, upper = bounds.advance(bucket[0], bucket[-1], max_gap)
        candidates |= {ts for ts in bucket if lower <= ts <= upper}
    assert {interval[0] for interval in intervals(timestamps, duration)} <= candidates


def test_throttle_matches_sequential_reference_for_dense_bursty_and_sparse_keys(
    spark, as_if_large
):
    rng, second = random.Random(1), MICROS_PER_SECOND
    times_by_key = {
        "busy": [rng.randrange(-30 * second, 30 * second) for _ in range(6_000)],
        None: [
            start * second + rng.randrange(7 * second)
            for start in (0, 8, 19, 40)
            for _ in range(500)
        ],
        "regular": list(range(0, 20 * second, second // 10)),
        "quiet": [rng.randrange(60 * second) for _ in range(40)],
    }
    rows = [
        {"key": key, "micros": micros}
        for key, times in times_by_key.items()
        for micros in times
    ]
    updates_df = spark.createDataFrame(
        pa.Table.from_pylist(rows).append_column("id", pa.array(range(len(rows))))
    )
    updates_df = updates_df.withColumns(
        {"interval_start": timestamp_micros("micros"), "updates": lit(1)}
    ).coalesce(3)
    actual_df = throttle(updates_df, ["key"], ["micros"], 3)
    assert collect_row_counts(
        actual_df, "key", unix_micros("interval_start"), "updates", "micros"
    ) == {
        (key, group[0], len(group), group[-1]): 1
        for key, times in times_by_key.items()
        for group in intervals(times, 3 * second)
    }


def test_candidate_start_count_grows_logarithmically_with_traffic(spark):
    def count_candidates(num_updates):
        events_df = spark.range(num_updates).select(
            pmod(xxhash64("id"), lit(600 * MICROS_PER_SECOND)).alias("instant")
        )
        second = floor_div(col("instant"), MICROS_PER_SECOND).alias("second")
        timestamps = sort_array(collect_set("instant")).alias("instants")
        buckets_df = events_df.groupBy(lit("hot").alias("key"), second).agg(timestamps)
        return (
            filter_candidate_starts(buckets_df, ["key"], 60 * MICROS_PER_SECOND)
            .agg(F.sum(size("instants")))
            .first()[0]
        )

    # The k-th of ten interval starts is uncertain by k maximum gaps, and the largest of n gaps is less than
    # log(n) + 1 times the mean gap.
    for num_updates in (10_000, 1_000_000):
        assert (
            10
            <= count_candidates(num_updates)
            < sum(range(10)) * (math.log(num_updates / 600) + 1)
        )
