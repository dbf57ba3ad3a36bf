import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from tests.helpers import collect_row_counts
from viewtide import Windows
from viewtide.operators.text import concat_window_values
from viewtide.operators.windows import clip_spans, aggregate_by_window


@pytest.mark.parametrize("size, hop", [(60, 10), (10, 10), (25, 10), (600, 10)])
def test_window_aggregates_match_naive_row_expansion(spark, size, hop):
    rng = random.Random(size)
    rows = [
        (
            rng.randrange(-400, 400),
            rng.choice([None, "a", "b"]),
            rng.choice([None, "", "u", "v", "w"]),
            rng.choice([None, -3, 5, 2**40]),
            rng.choice([None, None, rng.randrange(-60, 40)]),
        )
        for _ in range(200)
    ]
    groups = defaultdict(list)
    for second, key, user, value, first_open in rows:
        for start in range(-1_000, 1_000, hop):
            if start <= second < start + size and (
                first_open is None or start >= first_open * hop
            ):
                groups[start, key].append((user, value))
    expected = Counter()
    for group, members in groups.items():
        values = [value for _, value in members if value is not None]
        expected[
            (
                *group,
                len(members),
                sum(values) if values else None,
                len({u for u, _ in members} - {None}),
            )
        ] += 1

    windows = Windows(size, hop)
    df = spark.createDataFrame(
        rows, "second long, key string, user string, value long, first_open long"
    )
    spans_df = clip_spans(
        windows.span(df.withColumn("ts", timestamp_seconds("second"))),
        first=col("first_open"),
    )
    totals_df = aggregate_by_window(
        spans_df,
        windows,
        ["key"],
        {"rows": lit(1), "total": col("value")},
        ("users", "user"),
    )
    assert (
        collect_row_counts(
            totals_df, unix_seconds("window_start"), "key", "rows", "total", "users"
        )
        == expected
    )


def test_concat_window_values_splits_large_list_into_parts(spark, as_if_large):
    windows = Windows(60, 60)
    spans_df = windows.span(
        spark.range(500).selectExpr(
            "id", "timestamp_seconds(1) AS ts", "string(id) AS user"
        )
    )
    parts = (
        concat_window_values(spans_df, windows, [], ["id"], "user", in_parts=True)
        .orderBy("part")
        .collect()
    )
    assert max(part.rows for part in parts) < 100
    assert "|".join(part.joined for part in parts) == "|".join(map(str, range(500)))


@pytest.mark.parametrize("size, hop, grace", [(10, 0, 0), (10, 20, 0), (10, 5, -1)])
def test_invalid_window_config_is_rejected(size, hop, grace):
    with pytest.raises(ValueError):
        Windows(size, hop, grace)
