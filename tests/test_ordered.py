import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last

from tests.helpers import collect_row_counts
from viewtide.operators.ordered import (
    CHUNK,
    CHUNK_ROWS_SETTING,
    OrderedGroups,
    prefix_max,
    prefix_last,
    prefix_sum,
)
from viewtide.session import session_settings


@pytest.fixture
def rows(spark):
    """Yield skewed rows with unevenly spaced positions: a third share a hot key and a third have a null key."""
    with session_settings(spark, {CHUNK_ROWS_SETTING: "50"}):
        yield spark.range(6_000, numPartitions=3).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
            "if(id < 5000, id, id * id * id) AS position",
            "nullif(hash(id) % 7, 0) AS value",
        )


def test_prefix_aggregates_match_window_functions(rows):
    value = col("value")
    actual_df = OrderedGroups(rows, ["key"], ["position"]).preceding(
        {
            "total": prefix_sum(value),
            "greatest": prefix_max(value),
            "last": prefix_last(value),
        }
    )
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = [
        aggregate.over(window)
        for aggregate in (F.sum(value), F.max(value), last(value, True))
    ]
    assert collect_row_counts(actual_df) == collect_row_counts(
        rows, "*", *expected_cols
    )


def test_only_hot_keys_are_split_into_small_chunks(rows):
    chunk_sizes = collect_row_counts(
        OrderedGroups(rows, ["key"], ["position"]).chunked(), "key", CHUNK
    )
    assert {key for key, chunk in chunk_sizes if chunk} == {"hot", None}
    assert max(chunk_sizes.values()) < 500


def test_drop_copies_deduplicates_heavily_duplicated_row(rows):
    duplicated_df = rows.union(rows.selectExpr("'hot'", "3001L", "1"))
    aggregates = {"previous": prefix_last(col("position"))}
    actual_df = OrderedGroups(duplicated_df, ["key"], ["position"]).preceding(
        aggregates, drop_copies=True
    )
    previous = lag("position").over(Window.partitionBy("key").orderBy("position"))
    assert collect_row_counts(actual_df) == collect_row_counts(
        duplicated_df.distinct(), "*", previous
    )


def test_duplicates_are_preserved_by_default(rows):
    input_df = rows.union(rows.selectExpr("'hot'", "3001L", "NULL"))
    actual_df = OrderedGroups(input_df, ["key"], ["position"]).preceding(
        {"previous": prefix_last(col("position"))}
    )
    assert collect_row_counts(
        actual_df.filter("key = 'hot' AND position IN (3001, 3003)"),
        "position",
        "previous",
    ) == {
        (3001, 3000): 6_000,
        (3003, 3001): 1,
    }


def test_prefix_sum_rejects_drop_copies(rows):
    with pytest.raises(ValueError):
        OrderedGroups(rows, ["key"], ["position"]).preceding(
            {"total": prefix_sum(col("value"))}, drop_copies=True
        )
