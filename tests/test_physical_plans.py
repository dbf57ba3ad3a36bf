"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    md5,
    spark_partition_id,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tests.helpers import run_query, collect_row_counts
from viewtide.operators import lookup
from viewtide.operators.profiles import enrich_views, with_profile
from viewtide.operators.ranking import rank_pages
from viewtide.operators.windows import HOPPING_WINDOWS
from viewtide.plans._inputs import read_views_with_gender
from viewtide.plans.ranking_streams import top_pages_stream, top_pages_throttled
from viewtide.session import session_settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def ranking_plan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_physical_plan(
            rank_pages(
                HOPPING_WINDOWS.span(read_views_with_gender(spark, small_dir)),
                HOPPING_WINDOWS,
            )
        )


def test_ranking_plan_prunes_unused_columns(ranking_plan):
    assert sorted(re.findall(r"ReadSchema: (\S+)", ranking_plan)) == [
        "struct<ts:timestamp,userid:string,pageid:string,viewtime:bigint>",
        "struct<userid:string,log_offset:bigint,profile:struct<gender:string>>",
    ]


def test_ranking_plan_avoids_python_udfs_and_unscalable_operators(ranking_plan):
    assert not re.search(
        "Python|Arrow|collect_|Cartesian|NestedLoop|SinglePartition", ranking_plan
    )
    assert re.search(r"WindowGroupLimit .*, 10, Partial", ranking_plan)
    assert ranking_plan.count("Exchange hashpartitioning") == 4


@pytest.fixture
def views(spark):
    return spark.range(60_000, numPartitions=8).select(
        timestamp_seconds("id").alias("ts"),
        expr("if(id % 3 = 0, 'hot', string(id))").alias("userid"),
        md5(col("id").cast("string")).alias("pageid"),
        col("id").alias("viewtime"),
    )


@pytest.fixture
def users(spark):
    user_ids_df = spark.range(1_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS userid"
    )
    return user_ids_df.groupBy("userid").agg(count("*").alias("gender"))


@pytest.mark.parametrize("all_at_once", [False, True])
def test_salting_spreads_hot_key_across_partitions(
    spark, views, users, as_if_large, all_at_once
):
    if all_at_once:
        views = views.repartition(64, "pageid").withColumn(
            "ts", timestamp_seconds(lit(0))
        )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = enrich_views(views, users)
        partition_sizes = collect_row_counts(enriched_df, spark_partition_id())
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    assert collect_row_counts(enriched_df, "userid", "gender") == collect_row_counts(
        with_profile(views, users), "userid", "gender"
    )


def test_aqe_splits_skewed_partitions_of_unsalted_join(spark, views, users):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, skew_join_settings):
        rankings_df = rank_pages(
            HOPPING_WINDOWS.span(with_profile(views, users)), HOPPING_WINDOWS, depth=1
        )
        rankings_df.collect()
    assert "Join(skew=true)" in get_physical_plan(rankings_df)


@pytest.mark.parametrize("job", [top_pages_stream, top_pages_throttled])
def test_micro_batch_is_scanned_at_most_twice(
    spark, small_dir, as_if_large, monkeypatch, job
):
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def record_progress_and_stop(self):
        input_row_counts.extend(
            progress.numInputRows for progress in self.recentProgress
        )
        original_stop(self)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    job(spark, small_dir)
    [(view_count,)] = run_query(small_dir, "SELECT count(*) FROM pageviews")
    assert view_count <= sum(input_row_counts) <= 2 * view_count


def test_large_user_table_is_prefiltered_by_broadcast_semi_join(
    views, users, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "LARGE_TABLE_BYTES", 0)
    small_batch_df = views.filter("viewtime < 50")
    enriched_df = enrich_views(small_batch_df, users)
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(enriched_df))
    assert collect_row_counts(enriched_df) == collect_row_counts(
        with_profile(small_batch_df, users)
    )
