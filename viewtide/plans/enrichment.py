"""Jobs that enrich page views with user gender and audit the join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from viewtide.functions.time import HOUR, truncate_timestamp, with_utc_ntz_timestamps
from viewtide.operators.changelog import DELETE_FLAG_COLUMN
from viewtide.operators.profiles import (
    get_current_profiles,
    enrich_views,
    with_profile,
    with_profile_asof,
)
from viewtide.operators.records import (
    rekey_by_fields,
    split_valid_invalid,
    cast_to_schema,
)
from viewtide.plans._inputs import (
    VIEW_COLUMNS,
    read_user_genders,
    read_views_with_gender,
)
from viewtide.plans._job import job
from viewtide.schemas import ENRICHED_VIEW, LOG_POSITION, PAGEVIEWS, USER_CHANGES
from viewtide.sources.avro_files import AVRO_FORMAT, AvroTable, build_avro_options
from viewtide.sources.logs import read_dataset, read_available_data
from viewtide.sources.tables import OutputDirectory
from viewtide.sources.workspace import materialize
from viewtide.streaming.joins import (
    CurrentGenderEnricher,
    foreach_batch_with_profile_asof,
)
from viewtide.streaming.runs import StreamRun


@job
def stream_table_left_join(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Enrich the view stream with each user's current gender, keeping unmatched views."""
    run = run or StreamRun(spark)
    enricher = CurrentGenderEnricher(spark, data_dir)
    sink = run.table("enriched_views")

    def write_batch(views: DataFrame, batch_id: int) -> None:
        sink.append(with_utc_ntz_timestamps(enricher.join(views)), batch_id)

    run.each_batch(_stream_views(run, data_dir), write_batch)
    return sink.read()


@job
def invalid_view_quarantine(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Write streamed views that match the non-nullable enriched schema; quarantine and return the rest."""
    run = run or StreamRun(spark)
    enricher = CurrentGenderEnricher(spark, data_dir)
    quarantine = run.table("quarantine")

    def route_batch(views: DataFrame, batch_id: int) -> None:
        valid, invalid = split_valid_invalid(
            with_utc_ntz_timestamps(enricher(views)), ENRICHED_VIEW
        )
        run.table("valid_views").append(cast_to_schema(valid, ENRICHED_VIEW), batch_id)
        quarantine.append(invalid, batch_id)

    run.each_batch(_stream_views(run, data_dir), route_batch)
    return quarantine.read()


@job
def avro_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export enriched views as Avro files with a non-nullable schema, quarantining rows with nulls."""
    outputs = OutputDirectory(spark, output_dir)
    valid, invalid = split_valid_invalid(
        read_views_with_gender(spark, data_dir), ENRICHED_VIEW
    )
    outputs.publish("quarantine", invalid)
    return AvroTable(
        spark, outputs.path("enriched_views"), "EnrichedView", ENRICHED_VIEW
    ).publish(valid)


@job
def avro_records_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Export the enriched view stream as Avro files, using a nullable schema so that no view is dropped.

    User genders and the hot keys for the skewed join come from a snapshot of the stored logs at job start.
    """
    run = run or StreamRun(spark)
    schema = ENRICHED_VIEW.toNullable()
    users = materialize(read_user_genders(spark, data_dir))
    views = cast_to_schema(
        enrich_views(
            _stream_views(run, data_dir),
            users,
            read_available_data(spark, data_dir, PAGEVIEWS),
        ),
        schema,
    )
    return run.to_files(
        views,
        "enriched_views",
        file_format=AVRO_FORMAT,
        **build_avro_options("EnrichedView", schema)
    )


@job
def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that match the non-nullable enriched schema, projected to its fields."""
    valid, _ = split_valid_invalid(
        read_views_with_gender(spark, data_dir), ENRICHED_VIEW
    )
    return cast_to_schema(valid, ENRICHED_VIEW)


@job
def rekey_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each view with a composite key of gender and page, for consumers that aggregate by both."""
    views = rekey_by_fields(
        read_views_with_gender(spark, data_dir), ["gender", "pageid"]
    )
    return with_utc_ntz_timestamps(views.select("msg_key", *VIEW_COLUMNS, "gender"))


@job
def stream_table_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored view with the user's gender as of the view's event time."""
    views = read_dataset(spark, data_dir, PAGEVIEWS).select(
        *LOG_POSITION, *VIEW_COLUMNS
    )
    return with_utc_ntz_timestamps(
        with_profile_asof(views, read_dataset(spark, data_dir, USER_CHANGES)).drop(
            DELETE_FLAG_COLUMN
        )
    )


@job
def stream_table_asof_join_stream(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Enrich each streamed view with gender as of its event time, reading profile changes as a second stream.

    Each view, however late, is joined once against all changes stored by the time it is processed.
    """
    run = run or StreamRun(spark)
    sink = run.table("enriched_views")

    def write_batch(enriched: DataFrame, batch_id: int) -> None:
        sink.append(with_utc_ntz_timestamps(enriched), batch_id)

    foreach_batch_with_profile_asof(
        _stream_views(run, data_dir),
        run.stream(data_dir, USER_CHANGES),
        run,
        write_batch,
    )
    return sink.read()


@job
def gender_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how gender attribution shifts when a backfill uses current instead of point-in-time profiles."""
    changes = read_dataset(spark, data_dir, USER_CHANGES)
    user_totals = (
        with_profile_asof(read_dataset(spark, data_dir, PAGEVIEWS), changes)
        .groupBy("userid", col("gender").alias("gender_then"))
        .agg(count("*").alias("views"), F.sum("viewtime").alias("viewtime"))
    )
    return (
        with_profile(user_totals, get_current_profiles(changes))
        .groupBy("gender_then", col("gender").alias("gender_now"))
        .agg(
            F.sum("views").alias("views"),
            F.sum("viewtime").alias("totalviewtime"),
            count("userid").alias("usercount"),
        )
    )


@job
def unmatched_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and users by hour and as-of join status, to show why views have no gender."""
    changes = read_dataset(spark, data_dir, USER_CHANGES)
    status = (
        when(isnull("userid"), "anonymous")
        .when(isnull("is_known"), "unknown")
        .when(isnull(DELETE_FLAG_COLUMN), "not_yet")
        .when(col(DELETE_FLAG_COLUMN), "deleted")
        .when(~col("has_gender"), "no_gender")
        .otherwise("matched")
    )
    user_totals = (
        with_profile_asof(read_dataset(spark, data_dir, PAGEVIEWS), changes)
        .groupBy(
            truncate_timestamp("ts", HOUR).alias("hour_start"),
            "userid",
            DELETE_FLAG_COLUMN,
            isnotnull("gender").alias("has_gender"),
        )
        .agg(count("*").alias("views"))
    )
    known_users = changes.select("userid", lit(True).alias("is_known")).distinct()
    return with_utc_ntz_timestamps(
        with_profile(user_totals, known_users)
        .groupBy("hour_start", status.alias("status"))
        .agg(F.sum("views").alias("views"), count("userid").alias("usercount"))
    )


def _stream_views(run: StreamRun, data_dir: str) -> DataFrame:
    return run.stream(data_dir, PAGEVIEWS).select(*LOG_POSITION, *VIEW_COLUMNS)
