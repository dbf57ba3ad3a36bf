"""Join a stream of page views to the user profile changelog."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from viewtide.operators.changelog import (
    DELETE_FLAG_COLUMN,
    latest_by_key,
    project_values,
)
from viewtide.operators.lookup import is_broadcastable, salted_lookup
from viewtide.operators.profiles import enrich_views, with_profile_asof
from viewtide.operators.records import split_valid_invalid
from viewtide.operators.sizes import estimate_row_count
from viewtide.schemas import ENRICHED_VIEW, LOG_POSITION, MESSAGE_FIELDS, USER_CHANGES
from viewtide.sources.logs import read_dataset, read_files, list_dataset_files
from viewtide.sources.tables import KeyedTable, OutputDirectory
from viewtide.sources.wire import (
    MessageCodec,
    dead_letters,
    extract_user_changes,
    extract_views,
)
from viewtide.streaming.runs import BatchHandler, StreamRun


class CurrentGenderEnricher:
    """Enriches each micro-batch of views with the latest ``gender`` available at processing time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        scratch = OutputDirectory(spark)
        self._users = scratch.table("users")
        self._joined = scratch.table("joined")
        changes = read_dataset(spark, data_dir, USER_CHANGES)
        self._merged_files = set(changes.inputFiles())
        self._current = self._merge(changes)

    def __call__(self, views: DataFrame) -> DataFrame:
        """Enrich views for repeated reads, materializing the result if the join requires a shuffle."""
        joined = self.join(views)
        return (
            joined if is_broadcastable(self._current) else self._joined.replace(joined)
        )

    def join(self, views: DataFrame) -> DataFrame:
        """Enrich views for a single read. Hot keys and anonymous users are salted to reduce skew."""
        if (
            new_files := set(
                list_dataset_files(self._spark, self._data_dir, USER_CHANGES)
            )
            - self._merged_files
        ):
            self._current = self._merge(
                read_files(self._spark, USER_CHANGES, new_files)
            )
            self._merged_files |= new_files
        return salted_lookup(
            views, self._current, "userid", "ts", size=estimate_row_count(views)
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        changes = self._users.union(
            project_values(
                changes.select("userid", "log_offset", "profile"), ["gender"]
            )
        )
        latest = self._users.replace(latest_by_key(changes, ["userid"], ["log_offset"]))
        return latest.filter(isnotnull("userid") & ~col(DELETE_FLAG_COLUMN)).select(
            "userid", "gender"
        )


def foreach_batch_with_history(
    views: DataFrame,
    changes: DataFrame,
    run: StreamRun,
    handler: Callable[[DataFrame, DataFrame, int], None],
    position: Column | None = None,
) -> None:
    """Call ``handler`` with each micro-batch of views and all profile changes read so far.

    Views are buffered until the existing changes have been read. The full history is retained, so a view
    can be matched to the profile as of its event time no matter how late it arrives.
    """
    history = run.table("profile_history")
    combined = views.unionByName(
        changes.select(struct("*").alias("change")), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history.append(batch.filter(isnotnull("change")).select("change.*"), batch_id)
        handler(batch.filter(isnull("change")).drop("change"), history.read(), batch_id)

    run.each_batch_in_order(combined, process_batch, position, after=[USER_CHANGES])


def foreach_batch_with_profile_asof(
    views: DataFrame, changes: DataFrame, run: StreamRun, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch of views, with ``gender`` and ``change_offset`` as of event time."""
    joined_table = OutputDirectory(run.spark).table("joined")

    def process_batch(batch: DataFrame, history: DataFrame, batch_id: int) -> None:
        handler(
            joined_table.replace(
                with_profile_asof(batch, history).drop(DELETE_FLAG_COLUMN)
            ),
            batch_id,
        )

    foreach_batch_with_history(views, changes, run, process_batch)


def foreach_decoded_batch(
    messages: DataFrame,
    run: StreamRun,
    get_codec: Callable[[], MessageCodec],
    handler: BatchHandler,
) -> None:
    """Decode the views and users topics, and call ``handler`` on views enriched with the latest known gender.

    Undecodable messages go to the run's ``dead_letters`` table. Views missing a field of the enriched
    record go to its ``quarantine`` table.
    """
    profiles = KeyedTable(run.table("profiles"), ["userid"], LOG_POSITION)
    scratch = OutputDirectory(run.spark)
    decoded_table = scratch.table("decoded")
    enriched_table = scratch.table("enriched")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_table.replace(get_codec().decode(batch, MESSAGE_FIELDS))
        run.table("dead_letters").append(dead_letters(decoded), batch_id)
        profiles.upsert(
            latest_by_key(extract_user_changes(decoded), ["userid"], LOG_POSITION),
            batch_id,
        )
        enriched = enrich_views(
            extract_views(decoded), profiles.read().select("userid", "gender")
        )
        valid_views, invalid_views = split_valid_invalid(
            enriched_table.replace(enriched), ENRICHED_VIEW
        )
        run.table("quarantine").append(invalid_views, batch_id)
        handler(valid_views, batch_id)

    run.each_batch(messages, process_batch)
