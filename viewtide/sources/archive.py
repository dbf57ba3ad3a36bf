"""A view archive partitioned by hour, so that each hour can be rewritten independently."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_distinct, isnull, lit
from pyspark.sql.types import StructType

from viewtide.functions.time import HOUR, period_index
from viewtide.operators.profiles import enrich_views
from viewtide.sources import files
from viewtide.sources.tables import Table
from viewtide.sources.workspace import materialize

ARCHIVE_HOUR = "epoch_hour"

logger = logging.getLogger(__name__)


class HourlyArchive(Table):
    """A table partitioned by the hour of ``ts``. A commit can list the partitions it overwrites."""

    def store(self, views: DataFrame) -> None:
        """Overwrite the archive with ``views``."""
        self.publish(views.withColumn(ARCHIVE_HOUR, period_index("ts", HOUR)))

    def erase_users(self, users: DataFrame) -> DataFrame:
        """Delete all views of ``users`` and return ``erased_views`` and ``erased_users`` counts per hour.

        ``users`` must be distinct. Only affected partitions are rewritten. Their old files are deleted
        if this instance wrote them. Files from earlier runs are moved to ``_outdated`` instead, and
        ``purge`` returns their directories.
        """
        views = enrich_views(
            self.read(), users.select("userid", lit(True).alias("_erase"))
        )
        erased_counts = materialize(
            views.filter("_erase")
            .groupBy(ARCHIVE_HOUR)
            .agg(
                count("*").alias("erased_views"),
                count_distinct("userid").alias("erased_users"),
            )
        )
        affected_hours = erased_counts.agg(collect_list(ARCHIVE_HOUR)).first()[0]
        if affected_hours:
            retained_views = views.filter(
                col(ARCHIVE_HOUR).isin(affected_hours) & isnull("_erase")
            ).drop("_erase")
            self._commit(
                retained_views,
                None,
                replaces=False,
                notes={"takes_over": affected_hours},
            )
        for directory in self.purge():
            logger.warning(
                "%s may still hold erased views; erasure is complete once it is removed",
                directory,
            )
        return erased_counts

    def purge(self) -> list[str]:
        for directory, hours in self._outdated_hours(
            [commit.path for commit in self._live()]
        ).items():
            for partition_name in (f"{ARCHIVE_HOUR}={hour}" for hour in hours):
                if directory in self._own_folders:
                    self._own_folders[directory].remove(partition_name)
                elif files.exists(self.spark, f"{directory}/{partition_name}"):
                    self._set_aside(f"{directory}/{partition_name}")
        return super().purge()

    def _outdated_hours(self, directories: list[str]) -> dict[str, list[int]]:
        """Map each commit directory to the hours overwritten by later commits."""
        outdated_by_dir, overwritten_hours = {}, set()
        for directory in reversed(directories):
            outdated_by_dir[directory] = sorted(overwritten_hours)
            overwritten_hours.update(self._notes(directory).get("takes_over", []))
        return outdated_by_dir

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy(ARCHIVE_HOUR).mode("append").parquet(folder)

    def _load(self, directories: list[str], schema: StructType) -> DataFrame:
        commit_dfs = [
            self.spark.read.schema(schema)
            .parquet(directory)
            .filter(~col(ARCHIVE_HOUR).isin(hours))
            for directory, hours in self._outdated_hours(directories).items()
        ]
        return reduce(DataFrame.unionByName, commit_dfs)
