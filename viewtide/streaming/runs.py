"""Start, stop and resume a streaming job."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from viewtide.operators.windows import Windows
from viewtide.schemas import Dataset
from viewtide.session import is_local, session_settings, get_unset_settings
from viewtide.sources import files
from viewtide.sources.logs import dataset_path, read_dataset, stream_dataset
from viewtide.sources.tables import OutputDirectory, PartitionSpec, Table
from viewtide.sources.workspace import create_scratch_dir
from viewtide.streaming.backlog import OrderedSource, UnreadFiles, release_ordered_rows

# Keep state on disk rather than in executor memory, and upload only the changelog on each commit.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each state store has an in-memory write buffer, so use small buffers when the store count grows with the input.
SMALL_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}

# A query copies the session config at startup, so query starts must be serialized across threads.
_QUERY_START_LOCK = threading.Lock()

# Sentinel position that sorts before every row.
MIN_LONG = -(2**63)

BatchHandler = Callable[[DataFrame, int], None]


class StreamRun:
    """Manage a streaming job's trigger and its checkpoint, state and output locations.

    Restarting a job with the same ``output_dir`` resumes from its checkpoint. With ``fresh``, it
    starts from scratch in a new generation subdirectory and leaves the previous one intact.

    Without a ``trigger`` interval, the job processes the available data and returns. With one, it runs
    until ``stop`` is called. ``max_files`` limits the files per micro-batch without affecting results.
    If ``deliveries`` exceeds one, a copy of a stored log is replayed in that many chunks, stopping after each.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        *,
        trigger: str | None = None,
        max_files: int | None = None,
        deliveries: int = 1,
        fresh: bool = False,
    ):
        if trigger and deliveries > 1:
            raise ValueError(
                "a replay in deliveries ends by itself, so it takes no trigger"
            )
        root = OutputDirectory(spark, output_dir).folder
        generations = [
            int(path.rpartition("-")[2])
            for path in files.glob_paths(spark, f"{root}/generation-*")
        ]
        generation = max(generations) + fresh if generations else 1
        self.spark = spark
        self.folder = f"{root}/generation-{generation}"
        self.trigger = trigger
        self.max_files = max_files
        self.deliveries = deliveries
        self._replay_folder = f"{self.folder}/replay" if output_dir else None
        self._tables: dict[str, Table] = {}
        self._checkpoint = f"{self.folder}/checkpoint"
        self._streamed: dict[str, tuple[str, Dataset]] = {}
        self._stopping = threading.Event()
        files.make_directory(spark, self.folder)

    def table(self, name: str, partition_spec: PartitionSpec | None = None) -> Table:
        """Return the job's state or output table with the given name."""
        return self._tables.setdefault(
            name, Table(self.spark, f"{self.folder}/{name}", partition_spec)
        )

    def pin(self, windows: Windows) -> None:
        """Record the window size and hop, and raise if the existing state was built with different ones."""
        path = f"{self.folder}/windows.txt"
        requested_spec = f"windows of {windows.size} s every {windows.hop} s"
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, requested_spec)
        elif (saved_spec := files.read_text(self.spark, path)) != requested_spec:
            raise ValueError(
                f"{self.folder} holds state for {saved_spec}; start fresh to use {requested_spec}"
            )

    def stream(self, data_dir: str, dataset: Dataset) -> DataFrame:
        """Read a dataset as a stream using this run's micro-batch size."""
        self._streamed[dataset.name] = data_dir, dataset
        return stream_dataset(self.spark, data_dir, dataset, self.max_files)

    def feed(
        self, data_dir: str, dataset: Dataset, order_by: Column | str
    ) -> Iterator[DataFrame]:
        """Yield the dataset's stream once per delivery, splitting it into roughly equal ranges of ``order_by``."""
        if self.deliveries == 1:
            return iter([self.stream(data_dir, dataset)])
        position = (col(order_by) if isinstance(order_by, str) else order_by).cast(
            "double"
        )
        quantiles = [i / self.deliveries for i in range(1, self.deliveries)]
        log_df = read_dataset(self.spark, data_dir, dataset)
        boundaries = (
            log_df.agg(percentile_approx(position, quantiles, 100)).first()[0] or []
        )
        return self.replay(log_df, dataset, position, boundaries)

    def replay(
        self,
        log_df: DataFrame,
        dataset: Dataset,
        position: Column,
        boundaries: Sequence,
    ) -> Iterator[DataFrame]:
        """Replay a stored log in chunks, using ``boundaries`` as inclusive upper bounds on ``position``.

        The log is split once per run directory, so a resumed replay delivers no duplicates.
        """
        spark = self.spark
        replay_dir = self._replay_folder or create_scratch_dir(self.spark)
        pending_dir = f"{replay_dir}/pending"
        input_dir = dataset_path(replay_dir, dataset)
        if not files.exists(spark, pending_dir):
            staging_dir = f"{pending_dir}-{uuid.uuid4().hex}"
            delivery_index = sum(
                ((position > boundary).cast("int") for boundary in boundaries), lit(0)
            )
            log_df.withColumn("delivery", delivery_index).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
            files.make_directory(spark, input_dir)
            files.move(spark, staging_dir, pending_dir)
        for partition in (f"delivery={i}" for i in range(len(boundaries) + 1)):
            if files.exists(spark, f"{pending_dir}/{partition}"):
                files.move(
                    spark, f"{pending_dir}/{partition}", f"{input_dir}/{partition}"
                )
            elif not files.exists(spark, f"{input_dir}/{partition}"):
                log_df.filter(lit(False)).write.parquet(f"{input_dir}/{partition}")
            yield self.stream(replay_dir, dataset)
            if self._stopping.is_set():
                return

    def to_files(
        self,
        stream: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options,
    ) -> DataFrame:
        """Append a stream to a file sink with exactly-once semantics and return the sink's contents."""
        path = f"{self.folder}/{name}"
        writer = stream.writeStream.format(file_format).options(path=path, **options)
        self._run(writer.partitionBy(*partition_by) if partition_by else writer)
        return (
            self.spark.read.format(file_format)
            .options(**options)
            .schema(stream.schema)
            .load(path)
        )

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each micro-batch of a stateless stream and its batch ID.

        A failed batch is retried with the same ID, which the handler passes to its
        table writes to make them idempotent.
        """
        self._run(stream.writeStream.foreachBatch(handler))

    def each_batch_in_order(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        position: Column | None = None,
        after: Sequence[Dataset] = (),
    ) -> None:
        """Like ``each_batch``, for a handler whose result depends on how rows are split across batches.

        Regardless of file layout, backlog rows reach the handler in ``position`` order (event time
        by default), and only once the backlogs of the datasets in ``after`` have been read.
        """
        position, buffer_table = (
            unix_micros("ts") if position is None else position
        ), self.table("waiting_rows")
        if not self.max_files and not buffer_table.exists():
            return self.each_batch(stream, handler)
        sources = [
            OrderedSource(
                data_dir, dataset, lit(MIN_LONG) if dataset in after else position
            )
            for data_dir, dataset in self._streamed.values()
        ]
        unread = UnreadFiles(
            self.spark, self._checkpoint, sources, keep_looking=bool(self.trigger)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (
                ready_df := release_ordered_rows(
                    batch_df, batch_id, position, buffer_table, unread.least_position
                )
            ) is not None:
                handler(ready_df, batch_id)

        self.each_batch(stream, process_batch)

    def each_result(
        self, aggregated_df: DataFrame, handler: BatchHandler, output_mode: str
    ) -> None:
        """Like ``each_batch``, for the results of a streaming aggregation in ``output_mode``.

        Each batch is fully materialized once, regardless of how the handler uses it. Spark disables adaptive
        query execution for stateful queries, so it is re-enabled to handle skew in the handler's joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if batch_df.persist().count() or batch_id == 0:
                    with session_settings(
                        batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                    ):
                        handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        self._run(
            aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
                process_batch
            )
        )

    def stop(self) -> None:
        """Signal the job to stop. Safe to call from another thread or a signal handler."""
        self._stopping.set()

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        defaults = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # The state partition count can't be reduced later, and 200 stores is excessive in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _QUERY_START_LOCK, session_settings(
            self.spark, get_unset_settings(self.spark, defaults)
        ):
            query = (
                writer.option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            while not (
                (has_finished := query.awaitTermination(1)) or self._stopping.is_set()
            ):
                pass
        finally:
            query.stop()
        if (
            has_finished
            and not self.trigger
            and self._last_batch("offsets") == self._last_batch("commits")
        ):
            # No batch will be retried, so state from before the last batch can be purged.
            for table in self._tables.values():
                table.purge()

    def _last_batch(self, log_name: str) -> int:
        return max(
            map(
                int,
                filter(
                    str.isdigit,
                    files.list_directory(self.spark, f"{self._checkpoint}/{log_name}"),
                ),
            ),
            default=-1,
        )
