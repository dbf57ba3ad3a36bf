"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from viewtide.operators.lookup import DRAWN_ROWS_SETTING
from viewtide.operators.ordered import CHUNK_ROWS_SETTING
from viewtide.operators.ranking import PRUNE_BYTES_SETTING
from viewtide.operators.throttle import THIN_BYTES_SETTING
from viewtide.plans import JOBS
from viewtide.schemas import PAGEVIEWS, USER_CHANGES

START_TIME = datetime(2024, 1, 1)
# Force the large-input code paths, in a time zone with a DST transition during the edge-case logs.
LARGE_INPUT_SETTINGS = {
    CHUNK_ROWS_SETTING: "8",
    DRAWN_ROWS_SETTING: "100",
    PRUNE_BYTES_SETTING: "0",
    THIN_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Europe/London",
}


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def seconds(timestamp):
    return (timestamp - START_TIME).total_seconds()


def write_dataset_file(data_dir, dataset, rows):
    """Write rows, given as dicts, to a new Parquet file in the dataset's directory."""
    dataset_dir = Path(data_dir) / f"{dataset.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(dataset.schema, timestamp_utc=False)
    )
    file_index = len(list(dataset_dir.iterdir()))
    # Rename atomically so a running stream never reads a partial file. Set mtime because streams read in mtime order.
    pq.write_table(table, dataset_dir / "_unfinished")
    os.utime(dataset_dir / "_unfinished", (file_index, file_index))
    (dataset_dir / "_unfinished").rename(dataset_dir / f"part-{file_index:04d}.parquet")


class SiteFixture:
    """Test data builder that writes page views and profile changes to a directory, one file per call."""

    def __init__(self, base_dir):
        self.data = str(base_dir / "data")
        self.output = str(base_dir / "output")
        self._offset = 0

    def views(self, *views, partition=0):
        """Append page views given as (second, userid, pageid, viewtime) tuples."""
        rows = []
        for second, userid, pageid, viewtime in views:
            self._offset += 1
            log_metadata = {
                "log_partition": partition,
                "log_offset": self._offset,
                "arrived_at": at(self._offset),
            }
            rows.append(
                {
                    "ts": at(second),
                    "userid": userid,
                    "pageid": pageid,
                    "viewtime": viewtime,
                    **log_metadata,
                }
            )
        write_dataset_file(self.data, PAGEVIEWS, rows)
        return self

    def wait(self, seconds):
        """Delay the next record's arrival time by ``seconds``."""
        self._offset += seconds
        return self

    def changes(self, *changes):
        """Append profile changes given as (userid, second, gender) tuples. A None gender deletes the user."""
        rows = []
        for userid, second, gender in changes:
            self._offset += 1
            profile = gender and {"gender": gender}
            rows.append(
                {
                    "userid": userid,
                    "log_offset": self._offset,
                    "ts": at(second),
                    "profile": profile,
                }
            )
        write_dataset_file(self.data, USER_CHANGES, rows)
        return self


def connect(data_dir):
    """Return a DuckDB connection with a view for each dataset in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def run_query(data_dir, sql):
    return connect(data_dir).execute(sql).fetchall()


def get_reference_sql(job_name):
    """Return the job's reference SQL query, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


def run_in_parallel(request, test_func, task):
    """Run ``task`` concurrently for each selected ``name`` parameter of a test and return the futures by name.

    Jobs on small inputs are dominated by single-threaded planning, so running several at once adds little time.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task, name) for name in names}


def collect_row_counts(df, *columns):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df, data_dir, sql):
    return assert_table_matches_sql(df.toArrow(), data_dir, sql)


def assert_table_matches_sql(table, data_dir, sql):
    """Assert that the schema and rows match the query result, ignoring order and comparing floats approximately."""
    conn = connect(data_dir)
    actual, expected = conn.from_arrow(table), conn.sql(sql)
    assert dict(zip(actual.columns, actual.types)) == dict(
        zip(expected.columns, expected.types)
    )
    sort_columns = sorted(
        zip(actual.columns, actual.types), key=lambda column: column[1] == "DOUBLE"
    )
    columns = ", ".join(f'"{name}"' for name, _ in sort_columns)
    actual, expected = (
        relation.select(columns).order(columns).fetchall()
        for relation in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    return len(actual)
