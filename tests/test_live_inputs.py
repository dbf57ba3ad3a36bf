"""Check that a running streaming job picks up profile changes and newly registered schemas."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tests import plain_avro
from tests.helpers import SiteFixture, write_dataset_file, at, collect_row_counts
from viewtide import StreamRun, Windows
from viewtide.plans.messages import land_topics_stream
from viewtide.plans.ranking_streams import top_pages_stream
from viewtide.schemas import WIRE_MESSAGES, WRITER_SCHEMAS


def run_two_batches(spark, base_dir, job, between_batches):
    run = StreamRun(spark, base_dir / "run", trigger="200 milliseconds")

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 180
        while not (
            Path(f"{run.folder}/checkpoint/commits/{batch_id}").exists()
            or future.done()
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, run)
        try:
            wait_for_commit(0)
            between_batches()
            wait_for_commit(1)
        finally:
            run.stop()
    return future.result()


def test_profile_change_during_run_applies_to_subsequent_views(spark, tmp_path):
    site = (
        SiteFixture(tmp_path)
        .changes(("u", 0, "F"), ("gone", 0, "F"))
        .views((1, "u", "p", 1))
    )

    def append_changes_and_views():
        site.changes(("u", 2, "M"), ("new", 2, "M"), ("gone", 2, None))
        site.views(
            (3, "u", "p", 10),
            (4, "new", "p", 100),
            (5, "gone", "p", 1_000),
            (60, "u", "p", 0),
        )

    published = run_two_batches(
        spark,
        tmp_path,
        lambda run: top_pages_stream(spark, site.data, run, Windows(60, 60)),
        append_changes_and_views,
    )
    assert collect_row_counts(published, "gender", "totalviewtime") == {
        ("F", 1): 1,
        ("M", 110): 1,
        (None, 1_000): 1,
    }


def test_uses_schema_registered_during_run(spark, tmp_path):
    def register_and_send(schema, offset):
        value = plain_avro.encode(
            schema, build=1, userid="u", pageid=f"p{offset}", viewtime=1
        )
        metadata = {
            "topic": "pageviews",
            "log_partition": 0,
            "log_offset": offset,
            "ts": at(0),
        }
        write_dataset_file(tmp_path, WRITER_SCHEMAS, [schema])
        write_dataset_file(tmp_path, WIRE_MESSAGES, [{**metadata, "msg_value": value}])

    register_and_send(plain_avro.VIEW_V1, 1)
    landed = run_two_batches(
        spark,
        tmp_path,
        lambda run: land_topics_stream(spark, tmp_path, run),
        lambda: register_and_send(plain_avro.VIEW_V2, 2),
    )
    assert collect_row_counts(landed.filter("path = '/pageid'"), "value_string") == {
        ("p1",): 1,
        ("p2",): 1,
    }
