import os
import signal
import threading
import time
from pathlib import Path

import pytest

from tests.helpers import SiteFixture, at, collect_row_counts
from viewtide import Table
from viewtide.cli import build_parser, main, run_job
from viewtide.plans import JOBS


@pytest.fixture
def site(spark, tmp_path):
    return (
        SiteFixture(tmp_path)
        .changes(("u", 0, "F"))
        .views((1, "u", "a", 5), (2, "u", "b", 7), (45, "u", "a", 1))
    )


def build_cli_args(site, job_name, options=""):
    return [job_name, "--data", site.data, "--output", site.output, *options.split()]


def test_help_lists_subcommand_for_every_job():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    assert parser.parse_args(
        "grace_period_sweep --data d --output o --graces 5 50".split()
    ).graces == [5, 50]


def test_batch_job_applies_window_and_depth_options(spark, site, capsys):
    main(
        build_cli_args(
            site, "top_pages", "--window-size 30 --hop 30 --depth 1 --show 5"
        )
    )
    stored_df = Table(spark, f"{site.output}/top_pages").read()
    assert collect_row_counts(stored_df, "window_end", "pageid") == {
        (at(30), "b"): 1,
        (at(60), "a"): 1,
    }
    assert "totalviewtime" in capsys.readouterr().out


def test_report_is_written_to_table_named_after_job(spark, site):
    main(build_cli_args(site, "page_moves", "--gap 10"))
    assert collect_row_counts(Table(spark, f"{site.output}/page_moves").read()) == {
        ("a", "b", 1, 1, 1.0): 1
    }


def test_streaming_job_shuts_down_gracefully_on_sigterm(spark, site):
    def send_sigterm_after_first_batch():
        for _ in range(600):
            if list(Path(site.output).glob("*/checkpoint/commits/0")):
                break
            time.sleep(0.1)
        if spark.streams.active:
            os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_after_first_batch, daemon=True).start()
    cli_args = build_cli_args(
        site, "top_pages_stream", "--window-size 30 --hop 30 --grace 15 --depth 1"
    )
    result_df = run_job(
        spark, build_parser().parse_args([*cli_args, "--trigger", "1 second"])
    )
    assert collect_row_counts(result_df, "window_end", "pageid") == {(at(30), "b"): 1}
    assert not spark.streams.active
