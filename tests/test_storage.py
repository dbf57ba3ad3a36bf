import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    SiteFixture,
    assert_matches_sql,
    run_query,
    seconds,
    collect_row_counts,
)
from viewtide import StreamRun, Table
from viewtide.plans.enrichment import avro_records, avro_records_stream
from viewtide.plans.users import (
    changelog_to_table,
    user_changelog_compaction,
    user_snapshot_merge,
)
from viewtide.plans.users_sql import CHANGELOG_TO_TABLE
from viewtide.plans.view_log import erase_deleted_users
from viewtide.schemas import ENRICHED_VIEW, USER_CHANGES
from viewtide.sources import files, tables
from viewtide.sources.archive import HourlyArchive
from viewtide.sources.avro_files import stream_avro
from viewtide.sources.logs import read_dataset, stream_dataset
from viewtide.sources.tables import KeyedTable
from viewtide.sources.workspace import materialize, run_with_cleanup, get_shared_dir


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_reads_latest_overwrite_and_subsequent_appends(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert not table.exists()
    table.append(spark.range(0, 2))
    table.replace(spark.range(2, 3), clock=7)
    table.append(spark.range(3, 4))
    assert (
        ids(table.read()),
        ids(table.read(before=2)),
        ids(table.read(before=1)),
    ) == ([2, 3], [2], [0, 1])
    assert table.note("clock", before=2) == 7


def test_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2), 0)
    Table(spark, tmp_path).append(spark.range(2), 0)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made to fail')) AS id"
            ),
            1,
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(5, 6), 1)) == [5]


def test_table_instance_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("someone else's")
    Table(spark, tmp_path).replace(spark.range(1))
    table = Table(spark, tmp_path)
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert len(list(tmp_path.glob("write=*"))) == 2
    assert [ids(spark.read.parquet(stale_dir)) for stale_dir in table.purge()] == [[0]]
    assert (
        len(list(tmp_path.glob("write=*"))) == 1 and (tmp_path / "readme.txt").exists()
    )


def test_parquet_readers_see_no_stale_or_duplicate_rows_after_reruns(spark, tmp_path):
    site = SiteFixture(tmp_path)
    for gender in "FMO":
        changelog_to_table(spark, site.changes(("u", 0, gender)).data, site.output)
    assert collect_row_counts(spark.read.parquet(f"{site.output}/users"), "gender") == {
        ("O",): 1
    }
    assert pq.read_table(f"{site.output}/users")["gender"].to_pylist() == ["O"]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    for start in (0, 5):
        table = Table(spark, tmp_path)
        for version in range(start, start + 6):
            table.append(
                spark.range(version, version + 1, numPartitions=1),
                version,
                clock=version,
            )
    assert len(list(tmp_path.glob("write=*"))) == 3
    assert (
        ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == list(range(11))
    )
    assert (ids(table.read(before=10)), table.note("clock", before=9)) == (
        list(range(10)),
        8,
    )


def test_stale_upsert_does_not_restore_deleted_key_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = KeyedTable(Table(spark, tmp_path), ["key"], ["offset"])
    for change in [
        ("a", 1, False),
        ("a", 5, True),
        (None, 2, False),
        ("a", 3, False),
        (None, 1, True),
    ]:
        table.upsert(
            spark.createDataFrame([change], "key string, offset int, is_delete boolean")
        )
    assert collect_row_counts(table.read()) == {(None, 2): 1}
    assert table.changelog.read(before=4).count() == 2


@pytest.mark.parametrize("reader", [read_dataset, stream_dataset])
def test_reader_fails_fast_on_missing_columns(spark, tmp_path, reader):
    invalid_df = spark.sql(
        "SELECT 'u' AS userid, now() AS ts, struct(1L AS registertime, '' AS regionid) AS profile"
    )
    invalid_df.write.parquet(str(tmp_path / "user_changes.parquet"))
    with pytest.raises(
        ValueError, match="log_offset, profile.gender, profile.interests"
    ):
        reader(spark, tmp_path, USER_CHANGES)


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_cleanup_deletes_only_intermediate_files_created_by_job(spark):
    external_df = materialize(spark.range(3))
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(materialize(external_df))
        return materialize(intermediate_dfs[0]).filter("id > 0")

    assert ids(run_with_cleanup(run_job)) == [1, 2] and ids(external_df) == [0, 1, 2]
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def read_user_ids(directory):
    return {
        user
        for path in Path(directory).rglob("*.parquet")
        for user in pq.read_table(path)["userid"].to_pylist()
    }


def test_erasure_physically_deletes_rows_and_is_idempotent(spark, tmp_path):
    site = SiteFixture(tmp_path).changes(
        ("gone", 0, "F"), ("gone", 1, None), ("back", 0, None), ("back", 1, "M")
    )
    site.views(
        (1, "gone", "p", 1),
        (2, "back", "p", 1),
        (3_600, "gone", "p", 1),
        (7_200, None, "p", 1),
    )
    for expected in (
        [(0, 1, 1, 1), (3_600, 0, 1, 1), (7_200, 1, 0, 0)],
        [(0, 1, 0, 0), (7_200, 1, 0, 0)],
    ):
        report = erase_deleted_users(spark, site.data, site.output).collect()
        assert sorted((seconds(hour), *counts) for hour, *counts in report) == expected
        assert read_user_ids(f"{site.output}/archive") == {"back", None}


def test_erasure_reports_stale_files_from_previous_run(spark, tmp_path):
    site = (
        SiteFixture(tmp_path)
        .changes(("u", 0, "F"))
        .views((1, "u", "p", 1), (3_600, "other", "p", 1))
    )
    erase_deleted_users(spark, site.data, site.output)
    erase_deleted_users(spark, site.changes(("u", 5, None)).data, site.output)
    archive = HourlyArchive(spark, f"{site.output}/archive")
    assert collect_row_counts(archive.read(), "userid") == {("other",): 1}
    assert collect_row_counts(spark.read.parquet(archive.path), "userid") == {
        ("other",): 1
    }
    pending_deletions = Table(spark, f"{site.output}/still_to_remove").read().collect()
    assert [read_user_ids(row.folder) for row in pending_deletions] == [{"u"}]


def test_snapshot_merge_is_idempotent(spark, awkward_dir, tmp_path):
    expected = collect_row_counts(
        user_snapshot_merge(spark, awkward_dir, tmp_path), "userid", "gender"
    )
    rerun_df = user_snapshot_merge(spark, awkward_dir, tmp_path)
    assert (
        collect_row_counts(rerun_df.filter("outcome = 'kept'"), "userid", "gender")
        == expected
    )
    null_key_count = run_query(
        awkward_dir, "SELECT count(*) FROM user_snapshot WHERE userid IS NULL"
    )
    assert [(Table(spark, tmp_path / "quarantine").read().count(),)] == null_key_count


def test_compacted_changelog_produces_same_user_table(spark, awkward_dir, tmp_path):
    user_changelog_compaction(spark, awkward_dir, tmp_path)
    Table(spark, tmp_path / "user_changes").read().write.parquet(
        str(tmp_path / "user_changes.parquet")
    )
    assert_matches_sql(
        changelog_to_table(spark, tmp_path), awkward_dir, CHANGELOG_TO_TABLE
    )


def test_avro_export_uses_non_nullable_schema_without_data_loss(
    spark, awkward_dir, tmp_path
):
    written_count = avro_records(spark, awkward_dir, tmp_path).count()
    quarantined_count = Table(spark, tmp_path / "quarantine").read().count()
    assert [(written_count + quarantined_count,)] == run_query(
        awkward_dir, "SELECT count(*) FROM pageviews"
    )
    content = next(tmp_path.rglob("*.avro")).read_bytes().decode("latin-1")
    schema, _ = json.JSONDecoder().raw_decode(
        content, content.index('{"type":"record"')
    )
    fields = [(field["name"], field["type"]) for field in schema["fields"]]
    assert fields == [
        ("userid", "string"),
        ("pageid", "string"),
        ("viewtime", "long"),
        ("gender", "string"),
    ]


def test_avro_output_is_readable_as_streaming_source(spark, awkward_dir):
    export_run = StreamRun(spark)
    written_df = avro_records_stream(spark, awkward_dir, export_run)
    stream_df = stream_avro(
        spark,
        f"{export_run.folder}/enriched_views",
        "EnrichedView",
        ENRICHED_VIEW.toNullable(),
    )
    assert collect_row_counts(
        StreamRun(spark).to_files(stream_df, "copy")
    ) == collect_row_counts(written_df)
