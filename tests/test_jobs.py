"""Tests for job ordering, retries, restarts and side outputs. All personal data is synthetic."""

import logging
import os
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake.jobs import landing, stages
from rosterlake.jobs.backfill import backfill_days
from rosterlake.jobs.compaction import compact_partitions, count_files_per_partition
from rosterlake.jobs.gate import run_gated_refresh
from rosterlake.jobs.incremental import IncrementalIngest
from rosterlake.jobs.landing import (
    source_files_from_folder,
    land_manifest,
    source_files_from_tables,
)
from rosterlake.jobs.publish import publish_parquet, record_listing, republish_from_raw
from rosterlake.jobs.quarantine import split_malformed
from rosterlake.jobs.refresh import FeedRefresh, run_daily_refresh, run_typed_refresh
from rosterlake.jobs.stages import (
    NO_RETRY,
    RETRY_ONCE,
    RunLog,
    StageFailedError,
    run_stages,
)
from rosterlake.queries.sandbox import RUN_AT
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import scan_csv_records
from rosterlake.storage.folders import Folder
from rosterlake.storage.lake import EMPLOYEES_PARQUET, PROCESSED, RAW, RUNS
from rosterlake.warehouse import connect
from tests.helpers import (
    HEADER,
    collect_multiset,
    with_failing_row,
    get_executed_plan,
    get_downstream_nodes,
    table,
    write_files,
)

LAB = '[{"dept_id": 1, "dept_name": "Lab", "location": "Oslo", "budget": 10}]'


def make_file_drops_df(spark, *contents, first_id=1):
    records = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, first_id)
    ]
    return table(spark, "employee_files", records)


def make_input_dfs(spark, *lines):
    return make_file_drops_df(spark, "\n".join([HEADER, *lines])), make_file_drops_df(
        spark, LAB, first_id=2
    )


def snapshot_files(folder):
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*.*")
    }


@pytest.fixture
def target(spark, lake):
    return connect(spark, lake.path("warehouse"))


class FakeStages:
    """Three fake stages that record their calls and fail a configurable number of times."""

    def __init__(self, **failures):
        self.calls, self.failures = [], Counter(failures)
        self.stages = {name: lambda name=name: self.run(name) for name in "abc"}

    def run(self, name):
        self.calls.append(name)
        if self.failures[name]:
            self.failures[name] -= 1
            raise OSError("store unavailable")
        return {name: 1}


def test_failed_stage_is_retried_once_after_two_minutes(spark, lake, monkeypatch):
    sleep_calls, pipeline = [], FakeStages(b=1)
    monkeypatch.setattr(stages, "sleep", sleep_calls.append)
    assert run_stages(pipeline.stages, RunLog(spark, lake.root), RETRY_ONCE) == {
        "a": 1,
        "b": 1,
        "c": 1,
    }
    assert (pipeline.calls, sleep_calls) == (list("abbc"), [120])


def test_second_failure_aborts_run_and_next_run_resumes_from_failed_stage(spark, lake):
    pipeline = FakeStages(b=2)
    immediate_retry = stages.RetryPolicy(delay=timedelta(0))
    with pytest.raises(StageFailedError, match="stage b"):
        run_stages(pipeline.stages, RunLog(spark, lake.root), immediate_retry)
    assert pipeline.calls == list("abb")
    assert run_stages(pipeline.stages, RunLog(spark, lake.root), immediate_retry) == {
        "a": 1,
        "b": 1,
        "c": 1,
    }
    assert pipeline.calls == list("abb" + "bc")
    run_stages(pipeline.stages, RunLog(spark, lake.root), immediate_retry)
    assert pipeline.calls == list("abb" + "bc" + "abc")

    failures_df = RunLog(spark, lake.root).read().where("status = 'failed'")
    assert collect_multiset(failures_df, "run_no", "attempt", "error") == {
        (1, n, "OSError: store unavailable"): 1 for n in (1, 2)
    }


@pytest.mark.parametrize("refresh", [run_typed_refresh, run_daily_refresh])
def test_rerun_with_smaller_input_overwrites_all_outputs(spark, lake, target, refresh):
    refresh(
        source_files_from_tables(
            *make_input_dfs(spark, "1,Ada,lab,5,", "2,Bo,lab,6,", f"3,{'x' * 101}")
        ),
        lake,
        target,
        RUN_AT,
    )
    assert collect_multiset(
        spark.read.parquet(lake.rejected_rows), "emp_id", "reason"
    ) == {(3, "name_too_wide"): 1}
    counts = refresh(
        source_files_from_tables(*make_input_dfs(spark, "2,Bo,lab,7,")),
        lake,
        target,
        RUN_AT,
    )
    assert collect_multiset(target.read(), "emp_id", "salary", "location") == {
        (2, 7, "Oslo"): 1
    }
    assert [
        counts[name]
        for name in ("files_landed", "published", "loaded", "rows_rejected")
    ] == [2, 1, 1, 0]


def test_strict_refresh_publishes_nothing_on_invalid_input(spark, lake, target):
    source_files = source_files_from_tables(*make_input_dfs(spark, "1,Ada,lab,much,"))
    with pytest.raises(StageFailedError, match="transform"):
        run_daily_refresh(
            source_files, lake, target, RUN_AT, strict=True, retry=NO_RETRY
        )
    assert (
        not Path(lake.path(PROCESSED)).exists()
        and not Path(lake.path("warehouse")).exists()
    )


def test_quality_gate_blocks_refresh_until_input_passes_validation(spark, lake, target):
    def run_refresh(*file_ids):
        manifest_df = table(
            spark,
            "upload_manifest",
            [{"file_id": file_id, "raw_key": "k"} for file_id in file_ids],
        )
        return run_gated_refresh(
            manifest_df,
            *make_input_dfs(spark, "1,Ada,lab,5,", "1,Ada,lab,much,"),
            lake,
            target,
            RUN_AT,
        )

    blocked_result = run_refresh(1, 2, 3)
    assert not blocked_result.passed and collect_multiset(
        blocked_result.faults.read()
    ) == {("missing_file", 3, None, None): 1}
    assert not Path(lake.path(PROCESSED)).exists()
    assert run_refresh(1, 2).passed and collect_multiset(target.read(), "emp_id") == {
        (1,): 1
    }


def test_landing_is_idempotent_and_keeps_existing_copy_of_missing_file(
    spark, lake, caplog
):
    write_files(lake.root, {"raw/kept": "old", "raw/fixed": "old"})
    entries = [(1, "raw/fixed"), (2, "raw/fixed"), (9, "raw/fixed"), (9, "raw/kept")]
    manifest_df = table(
        spark,
        "upload_manifest",
        [{"file_id": file_id, "raw_key": key} for file_id, key in entries],
    )
    for _ in range(2):
        report = land_manifest(
            manifest_df,
            make_file_drops_df(spark, "first", "second", "unlisted"),
            make_file_drops_df(spark),
            lake,
        )
        assert collect_multiset(
            report.read(), "entry_id", "status", "size_bytes"
        ) == Counter(
            [(1, "replaced", 6), (2, "landed", 6), (3, "missing", 6), (4, "missing", 3)]
        )
    raw_files = {path.name: path.read_text() for path in Path(lake.path(RAW)).iterdir()}
    assert raw_files == {"kept": "old", "fixed": "second"}
    assert "skipped 2 of 4 entries" in caplog.text


def test_landing_reports_invalid_keys_and_writes_remaining_files(spark, lake, tmp_path):
    invalid_keys = [
        "",
        "/raw/a",
        "../a",
        "raw/../../a",
        "raw//a",
        "raw/./a",
        "raw/",
        "a\0b",
        "raw/" + "é" * 128,
    ]
    valid_keys = ["raw/..a", "/".join(["long" * 60] * 5) + "/123456.csv"]
    manifest_df = table(
        spark,
        "upload_manifest",
        [{"file_id": 1, "raw_key": key} for key in [*invalid_keys, *valid_keys]],
    )
    report = land_manifest(
        manifest_df, make_file_drops_df(spark, "text"), make_file_drops_df(spark), lake
    )
    assert collect_multiset(report.read(), "status", "size_bytes") == {
        ("invalid_key", None): len(invalid_keys),
        ("landed", 4): 2,
    }
    assert (
        len(valid_keys[1]) == 1215
        and os.listdir(lake.path(RAW)) == ["..a"]
        and len(os.listdir(tmp_path)) == 1
    )


def test_landing_reports_file_folder_key_conflicts_and_writes_remaining_files(
    spark, lake
):
    write_files(lake.root, {"raw/file": "old", "raw/folder/x": "old"})
    expected = {
        "raw/a": "key_clash",
        "raw/a/b/c": "landed",
        "raw/d": "landed",
        "raw/d/e": "missing",
    }
    expected |= {"raw/file/x": "invalid_key", "raw/folder": "invalid_key"}
    entries = [
        {"file_id": 9 if status == "missing" else 1, "raw_key": key}
        for key, status in expected.items()
    ]
    report = land_manifest(
        table(spark, "upload_manifest", entries),
        make_file_drops_df(spark, "text"),
        make_file_drops_df(spark),
        lake,
    )
    assert collect_multiset(report.read(), "raw_key", "status") == Counter(
        expected.items()
    )


def test_content_is_filtered_by_manifest_then_shuffled_once_without_auto_broadcast(
    other_spark, lake, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        landing,
        "put_objects",
        lambda files_df, *_, **__: captured_dfs.append(files_df.select("content")),
    )
    manifest_df = table(
        other_spark,
        "upload_manifest",
        [{"file_id": n, "raw_key": f"raw/{n}"} for n in (1, 3)],
    )
    land_manifest(
        manifest_df,
        make_file_drops_df(other_spark, "a", "b"),
        make_file_drops_df(other_spark, "c", "d", "e"),
        lake,
    )
    assert collect_multiset(captured_dfs[0]) == Counter([("a",), ("e",)])
    for nodes in get_downstream_nodes(
        get_executed_plan(captured_dfs[0]), "Scan.*content"
    ):
        assert [node for node in nodes if node in ("BroadcastHashJoin", "Exchange")][
            0
        ] == "BroadcastHashJoin"
        assert nodes.count("Exchange") == 1


def test_hidden_source_files_are_visible_to_transform_after_landing(
    spark, lake, target, tmp_path
):
    names = ["_late/1.csv", ".2.csv", "%5Flate/1.csv"]
    source_folder = write_files(
        tmp_path / "in", {name: f"{HEADER}\n{n}" for n, name in enumerate(names)}
    )
    run_typed_refresh(
        source_files_from_folder(spark, source_folder), lake, target, RUN_AT
    )
    assert collect_multiset(target.read(), "emp_id") == Counter(zip(range(3)))


@pytest.mark.parametrize("stage", ["publish", "load"])
def test_refresh_keeps_previous_output_and_resumes_after_mid_write_failure(
    spark, lake, target, monkeypatch, stage
):
    def make_refresh(emp_id):
        feed_df = table(spark, "employees", [{"emp_id": emp_id}])
        return FeedRefresh(
            feed_df,
            table(spark, "departments", []),
            lake,
            target,
            RUN_AT + timedelta(emp_id),
        )

    def collect_output_ids():
        published_df = lake.read(spark, PROCESSED, EMPLOYEES_PARQUET)
        return [df.select("emp_id").collect() for df in (published_df, target.read())]

    make_refresh(1).run(NO_RETRY)
    second_refresh = make_refresh(2)
    writer, method_name = (
        (second_refresh, "publish") if stage == "publish" else (target, "replace")
    )
    with monkeypatch.context() as patch, pytest.raises(StageFailedError, match=stage):
        original_write = getattr(writer, method_name)
        patch.setattr(
            writer,
            method_name,
            lambda df: original_write(with_failing_row(df, "salary")),
        )
        second_refresh.run(NO_RETRY)
    assert collect_output_ids() == [[(1 if stage == "publish" else 2,)], [(1,)]]
    second_refresh.run(NO_RETRY)
    assert collect_output_ids() == [[(2,)], [(2,)]]
    assert (
        next(
            attempt.stage
            for attempt in second_refresh.log.attempts()
            if attempt.run_no == 2
        )
        == stage
    )


def test_reprocessing_does_not_modify_raw_files(spark, lake):
    write_files(
        lake.root,
        {
            "raw/employees/1.csv": f"{HEADER}\n1,Ada,lab,5,",
            "raw/departments/2.json": LAB,
        },
    )
    files_before = snapshot_files(lake.path(RAW))
    assert republish_from_raw(spark, lake, RUN_AT).n_rows == 1
    assert snapshot_files(lake.path(RAW)) == files_before


def test_listing_logs_file_sizes_or_empty_prefix(spark, lake, caplog):
    caplog.set_level(logging.INFO, "rosterlake")
    write_files(lake.root, {"raw/a": "x" * 128})
    for prefix in (RAW, PROCESSED):
        record_listing(spark, lake, prefix)
    assert caplog.messages[::2] == ["raw/a (0.12 KB)", "no files under processed"]


def test_every_published_file_is_listed(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    spark.range(50).write.parquet(lake.path("fifty"))
    publish_parquet(session, lake.path("fifty"), lake)
    listing_df = spark.read.parquet(lake.path(RUNS, "listings", "*"))
    assert listing_df.where("size_kb > 0").select("object_key").distinct().count() == 50


@pytest.fixture
def small_files(spark, lake):
    """Write three daily partitions: ten records in five files, four in one file, and five in one file."""
    for day, (n_records, n_files) in enumerate([(10, 5), (4, 1), (5, 1)], start=1):
        spark.range(n_records, numPartitions=n_files).write.parquet(
            lake.path("days", f"load_date=2024-01-0{day}")
        )
    return lake.path("days")


def test_compaction_minimizes_file_count_and_is_idempotent(spark, small_files):
    expected = collect_multiset(spark.read.parquet(small_files))
    already_compact_files = snapshot_files(f"{small_files}/load_date=2024-01-02")
    assert compact_partitions(spark, small_files, 4) == {"days_compacted": 2}
    assert {
        load_date.day: n_files
        for load_date, n_files in count_files_per_partition(
            spark, small_files
        ).collect()
    } == {1: 3, 2: 1, 3: 2}
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(small_files).rglob("part-*")
        )
        == 4
    )
    files_after = snapshot_files(small_files)
    assert (
        collect_multiset(spark.read.parquet(small_files)) == expected
        and already_compact_files.items() <= files_after.items()
    )
    assert (
        compact_partitions(spark, small_files, 4) == {"days_compacted": 0}
        and snapshot_files(small_files) == files_after
    )


@pytest.mark.parametrize(
    ("n_moves", "delivered_since"), [(0, True), (1, False), (1, True), (2, False)]
)
def test_restarted_compaction_does_not_lose_or_duplicate_rows(
    spark, small_files, monkeypatch, n_moves, delivered_since
):
    expected = collect_multiset(spark.read.parquet(small_files))
    original_move = Folder.move_child
    allowed_moves = iter(range(n_moves))

    def move_or_crash(*args):
        if next(allowed_moves, None) is None:
            raise SystemExit
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "move_child", move_or_crash)
        compact_partitions(spark, small_files, 4)
    if delivered_since:
        spark.range(99, 100).write.parquet(
            f"{small_files}/load_date=2024-01-01", mode="append"
        )
        expected[99, date(2024, 1, 1)] += 1
    compact_partitions(spark, small_files, 4)
    assert collect_multiset(spark.read.parquet(small_files)) == expected
    assert collect_multiset(
        count_files_per_partition(spark, small_files), "n_files"
    ) == Counter(zip([3, 1, 2]))


def test_records_are_accepted_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, lake
):
    def validate_lines(*lines):
        folder = write_files(lake.path(RAW), {"1.csv": "\n".join([HEADER, *lines])})
        return split_malformed(
            scan_csv_records(spark, folder), EMPLOYEE_SCHEMA, lake.path("checked")
        )

    first_result = validate_lines("08,Ada,,,", "1,Bo", 'x,"a,b",c,1.5,e')
    assert collect_multiset(
        first_result.accepted, "record_no", *EMPLOYEE_SCHEMA.names
    ) == {(1, 8, "Ada", None, None, None): 1}
    assert collect_multiset(
        first_result.quarantined, "raw_line", "n_fields", "reason"
    ) == Counter([("1,Bo", 2, "too_few_fields"), ('x,"a,b",c,1.5,e', 5, "bad_emp_id")])
    second_result = validate_lines("2,Cy,,,")
    assert (
        collect_multiset(second_result.accepted, "emp_id"),
        second_result.quarantined.count(),
    ) == ({(2,): 1}, 0)


def test_single_day_backfill_overwrites_only_that_partition(spark, lake):
    def make_feed_df(salary):
        timestamps = [
            datetime(2024, 1, 1, 23, 59, 59, 999_999),
            datetime(2024, 1, 2),
            datetime(2024, 1, 3),
        ]
        return table(
            spark,
            "employees",
            [{"emp_id": 1, "salary": salary, "landed_at": ts} for ts in timestamps],
        )

    departments_df = table(spark, "departments", [])
    backfill_date = date(2024, 1, 2)
    backfill_days(make_feed_df(10), departments_df, lake.root)
    files_before = snapshot_files(lake.path("load_date=2024-01-01"))
    result = backfill_days(
        make_feed_df(20), departments_df, lake.root, backfill_date, backfill_date
    )
    assert {(row.load_date.day, row.salary) for row in result.read().collect()} == {
        (1, 10),
        (2, 20),
        (3, 10),
    }
    assert (
        result.read().count() == 3
        and snapshot_files(lake.path("load_date=2024-01-01")) == files_before
    )


def test_backfill_supports_min_to_max_date_range(spark, lake):
    feed_df = table(
        spark, "employees", [{"landed_at": ts} for ts in (datetime.min, datetime.max)]
    )
    assert (
        backfill_days(
            feed_df, table(spark, "departments", []), lake.root, date.min, date.max
        ).n_rows
        == 2
    )


@pytest.fixture
def ingest(spark, lake):
    write_files(lake.path(RAW), {"5.csv": f"{HEADER}\n1,Ada\n,Nobody", "6.csv": ""})
    return IncrementalIngest(spark, lake.path(RAW), lake.path("ingested"))


def test_ingest_processes_each_file_once_including_empty_files_and_special_character_names(
    ingest, lake
):
    assert ingest.run() == {"files_taken": 2, "inserted": 2}
    write_files(
        lake.path(RAW),
        {
            "ü b/100%+.csv": f"{HEADER}\n1,Again\n,Again\n2,Bo",
            "5.csv": f"{HEADER}\n3,Edit",
        },
    )
    assert ingest.run() == {"files_taken": 1, "inserted": 1}
    assert ingest.run() == {"files_taken": 0, "inserted": 0}
    assert collect_multiset(ingest.employees.read(), "name", "run_no") == Counter(
        [("Ada", 1), ("Nobody", 1), ("Bo", 2)]
    )
    assert collect_multiset(ingest.taken.read(), "object_key") == Counter(
        zip(["5.csv", "6.csv", "ü b/100%+.csv"])
    )


def test_ingest_does_not_reopen_processed_files(ingest, lake):
    processed_file = Path(lake.path(RAW, "7.csv.gz"))
    processed_file.touch()
    ingest.run()
    # Corrupt the file on purpose so that reopening it would fail the run.
    processed_file.write_bytes(b"not gzip")
    os.utime(processed_file, (0, 0))
    write_files(lake.path(RAW), {"8.csv": f"{HEADER}\n2,Bo"})
    assert ingest.run() == {"files_taken": 1, "inserted": 1}


@pytest.mark.parametrize("stopped_at", ["employees", "taken"])
def test_restarted_ingest_does_not_lose_or_duplicate_rows(
    spark, ingest, lake, monkeypatch, stopped_at
):
    def simulate_crash(*_):
        raise SystemExit

    monkeypatch.setattr(getattr(ingest, stopped_at), "commit", simulate_crash)
    with pytest.raises(SystemExit):
        ingest.run()
    write_files(lake.path(RAW), {"7.csv": f"{HEADER}\n2,Bo"})
    restarted_ingest = IncrementalIngest(spark, lake.path(RAW), lake.path("ingested"))
    assert restarted_ingest.run()["files_taken"] == 3
    assert collect_multiset(
        restarted_ingest.employees.read(), "emp_id", "run_no"
    ) == Counter([(1, 1), (None, 1), (2, 1)])
