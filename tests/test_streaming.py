"""Tests for streaming across micro-batches, restarts and replays. All employee data is synthetic."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rosterlake.operators import salting
from rosterlake.plans.feeds import get_current_departments
from rosterlake.schemas import LONG, build_schema
from rosterlake.sources.csv_files import stream_csv_typed
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import DataLake
from rosterlake.storage.versioned import VersionedTable
from rosterlake.streaming.keyed import KeyedTable
from rosterlake.streaming.monitors import (
    HourlyCountStream,
    OverdueFileStream,
    PayrollStream,
)
from rosterlake.streaming.replay import replay
from rosterlake.streaming.stream import CLUSTER_SETTINGS, await_queries
from rosterlake.streaming.transform import (
    FileDropStream,
    FirstRecordStream,
    LatestRecordStream,
)
from tests.helpers import (
    HEADER,
    BASE_TIMESTAMP,
    SCHEMAS,
    collect_multiset,
    make_df,
    table,
    write_files,
)


def timestamp_at_hour(hours):
    return None if hours is None else BASE_TIMESTAMP + timedelta(hours=hours)


def record(row_seq, emp_id, department=None, salary=None, exported=None, landed=0):
    values = {
        "row_seq": row_seq,
        "emp_id": emp_id,
        "department": department,
        "salary": salary,
    }
    return {
        **values,
        "exported_at": timestamp_at_hour(exported),
        "landed_at": timestamp_at_hour(landed),
    }


@pytest.fixture
def deliver(spark, lake):
    """Return a helper that appends records to a table's inbox folder and reads it as a stream."""

    def append_records(*records, name="employees"):
        table(spark, name, records).write.mode("append").parquet(
            lake.path("inbox", name)
        )
        return spark.readStream.schema(SCHEMAS[name]).parquet(lake.path("inbox", name))

    return append_records


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a helper that fails a stream just before or after its table commit, then restarts it to replay the batch."""

    def run(start_queries, committed=True):
        original_commit = VersionedTable.commit

        def failing_commit(*args):
            if committed:
                original_commit(*args)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionedTable, "commit", failing_commit)
            await_queries(start_queries())
        await_queries(start_queries())

    return run


def test_file_drop_stream_appends_each_file_once(spark, lake):
    departments_df = get_current_departments(
        table(spark, "departments", [{"dept_name": "Lab", "location": "Oslo"}])
    )
    for files in (
        {"2.csv": f"{HEADER}\n1,Ada,lab", "3.csv": ""},
        {},
        {"1.csv": f"{HEADER}\n1,Ada,lab"},
    ):
        stream = FileDropStream(spark, lake)
        await_queries(
            stream.start(write_files(lake.path("raw"), files), departments_df)
        )
    assert collect_multiset(stream.read(), "file_id", "salary", "location") == Counter(
        [(1, 0, "Oslo"), (2, 0, "Oslo")]
    )


def backdate_files(paths):
    for path in paths:
        os.utime(path, (time.time() - timedelta(days=8).total_seconds(),) * 2)


def test_files_older_than_a_week_or_with_very_wide_rows_are_appended_once(spark, lake):
    stream = FileDropStream(spark, lake)
    departments_df = get_current_departments(table(spark, "departments", []))
    await_queries(
        stream.start(
            write_files(lake.path("raw"), {"1.csv": f"{HEADER}\n1"}), departments_df
        )
    )
    write_files(
        lake.path("raw"),
        {"2.csv": f"{HEADER}\n2", "3.csv": f"{HEADER}\n3{',x' * 21_000}"},
    )
    backdate_files([lake.path("raw", "2.csv")])
    for _ in range(2):
        await_queries(stream.start(lake.path("raw"), departments_df))
    assert collect_multiset(stream.read(), "emp_id") == Counter(zip([1, 2, 3]))


def test_backlog_of_old_table_files_is_processed_in_bounded_batches(spark, lake):
    tables = SourceTables(spark, lake.root, streaming=True, batch_bytes=1)
    stream = LatestRecordStream(spark, lake)
    table(spark, "employees", [record(1, 1)]).write.parquet(tables.path("employees"))
    initial_files = set(Path(tables.path("employees")).iterdir())
    await_queries(stream.start(tables.employees))
    for n in (2, 3):
        table(spark, "employees", [record(n, n)]).write.parquet(
            tables.path("employees"), mode="append"
        )
    backdate_files(set(Path(tables.path("employees")).iterdir()) - initial_files)
    await_queries(queries := stream.start(tables.employees))
    assert (
        collect_multiset(stream.read(), "emp_id") == Counter(zip([1, 2, 3]))
        and len(queries[0].recentProgress) == 2
    )


def test_file_drop_stream_distributes_skewed_department_across_tasks(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines = (f"{n},Ada,Yard" for n in range(2_000))
    stream = FileDropStream(session, lake)
    folder = write_files(lake.path("raw"), {"1.csv": "\n".join([HEADER, *lines])})
    await_queries(
        stream.start(
            folder,
            get_current_departments(
                table(session, "departments", [{"dept_name": "Yard"}])
            ),
        )
    )
    assert collect_multiset(stream.read(), "dept_name") == {("YARD",): 2_000}
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(stream.root).rglob("part-*.parquet")
        )
        < 700
    )


def test_batch_does_not_read_rows_written_by_earlier_batches(
    spark, lake, deliver, monkeypatch
):
    payroll = PayrollStream(spark, lake)
    overdue = OverdueFileStream(spark, lake)
    with monkeypatch.context() as patch:
        patch.delattr(VersionedTable, "read")
        for n in (1, 2):
            await_queries(payroll.start(deliver(record(n, 7, f"d{n}", n))))
            manifest_df = deliver(
                {"entry_id": n, "file_id": n, "due_at": timestamp_at_hour(0)},
                name="upload_manifest",
            )
            await_queries(
                overdue.start(
                    manifest_df,
                    deliver(
                        {"file_id": 3 - n, "dropped_at": timestamp_at_hour(n)},
                        name="employee_files",
                    ),
                )
            )
    assert collect_multiset(payroll.read()) == {("D2", 1, 2): 1} and collect_multiset(
        overdue.read(), "entry_id", "status"
    ) == {(1, "late"): 1}


def test_first_record_stream_deduplicates_across_batch_replay(
    spark, tmp_path, deliver, crash_and_restart
):
    departments_df = table(
        spark, "departments", [{"dept_name": "Lab"}, {"dept_name": "LAB"}]
    )
    stream = FirstRecordStream(spark, DataLake(str(tmp_path)))
    await_queries(
        stream.start(
            deliver(record(2, 7, salary=2), record(1, 7, salary=1), record(3, None)),
            departments_df,
        )
    )
    feed_df = deliver(
        record(4, 7, salary=4), record(5, None, salary=5), record(6, 8, "lab", 6)
    )
    crash_and_restart(lambda: stream.start(feed_df, departments_df))
    await_queries(stream.start(deliver(record(7, 8, salary=7)), departments_df))
    assert collect_multiset(stream.read(), "emp_id", "salary") == {
        (7, 1): 1,
        (None, 0): 1,
        (8, 6): 2,
    }
    state_df = spark.read.load(f"{stream.root}/progress/batches", "statestore")
    assert collect_multiset(state_df, "key.*", "value.*") == Counter(
        [(7, 3), (None, 2), (8, 2)]
    )


def test_cluster_uses_rocksdb_state_store_and_restores_session_config(
    other_spark, lake, monkeypatch
):
    monkeypatch.setattr(
        "rosterlake.streaming.stream.runs_in_one_process", lambda _: False
    )
    employees_df = table(
        other_spark, "employees", [record(n, n % 2, "lab", n) for n in range(6)]
    )
    stream = FirstRecordStream(other_spark, lake)
    for feed_df in replay(employees_df, F.col("row_seq"), n=2):
        await_queries(
            stream.start(
                feed_df,
                table(other_spark, "departments", [{"dept_name": "Lab", "dept_id": 3}]),
            )
        )
    assert collect_multiset(stream.read(), "emp_id", "salary", "dept_id") == Counter(
        [(0, 0, 3), (1, 1, 3)]
    )
    assert any(Path(stream.root).rglob("*.changelog"))
    assert all(other_spark.conf.get(name, None) is None for name in CLUSTER_SETTINGS)


def test_query_failure_stops_other_long_running_query(
    spark, lake, deliver, monkeypatch
):
    def failing_commit(*_):
        raise OSError("disk full")

    monkeypatch.setattr(VersionedTable, "commit", failing_commit)
    failing_query, long_running_query = LatestRecordStream(spark, lake).start(
        deliver(record(1, 7)), {"processingTime": "1 second"}
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries([long_running_query, failing_query])
    assert not long_running_query.isActive


def test_late_and_replayed_records_do_not_corrupt_latest_record(
    spark, lake, deliver, crash_and_restart
):
    stream = LatestRecordStream(spark, lake)
    await_queries(
        stream.start(
            deliver(record(5, 7, salary=50, exported=5), record(6, 8), record(7, None))
        )
    )
    feed_df = deliver(
        record(9, 7, salary=10, exported=1),
        record(4, 7, salary=40, exported=5),
        record(1, 8, exported=0),
    )
    crash_and_restart(lambda: stream.start(feed_df))
    assert collect_multiset(
        stream.read(), "emp_id", "row_seq", "salary", "n_records"
    ) == Counter([(7, 5, 50, 3), (8, 1, 0, 2)])
    assert collect_multiset(stream.set_aside(), "row_seq") == {(7,): 1}


def test_future_event_time_does_not_cause_data_loss(
    spark, lake, deliver, crash_and_restart
):
    stream = HourlyCountStream(spark, lake)
    await_queries(
        stream.start(
            deliver(
                record(1, 1, exported=0.5, landed=1),
                record(2, 1, exported=9000, landed=48),
            )
        )
    )
    feed_df = deliver(
        record(3, None, exported=0, landed=48),
        record(4, 1, exported=0, landed=49),
        record(5, 1, landed=49),
    )
    crash_and_restart(lambda: stream.start(feed_df))
    assert collect_multiset(
        stream.read(), "hour_start", "n_records", "n_null_id"
    ) == Counter([(timestamp_at_hour(0), 2, 1), (timestamp_at_hour(9000), 1, 0)])
    assert collect_multiset(stream.set_aside(), "row_seq") == Counter([(4,), (5,)])


def test_hourly_counts_handle_out_of_order_batches(spark, lake, deliver):
    stream = HourlyCountStream(spark, lake)
    for n, export_hour in enumerate([900, 901, 0, 900]):
        await_queries(
            stream.start(
                deliver(record(n, 1, exported=export_hour, landed=export_hour))
            )
        )
    assert collect_multiset(stream.read(), "hour_start", "n_records") == Counter(
        [
            (timestamp_at_hour(0), 1),
            (timestamp_at_hour(900), 2),
            (timestamp_at_hour(901), 1),
        ]
    )


@pytest.mark.parametrize("committed", [False, True])
def test_department_transfer_retracts_previous_payroll_contribution_once(
    spark, lake, deliver, crash_and_restart, committed
):
    stream = PayrollStream(spark, lake)
    await_queries(
        stream.start(
            deliver(
                record(1, 7, "lab", 10, 1),
                record(2, 8, "ops", 20, 5),
                record(3, None, "ops", 1),
            )
        )
    )
    assert collect_multiset(stream.read()) == Counter([("LAB", 1, 10), ("OPS", 1, 20)])
    feed_df = deliver(
        record(4, 7, "Ops", 15, 2), record(5, 8, "lab", 99, 4), record(6, 9)
    )
    crash_and_restart(lambda: stream.start(feed_df), committed)
    assert collect_multiset(stream.read()) == Counter([("OPS", 2, 35), (None, 1, 0)])


@pytest.mark.parametrize("committed", [False, True])
def test_overdue_alerts_handle_manifest_entries_and_files_in_any_order(
    spark, lake, deliver, crash_and_restart, committed
):
    def deliver_inputs(due_hours, arrival_hours):
        manifest_rows = (
            {"entry_id": n, "file_id": n, "due_at": timestamp_at_hour(hour)}
            for n, hour in due_hours.items()
        )
        file_rows = (
            {"file_id": n, "dropped_at": timestamp_at_hour(hour)}
            for n, hour in arrival_hours.items()
        )
        return deliver(*manifest_rows, name="upload_manifest"), deliver(
            *file_rows, name="employee_files"
        )

    stream = OverdueFileStream(spark, lake)
    await_queries(stream.start(*deliver_inputs({1: 0, 2: 0, 3: 100, 4: None}, {5: 9})))
    assert collect_multiset(
        stream.read(now=datetime(2024, 1, 2)), "entry_id", "status"
    ) == {(1, "missing"): 1, (2, "missing"): 1}
    input_streams = deliver_inputs({5: 0}, {1: 1, 2: 1.001})
    crash_and_restart(lambda: stream.start(*input_streams), committed)
    assert collect_multiset(stream.read(), "entry_id", "status") == Counter(
        [(2, "late"), (3, "missing"), (5, "late")]
    )


def test_keyed_table_compacts_periodically(spark, lake):
    keyed_table = KeyedTable(
        spark, lake.root, build_schema(key=LONG, value=LONG), ["key"], compact_every=3
    )
    for batch_id, changes in enumerate(
        [[(1, 0), (None, 0)], [(2, 1)], [(1, 2)], [(None, 3)]]
    ):
        keyed_table.merge(make_df(spark, "key long, value long", changes), batch_id)
        assert Counter(changes) <= collect_multiset(keyed_table.read())
    assert collect_multiset(keyed_table.read()) == Counter([(1, 2), (2, 1), (None, 3)])
    assert keyed_table.versions.read().count() == 4


@pytest.mark.parametrize("own_setting", [None, 3])
def test_file_listing_does_not_launch_one_task_per_file(spark, lake, own_setting):
    session = spark.newSession()
    context = spark.sparkContext
    if own_setting:
        session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", own_setting
        )
    n_files = 40 + context.defaultParallelism
    seen_rows = Counter()
    folder = write_files(
        lake.path("drops"), {f"{n}.csv": f"emp_id\n{n}" for n in range(n_files)}
    )
    stream_df = stream_csv_typed(session, folder, build_schema(emp_id=LONG))
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: seen_rows.update(collect_multiset(batch_df))
    )
    query = (
        writer.option("checkpointLocation", lake.path("progress"))
        .trigger(availableNow=True)
        .start()
    )
    await_queries([query])

    assert seen_rows == {(n, n): 1 for n in range(n_files)}
    tracker = context.statusTracker()
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(query.runId))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == (
        own_setting or context.defaultParallelism
    )
