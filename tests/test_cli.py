"""End-to-end CLI tests on a small synthetic dataset."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from rosterlake.cli import main
from rosterlake.queries import streams
from rosterlake.warehouse import connect
from tests.helpers import HEADER, collect_multiset, run_sql, write_files, write_tables

EMPLOYEES_CSV = f"""{HEADER}
1,Ada Ost,Foundry,61000,2021-03-01
2,Bo Lind,Canteen,38000,2019-07-15
3,,Foundry,57000,2022-11-30
4,Cy Marsh,Archive,,2020-05-04"""
DEPARTMENTS = [
    {"dept_id": 1, "dept_name": "Foundry", "location": "Oslo", "budget": 900000},
    {"dept_id": 2, "dept_name": "Canteen", "location": "Lima", "budget": 200000},
    {"dept_id": 3, "dept_name": "Archive", "location": "Pisa", "budget": 100000},
    {"dept_id": 4, "dept_name": "Unstaffed", "location": "Bern", "budget": 50000},
]
INGESTION_TIMESTAMP = "2024-05-06 07:08:09"
EXPECTED_LOADED_ROWS = [
    (
        1,
        "Ada Ost",
        "FOUNDRY",
        61000,
        "2021-03-01",
        INGESTION_TIMESTAMP,
        1,
        "FOUNDRY",
        "Oslo",
        900000,
    ),
    (
        2,
        "Bo Lind",
        "CANTEEN",
        38000,
        "2019-07-15",
        INGESTION_TIMESTAMP,
        2,
        "CANTEEN",
        "Lima",
        200000,
    ),
    (
        3,
        "Unknown",
        "FOUNDRY",
        57000,
        "2022-11-30",
        INGESTION_TIMESTAMP,
        1,
        "FOUNDRY",
        "Oslo",
        900000,
    ),
    (
        4,
        "Cy Marsh",
        "ARCHIVE",
        0,
        "2020-05-04",
        INGESTION_TIMESTAMP,
        3,
        "ARCHIVE",
        "Pisa",
        100000,
    ),
]


@pytest.fixture
def run(spark, tmp_path, awkward_tables, capsys):
    """Return a CLI runner that expands the SOURCE, LAKE, WAREHOUSE, TABLES and AT placeholders into options."""
    source = write_files(
        tmp_path / "in",
        {"employees.csv": EMPLOYEES_CSV, "departments.json": json.dumps(DEPARTMENTS)},
    )
    options = {
        "SOURCE": f"--source={source}",
        "LAKE": f"--lake={tmp_path}/lake",
        "WAREHOUSE": f"--warehouse={tmp_path}/warehouse",
        "TABLES": f"--tables={awkward_tables}",
        "AT": f"--run-at={INGESTION_TIMESTAMP}",
    }

    def run_command(command):
        main([options.get(arg, arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def loaded(spark, tmp_path):
    return lambda: collect_multiset(connect(spark, f"{tmp_path}/warehouse").read())


def test_pipeline_steps_run_individually(run, loaded):
    assert run("land SOURCE LAKE") == "files_landed: 2\n"
    assert run("transform LAKE AT") == "employees_read: 4\ndeduplicated: 4\njoined: 4\n"
    assert run("publish LAKE") == "published: 4\n"
    assert run("load LAKE WAREHOUSE") == "loaded: 4\nrows_rejected: 0\n"
    assert loaded() == Counter(EXPECTED_LOADED_ROWS)
    assert "Cy Marsh" in run("export LAKE WAREHOUSE")
    assert run("list LAKE --prefix raw") == "objects: 2\n"
    assert run("reprocess LAKE --trim-department-names") == "published: 4\n"
    assert run("ingest LAKE") == "files_taken: 1\ninserted: 4\n"


def test_refresh_and_daily_commands_load_warehouse(run, loaded):
    run("refresh SOURCE LAKE WAREHOUSE AT")
    assert loaded() == Counter(EXPECTED_LOADED_ROWS)
    run("daily SOURCE LAKE WAREHOUSE AT --strict")
    assert loaded() == Counter(
        (*row[:6], None, row[7].title(), *row[8:]) for row in EXPECTED_LOADED_ROWS
    )


def test_missing_file_is_logged_or_raises(run, caplog, tmp_path):
    assert (
        run("land SOURCE LAKE --expect employees.csv more.csv") == "files_landed: 2\n"
    )
    assert (
        "more.csv is missing" in caplog.text
        and "employees.csv is missing" not in caplog.text
    )
    with pytest.raises(FileNotFoundError, match="more.csv"):
        run("land SOURCE LAKE --expect more.csv --strict")
    with pytest.raises(FileNotFoundError, match="no CSV or JSON files"):
        run(f"refresh --source={tmp_path}/typo LAKE WAREHOUSE")


def test_feed_table_commands(spark, run, loaded, tmp_path):
    run("upsert TABLES LAKE WAREHOUSE AT")
    upserted_rows = loaded()
    run("restate TABLES LAKE WAREHOUSE")
    assert upserted_rows and loaded() == upserted_rows
    run("backfill TABLES LAKE --first-day 2024-01-02 --last-day 2024-01-03")
    assert len(list(tmp_path.glob("lake/processed/employees_by_day/load_date=*"))) == 2
    dataset_option = f"--dataset={tmp_path}/lake/processed/employees_by_day"
    assert (
        run(f"compact {dataset_option} --records-per-file 5") == "days_compacted: 2\n"
    )
    assert (
        run(f"query column_profile TABLES --output={tmp_path}/profile")
        == "written: 9\n"
    )


def test_restate_rejects_overlong_location_and_continues(run, loaded, tmp_path):
    location_updates = [
        DEPARTMENTS[0] | {"location": "x" * 101},
        DEPARTMENTS[1] | {"location": "Kyiv"},
    ]
    run("refresh SOURCE LAKE WAREHOUSE AT")
    output = run(
        f"restate --tables={write_tables(tmp_path, departments=location_updates)} LAKE WAREHOUSE AT"
    )
    assert output == "loaded: 4\nupdates_rejected: 1\n"
    assert loaded() == Counter(
        (*row[:8], row[8].replace("Lima", "Kyiv"), row[9])
        for row in EXPECTED_LOADED_ROWS
    )
    assert run("consolidate TABLES LAKE").startswith("published: ")


def test_json_pipeline_steps_and_rollback(run, loaded):
    run("refresh SOURCE LAKE WAREHOUSE AT")
    run("export LAKE WAREHOUSE")
    assert run("quarantine LAKE") == "accepted: 4\nquarantined: 0\n"
    assert run("publish-json LAKE --strict").endswith("published: 4\n")
    assert (
        run("load-json LAKE WAREHOUSE")
        == "records_read: 4\nloaded: 4\nrows_rejected: 0\n"
    )
    run("append TABLES LAKE WAREHOUSE")
    assert loaded().total() > 4 and not loaded() & Counter(EXPECTED_LOADED_ROWS)
    assert run("restore LAKE WAREHOUSE") == "restored: 4\n"
    assert loaded() == Counter(EXPECTED_LOADED_ROWS)


def test_refresh_feeds_omits_only_rejected_rows(spark, run, tmp_path):
    run("refresh-feeds TABLES LAKE WAREHOUSE AT --retries 0")
    n_rejected = spark.read.parquet(f"{tmp_path}/lake/rejected/warehouse_rows").count()
    differences = [
        line
        for line in run("verify TABLES LAKE WAREHOUSE").splitlines()
        if not line.endswith(": 0")
    ]
    assert differences == [f"warehouse_missing: {n_rejected}"]
    run("changes TABLES LAKE WAREHOUSE")
    assert set(
        collect_multiset(
            spark.read.parquet(f"{tmp_path}/lake/processed/employee_changes"),
            "change_type",
        )
    ) == {("insert",)}
    assert run("history TABLES LAKE").startswith("published: ")


def test_file_drop_commands(run, tmp_path):
    with pytest.raises(SystemExit, match="faults: "):
        run("gate TABLES LAKE WAREHOUSE")
    assert not (tmp_path / "warehouse").exists()
    assert run("land-manifest TABLES LAKE").startswith("n_rows: 80\nlanded: ")
    assert run("screen TABLES LAKE").startswith("files: 26\nheld: ")


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        pytest.param("stream-first", streams.ENRICHED_FIRST_RECORDS_SQL, id="first"),
        pytest.param("stream-latest", streams.LATEST_RECORDS_SQL, id="latest"),
        pytest.param("stream-counts", streams.HOURLY_COUNTS_SQL, id="counts"),
        pytest.param("stream-payroll", streams.LATEST_PAYROLL_SQL, id="payroll"),
        pytest.param("stream-overdue", streams.OVERDUE_FILES_SQL, id="overdue"),
    ],
)
def test_stream_row_count_matches_reference_sql(
    run, awkward_tables, command, statement
):
    assert (
        run(f"{command} TABLES LAKE")
        == f"rows: {run_sql(awkward_tables, statement).num_rows}\n"
    )


def test_stream_raises_on_missing_source_table(run, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(f"stream-latest --tables={tmp_path}/typo LAKE")


def test_file_stream_ingests_each_file_once(run):
    run("land SOURCE LAKE")
    assert [run("stream-files LAKE") for _ in range(2)] == ["rows: 4\n"] * 2
