"""Contract tests for the Parquet and JDBC warehouse tables. The JDBC tests use embedded Derby."""

import json
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from rosterlake.jobs.load import (
    MissingKeyError,
    export_snapshot,
    load_json,
    restate_departments,
    restore_snapshot,
    restore_stored_snapshot,
    upsert_feed,
)
from rosterlake.operators.clean import project_to_schema
from rosterlake.queries import refresh
from rosterlake.queries.sandbox import (
    DATABASE_URL_CONF,
    RUN_AT,
    embedded_database_url,
    new_database_table,
)
from rosterlake.schemas import PROCESSED_JSON_SCHEMA, WAREHOUSE
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.storage.publications import NotPublishedError
from rosterlake.warehouse import connect
from tests.helpers import (
    collect_multiset,
    normalize_result,
    make_df,
    run_sql,
    table,
    write_files,
)

EXPECTED_EXCEPTIONS = (PySparkException, Py4JJavaError, ValueError)
EXISTING_ROWS = [(1, "Ada"), (1, "Ada"), (2, ""), (None, None), (-(2**63), " 𠮷" * 50)]
RECORD = dict.fromkeys(PROCESSED_JSON_SCHEMA.names) | {"emp_id": "5"}
VALID_JSON_ARRAY = json.dumps([RECORD])


def make_employees_df(spark, rows):
    return make_df(spark, "emp_id long, name string", rows)


def held(target):
    return collect_multiset(target.read(), "emp_id", "name")


@pytest.fixture(params=["parquet", "jdbc"])
def target(request, spark, tmp_path):
    warehouse_table = (
        new_database_table(spark)
        if request.param == "jdbc"
        else connect(spark, str(tmp_path / "house"))
    )
    warehouse_table.ensure()
    warehouse_table.append(make_employees_df(spark, EXISTING_ROWS))
    return warehouse_table


def test_rows_round_trip_and_omitted_columns_are_null(target):
    target.ensure()
    assert held(target) == Counter(EXISTING_ROWS)
    assert target.read().columns == WAREHOUSE.names
    assert collect_multiset(target.read(), "dept_id", "location") == {(None, None): 5}


def test_append_resolves_columns_by_name_and_keeps_existing_rows(spark, target):
    assert (
        target.append(
            make_df(spark, "name string, other int, emp_id int", [("Bo", 0, 1)])
        )
        == 1
    )
    assert held(target) == Counter([*EXISTING_ROWS, (1, "Bo")])


def test_replace_is_idempotent_and_empty_input_clears_table(spark, target):
    for rows in ([(7, "Bo")], [(7, "Bo")], []):
        assert target.replace(make_employees_df(spark, rows)) == len(rows)
        assert held(target) == Counter(rows)


def test_merge_replaces_all_rows_for_matching_key_and_preserves_null_keys(
    spark, target
):
    for _ in range(2):
        assert (
            target.merge(
                make_employees_df(spark, [(1, "Ada Ost"), (3, "Cy")]), "emp_id"
            )
            == 2
        )
        assert held(target) == Counter([*EXISTING_ROWS[2:], (1, "Ada Ost"), (3, "Cy")])


def test_failed_write_leaves_table_unchanged(spark, target):
    fail_on_last_row = F.when(
        F.col("id") == 999, F.raise_error("connection lost")
    ).otherwise(F.col("id"))
    df = spark.range(1000).select(fail_on_last_row.alias("emp_id"))
    for write in (target.append, target.replace):
        with pytest.raises(EXPECTED_EXCEPTIONS):
            write(df)
    assert held(target) == Counter(EXISTING_ROWS)


def test_oversized_string_is_rejected_instead_of_truncated(spark, target):
    with pytest.raises(EXPECTED_EXCEPTIONS):
        target.replace(make_employees_df(spark, [(7, "Bo"), (8, "x" * 101)]))
    assert held(target) == Counter(EXISTING_ROWS)


# These files are intentionally truncated, empty or missing keys.
@pytest.mark.parametrize(
    ("files", "failure"),
    [
        pytest.param({}, NotPublishedError, id="absent"),
        pytest.param({"_SUCCESS": ""}, NotPublishedError, id="fileless"),
        pytest.param(
            {"1.json": VALID_JSON_ARRAY, "v0000000001/1.json": VALID_JSON_ARRAY},
            NotPublishedError,
            id="unfinished",
        ),
        pytest.param(
            {"_SUCCESS": "", "1.json": VALID_JSON_ARRAY, "2.json": '[{"emp_id": '},
            PySparkException,
            id="cut",
        ),
        pytest.param(
            {"_SUCCESS": "", "1.json": VALID_JSON_ARRAY, "2.json": ""},
            PySparkException,
            id="emptied",
        ),
        pytest.param(
            {"_SUCCESS": "", "1.json": json.dumps([RECORD | {"budget": 1.5}])},
            PySparkException,
            id="type",
        ),
        pytest.param(
            {"_SUCCESS": "", "1.json": '[{"foo":1},{}]'}, MissingKeyError, id="foreign"
        ),
        pytest.param(
            {"_SUCCESS": "", "1.json": VALID_JSON_ARRAY.replace("location", "town")},
            MissingKeyError,
            id="key",
        ),
    ],
)
def test_missing_or_invalid_json_fails_before_table_is_modified(
    spark, target, lake, files, failure
):
    with pytest.raises(failure):
        load_json(
            spark, write_files(lake.path("json"), files), target, lake.rejected_rows
        )
    assert held(target) == Counter(EXISTING_ROWS)


def test_load_json_rejects_incomplete_publication_but_accepts_empty_one(
    spark, target, lake
):
    def publish_and_load(rows, corrupt_file=lambda path: None):
        write_json_arrays(
            project_to_schema(make_employees_df(spark, rows), PROCESSED_JSON_SCHEMA),
            lake.path("json"),
            records_per_file=1,
        )
        corrupt_file(max(Path(lake.path("json")).rglob("*.json")))
        return load_json(spark, lake.path("json"), target, lake.rejected_rows)

    assert publish_and_load([(7, None), (8, "x" * 101)]) == {
        "records_read": 2,
        "loaded": 1,
        "rows_rejected": 1,
    }
    with pytest.raises(ValueError, match="but 2 were published"):
        publish_and_load([(1, "Ada"), (2, "Bo")], Path.unlink)
    assert held(target) == {(7, None): 1}
    assert publish_and_load([])["loaded"] == 0 and not held(target)


def test_restore_requires_complete_snapshot(spark, target, lake):
    export_snapshot(target, lake.path("snapshot"))
    export_snapshot(target, lake.path("unfinished"))
    Path(lake.path("unfinished", "_SUCCESS")).unlink()
    target.replace(make_employees_df(spark, [(7, "Bo")]))
    for name in ("absent", "unfinished"):
        with pytest.raises(NotPublishedError):
            restore_stored_snapshot(spark, lake.path(name), target)
    assert held(target) == {(7, "Bo"): 1}
    for _ in range(2):
        restore_stored_snapshot(spark, lake.path("snapshot"), target)
        assert held(target) == Counter(EXISTING_ROWS)


def test_upsert_quarantines_null_ids_and_oversized_rows(spark, target, lake):
    feed = [
        {"name": "Nobody"},
        {"emp_id": 1, "name": "x" * 101},
        {"emp_id": 2, "name": "Bo"},
    ]
    counts = upsert_feed(
        table(spark, "employees", feed),
        table(spark, "departments", []),
        target,
        lake.rejected_rows,
        RUN_AT,
    )
    assert counts == {"loaded": 1, "rows_rejected": 2}
    assert held(target) == Counter([*EXISTING_ROWS[:2], (2, "Bo"), *EXISTING_ROWS[3:]])
    assert collect_multiset(
        spark.read.parquet(lake.rejected_rows), "emp_id", "reason"
    ) == Counter([(None, "null_emp_id"), (1, "name_too_wide")])


def test_restatement_quarantines_oversized_updates(spark, target, lake):
    target.replace(
        make_df(
            spark,
            "department string, location string",
            [("OPS", "Oslo"), ("LAB", "Oslo")],
        )
    )
    locations = [("Ops", "Lima"), ("Lab", "Pisa"), ("Lab", "x" * 101)]
    updates_df = table(
        spark,
        "departments",
        [{"dept_name": name, "location": location} for name, location in locations],
    )
    assert restate_departments(updates_df, target, lake.rejected_updates, RUN_AT) == {
        "loaded": 2,
        "updates_rejected": 1,
    }
    assert collect_multiset(target.read(), "dept_name", "location") == Counter(
        [("OPS", "Lima"), (None, "Oslo")]
    )
    assert collect_multiset(
        spark.read.parquet(lake.rejected_updates), "dept_name", "reason"
    ) == {("LAB", "location_too_wide"): 1}


def test_restored_rows_exceeding_current_column_width_are_preserved_by_later_loads(
    spark, tmp_path
):
    target = connect(spark, str(tmp_path))
    legacy_rows = [(1, "x" * 101), (2, "Bo")]
    assert restore_snapshot(make_employees_df(spark, legacy_rows), target) == {
        "restored": 2
    }
    target.append(make_employees_df(spark, [(3, "Cy")]))
    target.merge(make_employees_df(spark, [(2, "Bo Lind")]), "emp_id")
    assert held(target) == Counter([legacy_rows[0], (2, "Bo Lind"), (3, "Cy")])


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def write_with_task_retry(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        if retry_modes:
            original_jdbc(writer, url, name, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_task_retry)
    target = new_database_table(spark)
    target.ensure()
    target.append(make_employees_df(spark, EXISTING_ROWS))
    assert not retry_modes and held(target) == Counter(EXISTING_ROWS)


@pytest.mark.parametrize("hot_id", [500, None])
def test_jdbc_read_partitions_are_balanced_despite_outliers_and_key_skew(
    spark, monkeypatch, hot_id
):
    original_jdbc = DataFrameReader.jdbc
    captured_predicates = []

    def capture_predicates(reader, url, name, predicates, properties):
        captured_predicates.extend(predicates)
        return original_jdbc(
            reader, url, name, predicates=predicates, properties=properties
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", capture_predicates)
    rows = [(n * 7 % 2_400 if n % 3 else hot_id, n // 3) for n in range(2_400)] + [
        (-(2**63), 1),
        (2**63 - 1, None),
    ]
    target = new_database_table(spark)
    target.ensure()
    target.append(make_df(spark, "emp_id long, salary long", rows))
    actual_rows = (
        target.read().select("emp_id", "salary", F.spark_partition_id()).collect()
    )
    assert Counter(row[:2] for row in actual_rows) == Counter(rows)
    rows_per_partition = Counter(row[2] for row in actual_rows)
    assert (
        len(rows_per_partition) <= 8
        and max(rows_per_partition.values()) <= len(rows) / 4
    )
    assert all(predicate.startswith('"emp_id" ') for predicate in captured_predicates)


def test_connect_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain database.table"):
        connect(spark, "jdbc:derby:memory:unused", "staff.employees; DROP TABLE x")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(refresh.full_refresh, refresh.TYPED_REFRESH_SQL, id="typed"),
        pytest.param(refresh.daily_refresh, refresh.DAILY_REFRESH_SQL, id="daily"),
    ],
)
def test_refresh_jobs_over_jdbc_match_reference_sql(
    spark, awkward_tables, query, statement
):
    session = spark.newSession()
    session.conf.set(DATABASE_URL_CONF, embedded_database_url(spark))
    assert normalize_result(
        query(session, awkward_tables).toArrow()
    ) == normalize_result(run_sql(awkward_tables, statement))
