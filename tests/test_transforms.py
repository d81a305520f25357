"""Tests for the typed and lookup transforms with hand-written inputs and expected results. All employee data is synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rosterlake.jobs.publish import publish_json
from rosterlake.jobs.transform import (
    InvalidInputError,
    enrich_raw_files,
    transform_raw_files,
    build_typed_rows_from_raw,
)
from rosterlake.plans.lookup import enrich_lookup, enrich_lookup_flagged
from rosterlake.plans.typed import CleaningRules, enrich_typed
from rosterlake.queries.sandbox import RUN_AT
from rosterlake.schemas import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, PROCESSED_JSON_SCHEMA
from rosterlake.sources.csv_files import scan_csv_by_header
from rosterlake.sources.json_files import scan_json_typed
from rosterlake.sources.origin import FILE_ORDER
from rosterlake.storage.lake import (
    EMPLOYEES_JSON,
    INTERMEDIATE,
    PROCESSED,
    RAW,
    REJECTED,
)
from rosterlake.storage.scratch import materialize
from tests.helpers import (
    HEADER,
    collect_multiset,
    get_executed_plan,
    make_df,
    table,
    write_files,
)

RAW_FILES = {
    "raw/employees/1.csv": f"""{HEADER}
1,Ada Ost,lab,100,2020-01-01
1,Ada Later,lab,1.5,2020-01-01
8,,Lab,,soon
08,null,Lab , 9,
,"Bo ""B"", Lind",,7
x, ,oPs,1.5,2021-02-03,surplus
9,Cy,oPs,5,2022-03-04
""",
    "raw/employees/2.csv": "emp_id,department,name,salary,joining_date\n10,Yard,Di,6,2023-04-05",
    "raw/departments/1.json": """[
        {"dept_id": 1, "dept_name": "Lab", "location": null, "budget": 10},
        {"dept_id": 2, "dept_name": "Ops", "location": "Oslo", "budget": 20},
        {"dept_id": 3, "dept_name": "OPS", "location": "Lima", "budget": 30},
        {"dept_id": 4, "dept_name": "Yard"},
        {"dept_id": 5}]""",
    "raw/departments/2.json": '[{"dept_id": 6, "dept_name": "Lab", "location": "cut sh',
}


@pytest.fixture
def raw_lake(lake):
    write_files(lake.root, RAW_FILES)
    return lake


def test_typed_transform_cleans_deduplicates_and_joins(spark, raw_lake):
    counts = transform_raw_files(
        spark, raw_lake.path(RAW), raw_lake.path("out"), RUN_AT
    )
    result_df = spark.read.parquet(raw_lake.path("out"))
    assert counts == {"employees_read": 8, "deduplicated": 5, "joined": 6}
    assert set(result_df.toArrow()["ingestion_timestamp"].to_pylist()) == {RUN_AT}
    assert collect_multiset(result_df.drop("ingestion_timestamp")) == Counter(
        [
            (1, "Ada Ost", "LAB", 100, "2020-01-01", 1, "LAB", None, 10),
            (8, "Unknown", "LAB", 0, "soon", 1, "LAB", None, 10),
            (None, 'Bo "B", Lind', None, 7, None, None, None, None, None),
            (9, "Cy", "OPS", 5, "2022-03-04", 2, "OPS", "Oslo", 20),
            (9, "Cy", "OPS", 5, "2022-03-04", 3, "OPS", "Lima", 30),
            (10, "Yard", "DI", 6, "2023-04-05", None, None, None, None),
        ]
    )


def test_typed_transform_scans_each_source_once_and_shuffles_once(spark, raw_lake):
    plan = get_executed_plan(
        build_typed_rows_from_raw(spark, raw_lake.path(RAW), RUN_AT)
    )
    assert [
        plan.count(node) for node in ("FileScan csv", "FileScan text", "Exchange hash")
    ] == [1, 1, 1]
    assert "partial_min_by" in plan


def test_csv_files_are_scanned_once_without_broadcast_join(other_spark, raw_lake):
    employees_df = scan_csv_by_header(
        other_spark, raw_lake.path(RAW, "employees"), EMPLOYEE_SCHEMA.names
    )
    departments_df = scan_json_typed(
        other_spark, raw_lake.path(RAW, "departments"), DEPARTMENT_SCHEMA
    )
    enriched_df = enrich_lookup_flagged(
        employees_df, materialize(departments_df, "departments"), RUN_AT, FILE_ORDER
    )
    typed_df = build_typed_rows_from_raw(other_spark, raw_lake.path(RAW), RUN_AT)
    for df, scan_node in (
        (typed_df, "FileScan csv"),
        (enriched_df, "FileScan binaryFile"),
    ):
        plan = get_executed_plan(df)
        assert plan.count(scan_node) == 1 and "_salt" in plan


def test_cleaning_rules_are_configurable(spark, raw_lake):
    write_files(raw_lake.root, {"raw/employees/0.csv": f"{HEADER}\n8,, lab ,,"})
    rules = CleaningRules(defaults={"name": "n/a"}, trim_department_names=True)
    result_df = build_typed_rows_from_raw(
        spark, raw_lake.path(RAW), RUN_AT, rules
    ).where("emp_id = 8")
    assert collect_multiset(result_df, "name", "department", "salary", "dept_id") == {
        ("n/a", "LAB", None, 1): 1
    }


def test_typed_transform_keeps_one_arbitrary_record_without_order_by(spark):
    feed_df = table(
        spark,
        "employees",
        [{"emp_id": 1, "name": "a", "salary": 1}, {"emp_id": 1, "salary": 2}],
    )
    [row] = enrich_typed(
        feed_df, table(spark, "departments", []), order_by=None
    ).collect()
    assert (row.name, row.salary) in [("a", 1), ("Unknown", 2)]


def test_lookup_transform_enriches_valid_records_and_rejects_invalid_ones(
    spark, raw_lake
):
    counts = enrich_raw_files(spark, raw_lake, RUN_AT)
    assert (
        publish_json(spark, raw_lake.path(INTERMEDIATE, EMPLOYEES_JSON), raw_lake) == 6
    )
    [published_path] = Path(raw_lake.path(PROCESSED, EMPLOYEES_JSON)).glob("*/*.json")
    records = json.loads(published_path.read_text())

    assert all(list(record) == PROCESSED_JSON_SCHEMA.names for record in records)
    assert {record.pop("ingestion_timestamp") for record in records} == {
        "2024-02-01 02:00:00.250000"
    }
    assert [tuple(record.values()) for record in records] == [
        ("1", "Ada Ost", "LAB", 100, "2020-01-01", "Lab", None, 10),
        ("8", "Unknown", "LAB", 0, "soon", "Lab", None, 10),
        ("08", "null", "LAB ", 9, "", "", "", 0),
        ("", 'Bo "B", Lind', "", 7, None, "", "", 0),
        ("9", "Cy", "OPS", 5, "2022-03-04", "OPS", "Lima", 30),
        ("10", "Di", "YARD", 6, "2023-04-05", "Yard", "", 0),
    ]
    assert counts == {
        "employees_read": 8,
        "departments_read": 5,
        "departments_rejected": 2,
        "deduplicated": 7,
        "salaries_rejected": 1,
    }
    rejected_salaries_df, rejected_departments_df = (
        raw_lake.read(spark, REJECTED, name) for name in ("salaries", "departments")
    )
    assert collect_multiset(
        rejected_salaries_df, "file_id", "record_no", "bad_salary"
    ) == {(1, 6, "1.5"): 1}
    assert collect_multiset(
        rejected_departments_df, "file_id", "record_no", "reason"
    ) == Counter([(1, 5, "nameless_department"), (2, None, "broken_json")])


def test_strict_lookup_raises_on_invalid_input(spark, raw_lake):
    with pytest.raises(InvalidInputError, match="3 faults"):
        enrich_raw_files(spark, raw_lake, RUN_AT, strict=True)


def test_enrich_lookup_raises_on_invalid_salary_only_after_deduplication(spark):
    schema = "row_seq long, emp_id string, salary string, name string, department string, joining_date string"
    departments_df = table(spark, "departments", [])
    invalid_duplicate_df = make_df(spark, schema, [(1, "7", "10"), (2, "7", "1.5")])
    assert collect_multiset(
        enrich_lookup(invalid_duplicate_df, departments_df), "salary"
    ) == {(10,): 1}
    with pytest.raises(PySparkException, match="not an integer: '1.5'"):
        enrich_lookup(
            make_df(spark, schema, [(2, "7", "10"), (1, "7", "1.5")]), departments_df
        ).collect()
