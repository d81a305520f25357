"""Validate sketches and samples against exact results, and evaluate models on held-out rows."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import mean, median

import pytest

from rosterlake.jobs.screening import screen_and_land_files
from rosterlake.models.budget import estimate_budgets
from rosterlake.models.columns import predict_column_labels
from rosterlake.models.salary import estimate_salaries
from rosterlake.queries import models, quality, records, reports, sql_parts, steps
from rosterlake.schemas import EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import parse_dropped_csv_files
from rosterlake.sources.tables import SourceTables
from rosterlake.storage.lake import EMPLOYEES, RAW, REJECTED
from tests.helpers import (
    HEADER,
    BASE_TIMESTAMP,
    collect_multiset,
    normalize_result,
    read_records,
    run_sql,
    table,
)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_first_records(folder):
    employee_rows = sorted(
        read_records(folder, "employees"), key=lambda row: -row["row_seq"]
    )
    return {row["emp_id"]: row for row in employee_rows}.values()


def test_deduplication_keeps_one_intact_record_per_id(spark, folder):
    rows_by_seq = {row["row_seq"]: row for row in read_records(folder, "employees")}
    deduped_feed_rows = records.dedup_any_by_id(spark, folder).collect()
    counts_by_id = Counter(row["emp_id"] for row in rows_by_seq.values())
    assert Counter((row.emp_id, row.n_records) for row in deduped_feed_rows) == Counter(
        counts_by_id.items()
    )
    assert all(
        row[name] == rows_by_seq[row.row_seq][name]
        for row in deduped_feed_rows
        for name in EMPLOYEE_SCHEMA.names
    )

    warehouse_rows = {
        tuple(row.values()) for row in read_records(folder, "warehouse_employees")
    }
    deduped_warehouse_rows = steps.any_record_per_id(spark, folder).collect()
    assert set(map(tuple, deduped_warehouse_rows)) <= warehouse_rows
    assert Counter(row.emp_id for row in deduped_warehouse_rows) == Counter(
        {row[0] for row in warehouse_rows}
    )


def test_review_sample_is_stratified_by_source_and_preserves_records(spark, folder):
    rows_by_seq = {row["row_seq"]: row for row in read_records(folder, "employees")}
    counts_by_source = Counter(row["source_system"] for row in rows_by_seq.values())
    sampled_rows = quality.sample_records_for_review(spark, folder).collect()
    assert len({row.row_seq for row in sampled_rows}) == len(sampled_rows)
    assert Counter((row.source_system, row.n_population) for row in sampled_rows) == {
        (source_system, n): min(n, 100) for source_system, n in counts_by_source.items()
    }
    assert all(
        row[name] == rows_by_seq[row.row_seq][name]
        for row in sampled_rows
        for name in EMPLOYEE_SCHEMA.names
    )


def test_distinct_id_estimates_are_within_five_percent(spark, folder):
    ids_by_day = defaultdict(list)
    for row in read_records(folder, "employees"):
        ids_by_day[row["landed_at"].date()].append(row["emp_id"])
    daily_rows = reports.approx_distinct_employees(spark, folder).collect()
    assert {row.load_date: row.n_records for row in daily_rows} == {
        day: len(ids) for day, ids in ids_by_day.items()
    }
    for row in daily_rows:
        for estimate, lookback_days in (
            (row.ids_day, 0),
            (row.ids_week, 6),
            (row.ids_to_date, math.inf),
        ):
            window_ids = (
                ids
                for day, ids in ids_by_day.items()
                if 0 <= (row.load_date - day).days <= lookback_days
            )
            assert estimate == pytest.approx(
                len(set().union(*window_ids) - {None}), rel=0.05, abs=2
            )


def test_salary_quantiles_are_within_one_percent_rank_error(spark, folder):
    salaries_by_dept = defaultdict(list)
    for row in get_first_records(folder):
        if row["salary"] is not None:
            salaries_by_dept[row["department"] and row["department"].upper()].append(
                row["salary"]
            )
    quantile_rows = reports.approx_salary_quantiles(spark, folder).collect()
    assert {row.department: row.n_salaries for row in quantile_rows} == {
        dept: len(salaries) for dept, salaries in salaries_by_dept.items()
    }
    for row in quantile_rows:
        sorted_salaries = sorted(salaries_by_dept[row.department])
        n = row.n_salaries
        for estimate, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert (
                estimate
                in sorted_salaries[
                    max(math.floor((q - 0.01) * n), 1) - 1 : math.ceil((q + 0.01) * n)
                ]
            )


def test_every_id_gets_a_finite_positive_salary_estimate(spark, folder):
    def get_expected_subset(row):
        return (
            "impute"
            if (row["salary"] or 0) <= 0
            else "train" if row["emp_id"] % 5 else "test"
        )

    rows = models.impute_missing_salary(spark, folder).collect()
    records_with_id = (
        row for row in get_first_records(folder) if row["emp_id"] is not None
    )
    expected = Counter(
        (row["emp_id"], get_expected_subset(row), row["salary"])
        for row in records_with_id
    )
    assert Counter(row[:3] for row in rows) == expected
    assert all(0 < row.predicted_salary < math.inf for row in rows)


def test_salary_estimates_beat_baseline_without_label_leakage(spark, sample_tables):
    tables = SourceTables(spark, sample_tables)
    estimates = estimate_salaries(tables.employees, tables.departments)
    rows = estimates.rows.collect()
    train_median = median(row.salary for row in rows if row.subset == "train")
    test_error = median(
        abs(row.salary - row.predicted_salary) for row in rows if row.subset == "test"
    )
    baseline_error = median(
        abs(row.salary - train_median) for row in rows if row.subset == "test"
    )
    assert test_error < 0.4 * baseline_error
    assert (estimates.test_error, estimates.baseline_error) == pytest.approx(
        (test_error, baseline_error), rel=0.02
    )

    perturbed_records = [
        (
            {**row, "salary": 1}
            if (row["salary"] or 0) > 0 and (row["emp_id"] or 0) % 5 == 0
            else row
        )
        for row in read_records(sample_tables, "employees")
    ]
    refit_estimates = estimate_salaries(
        table(spark, "employees", perturbed_records), tables.departments
    )
    assert collect_multiset(
        refit_estimates.rows, "emp_id", "predicted_salary"
    ) == collect_multiset(estimates.rows, "emp_id", "predicted_salary")


def test_salaries_are_estimated_without_training_data(spark):
    estimates = estimate_salaries(
        table(spark, "employees", [{"emp_id": 1}]), table(spark, "departments", [])
    )
    assert estimates.rows.first().predicted_salary > 0 and estimates.test_error is None


@pytest.mark.parametrize(
    ("second_payroll", "expected"), [(100, [50, 5000, 500_000]), (10, [None] * 3)]
)
def test_budget_regression_requires_two_distinct_payrolls(
    spark, second_payroll, expected
):
    payrolls = {"a": 10, "b": second_payroll, "c": 1000}
    budgets = {"a": 50, "b": 5000, "c": -1}
    employees = [
        {"emp_id": ord(name), "department": name, "salary": salary}
        for name, salary in payrolls.items()
    ]
    departments = [
        {"dept_name": name, "budget": budget} for name, budget in budgets.items()
    ]
    estimates_df = estimate_budgets(
        table(spark, "employees", employees), table(spark, "departments", departments)
    )
    assert [
        row.estimated_budget for row in sorted(estimates_df.collect())
    ] == pytest.approx(expected)


def test_every_non_empty_column_is_labelled(spark, folder):
    expected_sql = f"""
        SELECT file_id, column_no::INT AS column_no, header[column_no] AS header_name, count(*) AS n_values,
            CASE WHEN NOT list_contains({EMPLOYEE_SCHEMA.names}, header_name) THEN 'unlabelled'
                WHEN file_id % 3 = 0 THEN 'test' ELSE 'train' END AS subset
        FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM {sql_parts.CSV_RECORDS})
        WHERE fields[column_no] <> '' GROUP BY 1, 2, 3"""
    predictions = models.classify_csv_columns(spark, folder).toArrow()
    assert normalize_result(
        predictions.drop_columns("predicted_label")
    ) == normalize_result(run_sql(folder, expected_sql))
    assert set(predictions["predicted_label"].to_pylist()) <= set(EMPLOYEE_SCHEMA.names)


def test_columns_are_classified_by_values_regardless_of_position(spark, sample_tables):
    column_order = ["salary", "joining_date", "department", "emp_id", "name"]
    comma_free_rows = [
        row
        for row in read_records(sample_tables, "employees")
        if "," not in f"{row['name']}{row['department']}"
    ]
    body = "\n".join(
        ",".join(str(row[name] or "") for name in column_order)
        for row in comma_free_rows[:25]
    )
    reordered_files = [
        {"file_id": -1, "content": f"a,b,c,d,e\n{body}"},
        {"file_id": -3, "content": f"{HEADER}\n{body}"},
    ]
    files_df = table(
        spark,
        "employee_files",
        read_records(sample_tables, "employee_files") + reordered_files,
    )

    labels = predict_column_labels(parse_dropped_csv_files(files_df))
    rows = labels.rows.orderBy("column_no").collect()
    for file_id in (-1, -3):
        assert [
            row.predicted_label for row in rows if row.file_id == file_id
        ] == column_order
    held_out = [row for row in rows if row.subset == "test"]
    assert all(
        row.predicted_label == row.header_name
        for row in held_out
        if row.file_id > 0 and row.n_values >= 20
    )
    assert labels.test_accuracy == pytest.approx(
        mean(row.predicted_label == row.header_name for row in held_out)
    )


def test_two_files_are_enough_to_train_column_classifier(spark, sample_tables):
    files_df = SourceTables(
        spark, str(Path(sample_tables).with_name("sf0.001"))
    ).employee_files
    assert predict_column_labels(parse_dropped_csv_files(files_df)).test_accuracy == 1


def test_column_classifier_is_robust_to_one_long_outlier(spark):
    # Synthetic files: the outlier is in the name column for training and the department column for testing.
    outlier = "see the note " * 400
    normal_rows = "\n".join(
        f"{n},Ada Ost,Cold Store 7,500,2020-01-02" for n in range(20)
    )
    contents = {
        1: f"{HEADER}\n{normal_rows}\n1,{outlier}",
        3: f"{HEADER}\n{normal_rows}\n1,Bo,{outlier}",
    }
    files_df = table(
        spark,
        "employee_files",
        [{"file_id": file_id, "content": text} for file_id, text in contents.items()],
    )
    assert predict_column_labels(parse_dropped_csv_files(files_df)).test_accuracy == 1


def test_column_labels_are_null_without_training_data(spark):
    files_df = table(spark, "employee_files", [{"content": "a,b\n1,x"}])
    assert collect_multiset(
        predict_column_labels(parse_dropped_csv_files(files_df)).rows, "predicted_label"
    ) == {(None,): 2}


def test_quarantines_files_that_are_anomalous_for_their_source_system(spark, lake):
    rng = random.Random(8)

    def make_csv(n_rows, header=HEADER, base_salary=50_000, name="Ada Ost"):
        lines = (
            f"{rng.randrange(10**6)},{name},Lab,{int(base_salary * rng.uniform(0.7, 1.4))},2020-01-02"
            for _ in range(n_rows)
        )
        return "\n".join([header, *lines])

    # Synthetic histories for two source systems, ending in files with one anomaly each.
    anomalous_files = {
        "size": make_csv(400),
        "pay": make_csv(30, base_salary=5_000_000),
        "no_name": make_csv(30, name=""),
        "other_header": make_csv(30, header="a,b,c,d,e"),
        "no_records": HEADER,
    }
    small_source_files = [make_csv(rng.randint(25, 35)) for _ in range(30)] + list(
        anomalous_files.values()
    )
    large_source_files = [make_csv(rng.randint(350, 450)) for _ in range(12)]
    file_records = [
        {
            "source_system": source_system,
            "dropped_at": BASE_TIMESTAMP + timedelta(days=day),
            "content": text,
        }
        for source_system, texts in (
            (None, small_source_files),
            ("large", large_source_files),
        )
        for day, text in enumerate(texts)
    ]
    file_records.append(
        {
            "source_system": "large",
            "dropped_at": BASE_TIMESTAMP + timedelta(days=300),
            "content": make_csv(400),
        }
    )
    files_df = table(spark, "employee_files", file_records)

    screening_df = screen_and_land_files(files_df, lake).read()
    quarantine_reasons = {
        row.file_id: row.reasons.split(",")
        for row in screening_df.where("held").collect()
    }
    expected = dict(enumerate(anomalous_files, start=31)) | {len(file_records): "pause"}
    assert quarantine_reasons.keys() == expected.keys()
    assert all(
        reason in quarantine_reasons[file_id] for file_id, reason in expected.items()
    )
    landed_files, quarantined_files = (
        set(os.listdir(lake.path(zone, EMPLOYEES))) for zone in (RAW, REJECTED)
    )
    assert quarantined_files == {f"{file_id}.csv" for file_id in expected}
    assert len(landed_files) == 42 and not landed_files & quarantined_files


def test_every_file_gets_a_screening_result(spark, folder):
    screening_rows = models.detect_unusual_files(spark, folder).collect()
    file_records = read_records(folder, "employee_files")
    assert sorted(row.file_id for row in screening_rows) == sorted(
        row["file_id"] for row in file_records
    )
    assert all(
        math.isfinite(row.score) and (row.held or row.n_records)
        for row in screening_rows
    )
