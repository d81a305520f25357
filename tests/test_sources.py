"""Tests for the raw file readers. All malformed files are synthetic."""

import csv
import gzip
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from rosterlake.schemas import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA
from rosterlake.sources.csv_files import (
    CSV_OPTIONS,
    LINES_PER_BLOCK,
    parse_dropped_csv_files,
    field_by_name,
    scan_csv_by_header,
    scan_csv_records,
    scan_csv_typed,
)
from rosterlake.sources.json_files import (
    bind_by_key,
    parse_json_records,
    scan_json_files,
    scan_json_inferred,
    scan_json_strict,
    scan_json_typed,
)
from rosterlake.sources.origin import FILE_ORDER
from tests.helpers import HEADER, collect_multiset, table, write_files

INVALID_JSON_CASES = [
    "",
    " ",
    "null",
    "{}",
    "[1]",
    "[null]",
    "[[]]",
    "[{},]",
    "[{}",
    "[{}]]",
    "[{}] x",
    "[{}],[{}]",
]
INVALID_JSON_CASES += [
    '[{"budget": NaN}]',
    '[{"budget": 01}]',
    "[{'budget': 1}]",
    "[{}] // note",
    "[{} {}]",
]
INVALID_JSON_CASES += [
    '[{"dept_name":"A"}]],"x":[1',
    '[{}],[{"":""}]]}',
    '[]],"documents":[[{}]',
]


@pytest.fixture
def splitting_spark(spark):
    """Return a session that reads even small files as many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


def make_large_csv(n_records, blank_lines=3):
    lines = (
        f"{n},Name {n},Ops,{n}00,2020-01-01" + "\r\n \r\n" * (n % 7 == 0)
        for n in range(n_records)
    )
    return "\n" * blank_lines + "\r\n".join([HEADER, *lines])


def test_file_order_is_preserved_across_splits_and_numeric_file_names(
    splitting_spark, tmp_path
):
    files = {
        "10.csv": f"{HEADER}\n1001",
        "9.csv": make_large_csv(1000),
        "-1.csv": f"{HEADER}\n-1",
    }
    df = scan_csv_typed(splitting_spark, write_files(tmp_path, files), EMPLOYEE_SCHEMA)
    assert df.rdd.getNumPartitions() > 10
    assert [row.emp_id for row in df.orderBy(FILE_ORDER).collect()] == [
        -1,
        *range(1000),
        1001,
    ]


def test_files_without_numeric_id_are_ordered_by_path(spark, tmp_path):
    files = {
        "b/staff.csv": f"{HEADER}\n3",
        "a/z.csv": f"{HEADER}\n2",
        "a/2024.01.csv": f"{HEADER}\n1",
    }
    df = scan_csv_typed(spark, write_files(tmp_path, files), EMPLOYEE_SCHEMA).orderBy(
        FILE_ORDER
    )
    assert [(row.file_id, row.emp_id) for row in df.collect()] == [
        (None, 1),
        (None, 2),
        (None, 3),
    ]


def test_split_and_whole_file_reads_return_same_header_and_record_numbers(
    splitting_spark, tmp_path
):
    files = {
        "1.csv": make_large_csv(600, blank_lines=2500),
        "2.csv": "name,emp_id\nAda,1",
        "big.csv": make_large_csv(300),
    }
    folder = write_files(tmp_path, files)
    split_read_rows = (
        scan_csv_records(splitting_spark, folder, whole_file_bytes=1000)
        .orderBy(FILE_ORDER)
        .collect()
    )
    assert (
        split_read_rows
        == scan_csv_records(splitting_spark, folder).orderBy(FILE_ORDER).collect()
    )
    assert [row.record_no for row in split_read_rows] == [
        *range(1, 301),
        *range(1, 601),
        1,
    ]


def test_large_csv_in_table_keeps_record_numbers_when_repartitioned(spark):
    n_records = 6 * LINES_PER_BLOCK
    df = parse_dropped_csv_files(
        table(spark, "employee_files", [{"content": make_large_csv(n_records)}])
    )
    rows = df.select(
        "record_no", field_by_name("emp_id"), F.spark_partition_id()
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n + 1, str(n)) for n in range(n_records)
    ]
    assert (
        len({row[2] for row in rows}) > 1 or spark.sparkContext.defaultParallelism == 1
    )


def test_fields_longer_than_parser_buffer_are_not_truncated(spark, tmp_path):
    buffer_size = int(CSV_OPTIONS["inputBufferSize"])
    names = [
        "x" * length + suffix
        for length in range(buffer_size - 8, buffer_size + 2)
        for suffix in ("", "  ", '"', ',"" ')
    ]
    with open(tmp_path / "1.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [EMPLOYEE_SCHEMA.names, *((1, name, name, 5) for name in names)]
        )
    df = scan_csv_typed(spark, str(tmp_path), EMPLOYEE_SCHEMA)
    assert collect_multiset(df, "name", "department", "salary") == Counter(
        (name, name, 5) for name in names
    )


@pytest.mark.parametrize("surplus", [",x", ',"x,y"'])
def test_extra_fields_are_dropped_regardless_of_count(spark, tmp_path, surplus):
    text = f"{HEADER}{surplus * 21_000}\n1,Ada,Lab,5,2020{surplus * 21_000}\n2,Bo"
    df = scan_csv_typed(spark, write_files(tmp_path, {"1.csv": text}), EMPLOYEE_SCHEMA)
    assert collect_multiset(df, *EMPLOYEE_SCHEMA.names) == Counter(
        [(1, "Ada", "Lab", 5, "2020"), (2, "Bo", None, None, None)]
    )


@pytest.mark.parametrize("folder", ["plain", "with space", "ü%"])
def test_only_top_level_files_get_file_id(spark, tmp_path, folder):
    files = dict.fromkeys(["7.csv", "a/7.csv", "ü +%.csv"], f"{HEADER}\n1")
    for df in (
        scan_csv_typed(spark, write_files(tmp_path / folder, files), EMPLOYEE_SCHEMA),
        scan_csv_records(spark, str(tmp_path / folder)),
    ):
        source_files = collect_multiset(
            df, f"{FILE_ORDER}.file_id", f"{FILE_ORDER}.file_path"
        )
        assert source_files == Counter(
            [(7, None), (None, "a/7.csv"), (None, "ü +%.csv")]
        )


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n1,Ada".encode()))
    assert collect_multiset(
        scan_csv_typed(spark, str(tmp_path), EMPLOYEE_SCHEMA), "file_id", "name"
    ) == {(4, "Ada"): 1}
    assert collect_multiset(
        scan_csv_by_header(spark, str(tmp_path), ["name"]), "file_id", "name"
    ) == {(4, "Ada"): 1}


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    files = {
        "1.csv": "name,emp_id,name\nfirst,08,last\nshort,\n",
        "2.csv": 'NAME,"emp_id"\nx,"a ""b"", c",y',
    }
    df = scan_csv_by_header(spark, write_files(tmp_path, files), ["emp_id", "name"])
    assert collect_multiset(df, "file_id", "record_no", "emp_id", "name") == Counter(
        [(1, 1, "08", "last"), (1, 2, "", None), (2, 1, 'a "b", c', None)]
    )


def test_missing_folder_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_csv_typed(spark, str(tmp_path / "absent"), EMPLOYEE_SCHEMA)


def test_json_is_malformed_unless_single_valid_array_of_objects(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {f"{n}.json": text for n, text in enumerate([*INVALID_JSON_CASES, " [ ]\n"])},
    )
    df = parse_json_records(scan_json_files(spark, folder), keep_broken=True)
    assert collect_multiset(df, "file_id", "record_no") == {
        (n, None): 1 for n in range(len(INVALID_JSON_CASES))
    }
    assert scan_json_typed(spark, folder, DEPARTMENT_SCHEMA).count() == 0


def test_type_mismatch_nulls_only_that_field_and_only_missing_keys_get_defaults(
    spark, tmp_path
):
    text = """[{"dept_id": "7", "dept_name": "\\u00c9", "budget": 2.0, "location": null},
               {"dept_id": 9223372036854775808, "Location": "x"}, {"budget": -0, "dept_id": 3}]"""
    parsed_df = parse_json_records(
        scan_json_files(spark, write_files(tmp_path, {"1.json": text}))
    )
    typed_df = bind_by_key(
        parsed_df, DEPARTMENT_SCHEMA, absent={"location": "-", "budget": -1}
    )
    assert collect_multiset(typed_df, "record_no", *DEPARTMENT_SCHEMA.names) == Counter(
        [(1, None, "É", None, None), (2, None, None, "-", -1), (3, 3, None, "-", 0)]
    )


def test_oversized_number_is_type_mismatch_not_parse_error(spark, tmp_path):
    text = f'[{{"dept_id": 1, "budget": {"9" * 1001}}}, {{"dept_id": 2, "budget": 5}}]'
    df = scan_json_typed(
        spark, write_files(tmp_path, {"1.json": text}), DEPARTMENT_SCHEMA
    )
    assert collect_multiset(df, "dept_id", "budget") == Counter([(1, None), (2, 5)])


def test_inferred_schema_read_preserves_order_and_fails_on_malformed_json(
    spark, tmp_path
):
    folder = write_files(
        tmp_path, {"2.json": '[{"b": 2}, {"a": "x"}]', "10.json": '[{"b": 1}]'}
    )
    df = scan_json_inferred(spark, folder).orderBy(FILE_ORDER).select("a", "b")
    assert df.collect() == [(None, 2), ("x", None), (None, 1)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_json_inferred(
            spark, write_files(tmp_path, {"3.json": '[{"b": '})
        ).collect()


@pytest.mark.parametrize(
    "text", ["", '[{"budget": 1}', '[{"budget": 1}] x', '[{"budget": "much"}]']
)
def test_strict_read_error_includes_file_name(spark, tmp_path, text):
    folder = write_files(tmp_path, {"good.json": '[{"budget": 1}]', "bad.json": text})
    with pytest.raises(PySparkException, match="bad.json"):
        scan_json_strict(spark, folder, DEPARTMENT_SCHEMA).count()
