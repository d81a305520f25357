"""Tests for distinguishing missing keys from nulls in published JSON arrays. All records are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterlake.schemas import LONG, TEXT, build_schema
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.sources import json_files
from rosterlake.sources.json_files import PublishedJsonArrays
from tests.helpers import collect_multiset, make_df, write_files

SALARY_SCHEMA = build_schema(name=TEXT, salary=LONG)
VALID_RECORD_JSON = '{"name": "Ada", "salary": 1}'


def run_key_check(spark, lake, text):
    folder = write_files(
        lake.root,
        {
            "_SUCCESS": "",
            "1.json": f"[{VALID_RECORD_JSON}]",
            "2.json": text,
            "3.json": "[]",
        },
    )
    return collect_multiset(
        PublishedJsonArrays(spark, folder).checked_for_keys(SALARY_SCHEMA)
    )


def test_complete_objects_are_read_without_variant_parsing(spark, lake, monkeypatch):
    rows = [
        ("Ada", -5),
        (None, None),
        ("", 0),
        ('"salary": 1},\n{𠮷\\', 10**17),
        ('\\"' * 20_000, 2),
    ]
    rows += [
        ("\0\x1f\x7f", -(2**63)),
        ("2020-01-09", 2**63 - 1),
        *(("Bo", n) for n in range(20_000)),
    ]
    write_json_arrays(
        make_df(spark, SALARY_SCHEMA.toDDL(), rows).coalesce(1), lake.root
    )

    def fail_on_variant(variant, field):
        return F.when(variant.isNotNull(), F.raise_error("read as a variant")).cast(
            field.dataType
        )

    monkeypatch.setattr(json_files, "_typed", fail_on_variant)
    assert collect_multiset(
        PublishedJsonArrays(spark, lake.root).checked_for_keys(SALARY_SCHEMA)
    ) == Counter((*row, False) for row in rows)


@pytest.mark.parametrize(
    "record, expected",
    [
        ('{"salary": 2, "name": "Bo"}', ("Bo", 2, False)),
        ('{"name": 1.50, "salary": 9223372036854775807}', ("1.5", 2**63 - 1, False)),
        ('{"name": "Bo"}', ("Bo", None, True)),
        ('{"name": "Bo", "name": "Bo"}', ("Bo", None, True)),
        ('{"name": "Bo", "old": {"name": "Al", "salary": 2}}', ("Bo", None, True)),
        (json.dumps({"name": '", "salary": 2'}), ('", "salary": 2', None, True)),
    ],
)
def test_irregular_object_is_checked_by_its_top_level_keys(
    spark, lake, record, expected
):
    assert run_key_check(
        spark, lake, f"[{VALID_RECORD_JSON},\n{record},\n{VALID_RECORD_JSON}]"
    ) == {("Ada", 1, False): 3, expected: 1}


@pytest.mark.parametrize(
    "text",
    [
        f"[{VALID_RECORD_JSON},\n]",
        f"[{VALID_RECORD_JSON}\n{VALID_RECORD_JSON}]",
        f"[{VALID_RECORD_JSON},\nnull]",
        r'[{"name": "\x", "salary": 1}]',
        '[{"name": "Bo", "salary": 01}]',
        '[{"name": "Bo", "salary": "1"}]',
        '[{"name": "Bo", "salary": 9223372036854775808}]',
    ],
)
def test_malformed_json_or_type_mismatch_raises_even_with_all_keys_present(
    spark, lake, text
):
    with pytest.raises(PySparkException, match="not a JSON array|mistyped salary"):
        run_key_check(spark, lake, text)
