import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import header_names, split_lines
from rosterlake.functions.numbers import (
    bytes_to_kb,
    parse_integer,
    parse_integer_strict,
)
from rosterlake.functions.text import normalize_key
from rosterlake.functions.times import (
    ntz_to_timestamp,
    format_ntz,
    find_date,
    timestamp_to_ntz,
    format_timestamp,
    parse_iso_date,
    get_run_timestamp,
    start_of_hour,
)
from tests.helpers import make_df


def apply(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", zip(values))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, cases):
    assert dict(zip(cases, apply(spark, column_fn, data_type, cases))) == cases


def test_normalize_key_uppercases_unicode_without_trimming(spark):
    texts = ["straße", "ﬁnance", "ǆ", "ıi", "склад ", " café", "ŉ", "𐐨"]
    assert apply(spark, normalize_key, "string", texts) == [
        text.upper() for text in texts
    ]


def test_trimming_a_key_removes_only_spaces(spark):
    cases = {" a ": "A", "\ta": "\tA", "a\N{NO-BREAK SPACE}": "A\N{NO-BREAK SPACE}"}
    assert_maps(spark, lambda col: normalize_key(col, trim=True), "string", cases)


def test_parse_integer_accepts_only_ascii_integers_in_int64_range(spark):
    valid = {
        "08": 8,
        "+8": 8,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", " 9", "9\n", "1.5", "1e3", "1_000", "١٢", "-", str(2**63)]
    assert_maps(spark, parse_integer, "string", valid | dict.fromkeys(invalid))


def test_strict_parsing_allows_spaces_and_null(spark):
    assert_maps(spark, parse_integer_strict, "string", {" 9 ": 9, None: None})


@pytest.mark.parametrize("text", ["1.5", "abc", " ", ""])
def test_strict_parsing_raises_on_non_integers_even_without_ansi_mode(
    other_spark, text
):
    with pytest.raises(PySparkException, match="not an integer"):
        apply(other_spark, parse_integer_strict, "string", [text])


def test_bytes_to_kb_rounds_half_to_even(spark):
    sizes = range(20_000)
    assert apply(spark, bytes_to_kb, "long", sizes) == [
        round(size / 1024, 2) for size in sizes
    ]


TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 10, 120_000),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 12, 31, 23),
]


def test_ntz_expressions_ignore_session_time_zone(other_spark):
    def round_trip(ts):
        return timestamp_to_ntz(ntz_to_timestamp(ts))

    def apply_and_format(column_fn):
        return apply(
            other_spark,
            lambda ts: format_ntz(column_fn(ts)),
            "timestamp_ntz",
            TIMESTAMPS,
        )

    assert apply_and_format(round_trip) == [str(ts) for ts in TIMESTAMPS]
    assert apply_and_format(start_of_hour) == [
        f"{ts:%Y-%m-%d %H}:00:00" for ts in TIMESTAMPS
    ]


def test_run_timestamp_is_formatted_in_utc(other_spark):
    ist_timestamp = datetime(
        2024, 2, 1, 7, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    formatted_cols = (
        format_timestamp(get_run_timestamp(ts))
        for ts in (ist_timestamp, datetime(2024, 2, 1, 2))
    )
    assert set(other_spark.range(1).select(*formatted_cols).first()) == {
        "2024-02-01 02:00:00"
    }


def test_parse_iso_date_requires_exact_format_and_valid_date(spark):
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2020-2-3",
        "2020-02-03 ",
        "2020-02-03T00:00:00",
        "",
        None,
    ]
    assert_maps(
        spark,
        parse_iso_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_find_date_handles_alternate_formats_and_surrounding_text(spark):
    date_variants = [
        "2020-2-3",
        "03/02/2020",
        "2020-02-03T00:00:00",
        "since 2020-02-03 (see note)",
    ]
    cases = dict.fromkeys(date_variants, date(2020, 2, 3)) | dict.fromkeys(
        ["2023-02-30", "soon", None]
    )
    assert_maps(spark, find_date, "string", cases)


def test_split_lines_drops_line_endings_blank_lines_and_bom(spark):
    cases = {
        "\N{ZERO WIDTH NO-BREAK SPACE}a\r\n\r\n  \n b \nc": ["a", " b ", "c"],
        "": [],
        " \n": [],
    }
    assert_maps(spark, split_lines, "string", cases)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ",\\$𠮷', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_fields_round_trip_through_standard_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply(spark, header_names, "string", buffer.getvalue().splitlines()) == records
    )


def test_parses_very_long_and_unclosed_quoted_fields(spark):
    long_value = 'a"b,' * 50_000
    quoted = '"' + long_value.replace('"', '""') + '"'
    assert apply(spark, header_names, "string", [f"1,{quoted},2", '1,"cut, sho']) == [
        ["1", long_value, "2"],
        ["1", "cut, sho"],
    ]
