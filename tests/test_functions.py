import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, parse_json

from tests.builders import START, timestamp_at, epoch_ms_at
from tests.compare import assert_same_rows
from tokentrail.functions import numbers, times
from tokentrail.functions.columns import deduplicate_names
from tokentrail.functions.text import canonical_name


@pytest.fixture
def check(make):
    def assert_cases(column_fn, data_type, cases):
        values_df = make.values(data_type, cases)
        assert_same_rows(
            values_df.select("value", column_fn(col("value"))), cases.items()
        )

    return assert_cases


def test_lenient_long_parses_only_integer_strings(check):
    valid = {
        "123": 123,
        " 7 ": 7,
        "+4": 4,
        "-0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = ["not-an-int", "1.9", "1e3", "", "1,000", "true", str(2**63), None]
    check(numbers.lenient_long, "string", valid | dict.fromkeys(invalid))


def test_lenient_long_truncates_json_numbers_and_casts_booleans(check):
    cases = {"5": 5, "1.9": 1, "-1.9": -1, "true": 1, "false": 0, '" 7 "': 7}
    invalid = ['"1.9"', "[1]", "null", "1e30"]
    check(
        lambda json_col: numbers.lenient_long(parse_json(json_col)),
        "string",
        cases | dict.fromkeys(invalid),
    )


def test_lenient_double(check):
    valid = {
        "1.23": 1.23,
        " 2e-3 ": 0.002,
        "nan": math.nan,
        "-inf": -math.inf,
        ".5": 0.5,
    }
    invalid = ["nope", "", "2d", "1.5f", "0x1p3", None]
    check(numbers.lenient_double, "string", valid | dict.fromkeys(invalid))


def test_total_tokens_is_never_null(make):
    df = make.frame(
        "a bigint, b bigint", [(2, 3), (None, 3), (None, None), (2**63 - 1, 1)]
    )
    assert_same_rows(
        df.select(numbers.total_tokens("a", "b")), [(5,), (3,), (0,), (0,)]
    )


def test_canonical_name_uses_first_non_blank_value(make):
    df = make.frame(
        "a string, b string", [(" Model-A ", "x"), ("", "B"), ("  ", None), ("\t", "x")]
    )
    assert_same_rows(
        df.select(canonical_name("a", "b")), [("model-a",), ("b",), (None,), ("\t",)]
    )


def test_from_epoch_ms_returns_null_when_out_of_range(check):
    max_ts = dt.datetime(2262, 4, 11, 23, 47, 16, 854_000)
    valid = {
        epoch_ms_at(): START,
        -1: dt.datetime(1969, 12, 31, 23, 59, 59, 999_000),
        times.MAX_EPOCH_MS: max_ts,
    }
    invalid = [times.MAX_EPOCH_MS + 1, 2**63 - 1, -(2**63), None]
    check(times.from_epoch_ms, "bigint", valid | dict.fromkeys(invalid))


def test_hour_start_handles_dst_transition_and_pre_epoch_timestamps(check):
    cases = {
        START: timestamp_at(minutes=-30),
        dt.datetime(1969, 12, 31, 23, 59): dt.datetime(1969, 12, 31, 23),
    }
    check(times.hour_start, "timestamp_ntz", cases)


def test_formats_iso_timestamps(check):
    fractional_ts = timestamp_at(milliseconds=10)
    check(
        times.to_iso,
        "timestamp_ntz",
        {START: "2024-03-10T02:30:00", fractional_ts: fractional_ts.isoformat()},
    )
    check(
        times.to_iso_ms,
        "timestamp_ntz",
        {START: "2024-03-10T02:30:00.000Z", None: None},
    )


def test_iso_parsing_requires_exact_format_and_valid_timestamp(check):
    invalid = [
        "2024-02-30T00:00:00.000Z",
        "2024-03-10T24:00:00.000Z",
        "2024-03-10T23:59:60.000Z",
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.000Z\n",
        "2024-03-10 02:30:00.000Z",
        "0000-01-01T00:00:00.000Z",
    ]
    valid = {"2024-03-10T02:30:00.010Z": epoch_ms_at(milliseconds=10)}
    check(times.iso_to_epoch_ms, "string", valid | dict.fromkeys(invalid))


def test_format_duration(make):
    cases = [
        ("2024-11-20 01:00:00", "2026-01-05 04:05:06", "1y 1mo 16d 3h 5m 6s"),
        ("2026-01-01 23:00:00", "2026-01-02 01:00:00", "1d 2h"),
        ("2026-01-31 00:00:00", "2026-03-01 00:00:00", "1mo"),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00.9", "2h"),
        ("2026-01-31 00:00:00", "2026-01-31 00:00:00", "0s"),
        (None, None, "N/A"),
    ]
    df = make.frame("a string, b string, label string", cases)
    label = times.format_duration(
        col("a").cast("timestamp_ntz"), col("b").cast("timestamp_ntz")
    )
    assert_same_rows(df.withColumn("label", label), cases)


def test_deduplicate_names_ignores_case_and_avoids_suffix_collisions():
    assert deduplicate_names(["a", "A", "a__2", "id"], taken=["ID"]) == [
        "a",
        "A__3",
        "a__2",
        "id__2",
    ]
