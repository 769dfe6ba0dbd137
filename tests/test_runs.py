"""Check every deterministic run against its reference SQL."""

import math
import random

import pytest

from tests.builders import timestamp_at, make_log_event, epoch_ms_at
from tests.compare import assert_matches_sql
from tests.plan_text import shuffled_bytes
from tokentrail.plans import activity, loading, people, quality, usage
from tokentrail.plans.catalog import runs
from tokentrail.sources.tables import replace_table

RUNS = {name: run for name, run in runs().items() if run.sql}
_REPORT_MODULES = {module.__name__ for module in (activity, people, quality, usage)}
REPORTS = [
    name for name, run in RUNS.items() if run.function.__module__ in _REPORT_MODULES
] + [
    "chronological_events",
    "export_log_batches",
    "training_features",
    "turn_token_regression",
    "usage_rollups",
    "user_time_lookup",
]


def make_edge_case_events(rng):
    """Generate events with nulls, ties, edge-case values, a skewed session and many duplicates."""
    timestamps = [None, timestamp_at(days=-400), timestamp_at(days=35)] + [
        timestamp_at(seconds=20 * n) for n in range(12)
    ] * 2
    timestamps += [timestamp_at(hours=9 * n) for n in range(-12, 12)]
    column_values = {
        "ts": timestamps,
        "session_id": ["hot"] * 8 + [None, "", "s1", "S1", "s2", "s3"],
        "user_email": ["robot@x"] * 4
        + [None, "", " ", "a@x", "A@x", " b@x ", "é@x", "c@x"],
        "event_name": [None, "user_prompt", "api_error", "tool_result"]
        + ["api_request", "tool_decision"] * 2,
        "body": [
            None,
            "",
            "{}",
            "app.api_request",
            "beta.api_request",
            "app.API_REQUEST",
        ],
        "model": [None, "", "  ", "big", " Big ", "small"],
        "tool_name": [None, "", "Read", "read", "Edit"],
        "decision": [None, "accept", "accept", "reject"],
        "prompt_length": [None, -1, 0, 40, 900],
        "input_tokens": [None, 0, 5, 2**33],
        "output_tokens": [None, -2, 7],
        "cache_read_tokens": [None, 64],
        "total_tokens": [-3, 0, 0, 12, 1000, 2**34],
        "duration_ms": [None, -8, 0, 1, 20_000, 40_000, 2**33, *range(100, 130, 7)],
        "cost_usd": [None, math.nan, math.inf, -math.inf, -0.25, 0.0, 0.125, 0.031],
        "terminal_type": [None, "shell"],
        "organization_id": [None, "org"],
        "service_version": [None, "", "1.0", "1.1"],
        "resource_os_type": [None, "linux"],
        "user_account_uuid": [None, ""] * 60 + ["account"],
        "user_serial": [None, ""] * 90 + ["account", "machine"],
        "record_year": [None, 2024],
        "record_month": [3, 3, 4],
        "record_day": [None, 10, 10, 11],
        "raw_attributes": [
            {},
            {"status_code": "429", "source": "config", "success": "true"},
            {"status_code": "undefined", "model.name": " ", "model_name": "Other"},
            {
                "status_code": None,
                "Source": "config",
                "event.timestamp": "2024-02-30T00:00:00.000Z",
            },
            {"success": "TRUE", "event.timestamp": "2024-03-10T02:30:00.010Z"},
        ],
    }
    events = [
        {"id": str(rng.randrange(10**6)) + f"-{n}"}
        | {k: rng.choice(v) for k, v in column_values.items()}
        for n in range(400)
    ]
    duplicate = events[0] | {
        "id": "copied",
        "event_name": "api_request",
        "ts": timestamp_at(),
        "duration_ms": 9,
    }
    events += events[:20] + [duplicate] * 210
    rng.shuffle(events)
    return events


def write_tables(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_dir(make, tmp_path_factory):
    rng = random.Random(11)
    employee_values = {
        "email": [None, "robot@x", "robot@x", "a@x", "B@x", "b@x", "É@x", "idle@x"],
        "practice": [None, "", "Data", "data"],
        "level": [None, "L1", "l1", "L10"],
        "location": [None, "North"],
    }
    timestamps = [
        None,
        2**62,
        *(epoch_ms_at(milliseconds=-n) for n in (0, 60_000, 60_001, 86_400_000, 10**9)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        telemetry_events=make.events(*make_edge_case_events(rng)),
        employees=make.employees(
            *[{k: rng.choice(v) for k, v in employee_values.items()} for _ in range(25)]
        ),
        realtime_events=make.feed(*[{"ts": rng.choice(timestamps)} for _ in range(80)]),
    )


@pytest.fixture(scope="module")
def empty_dir(make, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        telemetry_events=make.events(),
        employees=make.employees(),
        realtime_events=make.feed(),
    )


def assert_run_matches_sql(spark, name, data_dir):
    assert_matches_sql(RUNS[name].function(spark, data_dir), data_dir, RUNS[name].sql)


@pytest.mark.parametrize("name", RUNS)
def test_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_run_matches_sql(spark, name, tiny_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_on_edge_cases_and_skewed_data(
    spark, awkward_dir, tiny_slices, name
):
    assert_run_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_run_matches_sql(spark, name, empty_dir)


def test_merge_avoids_full_shuffle_of_target_table(spark, make, tmp_path, monkeypatch):
    rows = [{"id": str(n), "body": "x" * 1000} for n in range(300)]
    data_dir = write_tables(
        tmp_path,
        telemetry_events=make.events(*rows, *rows[:3]),
        log_batches=make.batches(
            [make_log_event("0"), make_log_event("299"), make_log_event("new")]
        ),
    )
    shuffle_sizes = []

    def measure_and_write(df, path):
        shuffle_sizes.append(shuffled_bytes(df))
        return replace_table(df, path)

    monkeypatch.setattr(loading, "replace_table", measure_and_write)
    assert_run_matches_sql(spark, "merge_new_events", data_dir)
    assert 0 < sum(shuffle_sizes) < 30_000
