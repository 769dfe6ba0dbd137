import math

import pytest

from tests.builders import START, timestamp_at
from tests.compare import assert_same_rows, collect_rows
from tokentrail.operators import model_calls, reports, timeline, tools, usage, workforce
from tokentrail.plans import inputs
from tokentrail.plans import usage as usage_runs


def test_reports_return_sorted_rows(make):
    events = make.events(
        {"total_tokens": 5, "model": "b", "body": "y"},
        {"ts": timestamp_at(days=1, hours=1), "model": " A ", "body": "z"},
        {
            "ts": timestamp_at(days=1, hours=1),
            "raw_attributes": {"model.name": " ", "model_name": "a"},
            "body": "z",
        },
        {"ts": START, "total_tokens": 1},
    )
    daily_trends = reports.run_report(
        "Token consumption trends", events, make.employees()
    )
    assert collect_rows(daily_trends) == [
        (START.date(), 1, 1),
        (timestamp_at(days=1).date(), 0, 2),
        (None, 5, 1),
    ]
    peak_hours = reports.run_report("peak_hours", events, make.employees())
    assert collect_rows(peak_hours) == [(3, 2, 1), (2, 1, 2), (None, 1, 3)]
    assert collect_rows(timeline.hourly_profile(events)) == [(2, 1), (3, 2), (None, 1)]
    assert collect_rows(timeline.events_per_day(events), "count") == [(1,), (2,)]
    model_counts = reports.run_report("model_usage", events, make.employees())
    assert collect_rows(model_counts) == [("a", 2), ("b", 1)]
    assert collect_rows(usage.event_type_counts(events)) == [
        ("z", 2),
        ("y", 1),
        (None, 1),
    ]


def test_rejects_unknown_report(make):
    with pytest.raises(ValueError, match="unknown report"):
        reports.run_report("secrets", make.events(), make.employees())


def test_model_usage_uses_available_columns(make):
    wide_df = make.frame(
        "attr_model string, `model.name` string", [("", "B"), ("a", "B")]
    )
    assert collect_rows(usage.model_usage(wide_df)) == [("a", 1), ("b", 1)]
    assert collect_rows(usage.model_usage(make.values("int", [1]))) == []


@pytest.mark.parametrize(
    ("listing", "most"),
    [
        (usage.recent_events, 5000),
        (usage.top_users_by_tokens, 1000),
        (usage.preview_events, 10_000),
    ],
)
def test_validates_limits(make, listing, most):
    events = make.events({"user_email": "a"}, {"user_email": "b"})
    assert [listing(events, limit).count() for limit in (1, most)] == [1, 2]
    for limit in (0, most + 1, 1.5):
        with pytest.raises(ValueError, match="limit"):
            listing(events, limit)


def test_preview_returns_stored_rows(spark, tiny_dir):
    events = inputs.events(spark, tiny_dir)
    preview = usage_runs.preview_events(spark, tiny_dir)
    assert preview.count() == 100
    assert preview.exceptAll(events.select(*preview.columns)).isEmpty()
    assert (
        usage.preview_events(events, 1, repeatable=True).first()
        == events.orderBy("id").first()
    )


@pytest.mark.parametrize(
    ("costs", "total"),
    [
        ([1.005], 1.01),
        ([-0.002, -0.003], -0.01),
        ([math.nan, math.inf, None, 1.5], 1.5),
        ([1e15, 1], 1e15 + 1),
    ],
)
def test_total_cost_rounds_after_summing_and_ignores_non_finite_values(
    make, costs, total
):
    requests = [{"body": "any.api_request", "cost_usd": cost} for cost in costs]
    events = make.events(*requests, {"body": "api_request", "cost_usd": 9.0})
    assert collect_rows(usage.total_cost(events)) == [(len(costs), total)]


def test_token_spikes_by_custom_dimension(make):
    rows = [
        {"tool_name": "Read ", "ts": timestamp_at(hours=hour), "total_tokens": tokens}
        for hour, tokens in enumerate([1, 7, 7])
    ]
    spikes = timeline.token_spikes(make.events(*rows), by="tool_name", hours=1)
    assert collect_rows(spikes) == [("read", 1, timestamp_at(minutes=30), 7, 1)]


@pytest.fixture
def three_users(make):
    return make.events(
        {"user_email": "a", "user_practice": "own", "output_tokens": 3},
        {"user_email": "b", "user_practice": "own"},
        {"user_email": None, "user_practice": "own", "output_tokens": 10},
    )


def test_join_employees_prefixes_conflicting_columns(make, three_users):
    directory = make.frame("email string, user_email string", [("a", "old address")])
    joined = workforce.join_employees(three_users, directory)
    assert collect_rows(joined, "user_email", "employee_user_email") == [
        ("a", "old address")
    ]


def test_uses_directory_role_when_available(make, three_users):
    employee_rows = [("a", "dev"), ("a", "dev"), ("b", "ops"), (None, "ghost")]
    directory = make.frame("`Work EMail` string, `Job Title` string", employee_rows)
    assert_same_rows(
        workforce.enrich_with_role(three_users, directory).select(
            "user_email", "matched", "role"
        ),
        [
            ("a", True, "dev"),
            ("a", True, "dev"),
            ("b", True, "ops"),
            (None, False, None),
        ],
    )
    renamed = three_users.withColumnRenamed("user_email", "attr_user_email")
    for events in (three_users, renamed):
        assert collect_rows(workforce.tokens_by_role(events, directory)) == [
            ("dev", 6),
            ("ops", 0),
        ]


@pytest.mark.parametrize("only_column", ["email", "role"])
def test_role_falls_back_to_event_practice_when_directory_column_is_missing(
    make, three_users, only_column
):
    directory = make.frame(f"{only_column} string", [("a",)])
    assert (
        collect_rows(workforce.enrich_with_role(three_users, directory), "role")
        == [("own",)] * 3
    )
    assert collect_rows(workforce.tokens_by_role(three_users, directory)) == [
        ("own", 13)
    ]
    assert collect_rows(workforce.tokens_by_role(three_users, directory.limit(0))) == []


def test_peak_concurrency_treats_request_end_as_exclusive(make):
    intervals = [
        (timestamp_at(days=-1), 2**63 - 1),
        (START, 1000),
        (timestamp_at(seconds=1), 1001),
        (timestamp_at(seconds=2), 5),
        (START, 0),
    ]
    events = make.events(
        *[
            {"event_name": "api_request", "ts": ts, "duration_ms": ms}
            for ts, ms in intervals
        ]
    )
    assert_same_rows(
        model_calls.peak_concurrent_requests(events),
        [
            (timestamp_at(days=-1).date(), 1, 1, timestamp_at(days=-1)),
            (START.date(), 3, 3, timestamp_at(seconds=2)),
        ],
    )


def test_frequent_tool_sets_min_support_is_inclusive(make):
    baskets = ["ab"] * 3 + ["c"] * 2 + [[f"rare {n}"] for n in range(55)]
    calls = [
        {"event_name": "tool_decision", "session_id": str(n), "tool_name": tool}
        for n, basket in enumerate(baskets)
        for tool in basket
    ]
    assert_same_rows(
        tools.frequent_tool_sets(make.events(*calls)),
        [("a", 1, 3, 0.05), ("b", 1, 3, 0.05), ("a,b", 2, 3, 0.05)],
    )
