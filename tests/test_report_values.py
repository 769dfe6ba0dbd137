"""Check reports on small synthetic inputs against hand-calculated expected values."""

import datetime as dt
import math

from tests.builders import START, timestamp_at, epoch_ms_at
from tests.compare import assert_same_rows, collect_rows
from tokentrail import schemas
from tokentrail.forecast import evaluation
from tokentrail.operators import (
    engagement,
    model_calls,
    quality,
    sessions,
    sketches,
    timeline,
    tools,
    usage,
    workforce,
)
from tokentrail.plans.quality import table_catalog

PROMPT = "user_prompt"
REQUEST = "api_request"
ERROR = "api_error"
DECISION, RESULT = "tool_decision", "tool_result"
SUNDAY = START.date()
MONDAY = dt.date(2024, 3, 4)
MARCH = dt.date(2024, 3, 1)


def make_event(event_id, kind=None, seconds=0, **fields):
    ts = None if seconds is None else timestamp_at(seconds=seconds)
    return {"id": event_id, "event_name": kind, "ts": ts, "session_id": "s"} | fields


def visit(user, days, **fields):
    return {
        "user_email": user,
        "ts": None if days is None else timestamp_at(days=days),
    } | fields


def test_session_summary(make):
    request = make_event("r", REQUEST, 9, user_email="b", total_tokens=5, cost_usd=0.25)
    events = make.events(
        request,
        request,
        make_event("p", PROMPT, user_email="a"),
        make_event("e", ERROR, None, cost_usd=math.inf),
        make_event("d", DECISION, None, session_id=""),
        make_event("x", REQUEST, session_id=None),
    )
    assert_same_rows(
        sessions.session_summary(events),
        [
            ("s", "a", START, timestamp_at(seconds=9), 3, 1, 1, 1, 0, 5, 0.25),
            ("", None, None, None, 1, 0, 0, 0, 1, 0, 0.0),
        ],
    )


def test_turns_start_at_prompts_and_break_timestamp_ties_by_id(make):
    request = make_event("3", REQUEST, total_tokens=7, cost_usd=0.5)
    events = make.events(
        make_event("10", REQUEST, total_tokens=100),
        make_event("2", PROMPT, prompt_length=4),
        request,
        request,
        make_event("4", DECISION, 1, cost_usd=math.nan),
        make_event("5", PROMPT, 1),
        make_event("6", REQUEST, None, total_tokens=100),
    )
    assert_same_rows(
        sessions.prompt_turn_usage(events),
        [
            ("2", "s", 1, START, 4, 1, 1, 7, 0.5),
            ("5", "s", 2, timestamp_at(seconds=1), None, 0, 0, 0, 0.0),
        ],
    )


def test_turn_regression(make):
    rows = []
    for n, (length, tokens) in enumerate([(0, 1), (1, 2), (2, 6), (None, 50)]):
        rows.append(make_event(f"p{n}", PROMPT, n, prompt_length=length))
        rows += [make_event(f"r{n}", REQUEST, n, total_tokens=tokens)] * 2
    assert_same_rows(
        evaluation.turn_token_regression(make.events(*rows)), [(3, 0.5, 2.5, 25 / 28)]
    )
    single_turn_fit = evaluation.turn_token_regression(make.events(*rows[:3]))
    assert_same_rows(single_turn_fit, [(1, None, None, None)])


def test_tool_scorecard(make):
    config_fields = {"tool_name": "Read", "raw_attributes": {"source": "config"}}
    auto_accepted = make_event(
        "a", DECISION, decision="accept", duration_ms=999, **config_fields
    )
    events = make.events(
        auto_accepted,
        auto_accepted,
        make_event("b", DECISION, decision="reject", **config_fields),
        make_event(
            "c",
            RESULT,
            tool_name="read",
            duration_ms=4,
            raw_attributes={"success": "true"},
        ),
        make_event("d", RESULT, tool_name="read", raw_attributes={"success": "True"}),
        make_event("e", RESULT),
    )
    assert_same_rows(
        tools.tool_scorecard(events),
        [
            ("Read", 2, 1, 1, 0, 0, 0.5, None, None),
            ("read", 0, 0, 0, 2, 1, None, 0.5, 4.0),
        ],
    )


def test_tool_sequences_overlap_but_stay_within_sessions(make):
    calls = [
        make_event(f"{session}{n}", DECISION, session_id=session, tool_name=tool)
        for session, tool_names in {
            "s": [*"aa", None, *"aab"],
            "t": "aaa",
            "u": "aa",
        }.items()
        for n, tool in enumerate(tool_names)
    ]
    assert_same_rows(
        tools.tool_sequence_patterns(make.events(*calls, calls[0])),
        [("a", "a", "a", 3, 2, 0.75), ("a", "a", "b", 1, 1, 0.25)],
    )


def test_error_rates(make):
    server_error = make_event(
        "a", ERROR, model="M", raw_attributes={"status_code": "500"}
    )
    events = make.events(
        server_error,
        server_error,
        make_event("b", ERROR, model=" m", raw_attributes={"status_code": "429"}),
        make_event("c", REQUEST, model="m"),
        make_event("d", REQUEST, None, model="m"),
        make_event("e", ERROR, model=" "),
    )
    assert_same_rows(
        model_calls.api_error_rates(events),
        [(SUNDAY, "m", 1, 2, 1, 2.0, "429"), (SUNDAY, None, 0, 1, 0, None, None)],
    )


def test_consecutive_errors_match_next_request_as_retry(make):
    first_error = make_event(
        "a", ERROR, model="big", raw_attributes={"status_code": "429"}
    )
    events = make.events(
        first_error,
        first_error,
        make_event("b", ERROR, 1, model=" Small"),
        make_event("c", ERROR, 2),
        make_event("d", REQUEST, 2, model="small"),
        make_event("e", ERROR, 2, model="small"),
        make_event("f", REQUEST, 3, session_id="other"),
    )
    assert_same_rows(
        model_calls.error_retry_delay(events),
        [
            ("a", "s", "429", "d", 2000, True),
            ("b", "s", None, "d", 1000, False),
            ("c", "s", None, "d", 0, None),
            ("e", "s", None, None, None, None),
        ],
    )


def test_model_efficiency(make):
    metrics = {
        "total_tokens": 500,
        "cost_usd": 2.0,
        "input_tokens": 30,
        "cache_read_tokens": 10,
    }
    slow = make_event("a", REQUEST, model="M", duration_ms=90, **metrics)
    others = [
        make_event(f"t{n}", REQUEST, model="m", duration_ms=n)
        for n in (-5, 10, 20, None)
    ]
    events = make.events(
        slow, slow, *others, make_event("z", REQUEST, cost_usd=math.inf)
    )
    assert_same_rows(
        model_calls.model_efficiency(events),
        [
            ("m", 5, 500, 2.0, 4.0, 0.25, 10, 90),
            (None, 1, 0, 0.0, None, None, None, None),
        ],
    )


def test_chargeback_bills_each_request_once(make):
    employees = make.employees(
        {"email": "a", "level": "L1"},
        {"email": "a", "practice": "ml", "level": "L2"},
        {"email": "a", "practice": "ml", "level": "L10"},
    )
    request = make_event("1", REQUEST, user_email="a", total_tokens=3, cost_usd=0.5)
    events = make.events(
        request, request, make_event("2", REQUEST, user_email="A", total_tokens=4)
    )
    assert_same_rows(
        workforce.cost_by_practice_and_level(events, employees),
        [
            ("level", MARCH, "ml", "L10", 1, 3, 0.5),
            ("level", MARCH, None, None, 1, 4, 0.0),
            ("practice", MARCH, "ml", None, 1, 3, 0.5),
            ("practice", MARCH, None, None, 1, 4, 0.0),
            ("month", MARCH, None, None, 2, 7, 0.5),
        ],
    )


def test_adoption_missing_users_and_directory_conflicts(make):
    employee = {"email": "a", "practice": "ml"}
    employees = make.employees(
        employee,
        employee,
        {"email": "a"},
        {"email": "B"},
        {"email": " b"},
        {"email": "c"},
        {},
    )
    user_tokens = [("a", 2), ("a", 3), ("b", 4), ("b", 4), ("", 1), (None, 9)]
    events = make.events(
        *[{"user_email": user, "total_tokens": n} for user, n in user_tokens]
    )
    assert_same_rows(
        workforce.adoption_by_practice(events, employees),
        [("ml", None, 1, 1, 0, 1.0), (None, None, 4, 1, 3, 0.25)],
    )
    missing_users = workforce.users_missing_from_directory(events, employees)
    assert_same_rows(missing_users, [("b", 2, 8, " b"), ("", 1, 1, None)])
    assert_same_rows(
        workforce.directory_conflicts(events, employees), [("a", 3, 2, 5, 10)]
    )


def test_rolling_active_users_fills_date_gaps_and_expires_inactive_users(make):
    visits = [("a", 0), ("a", 0), ("a", 1), ("", 0), ("b", 28), (None, 40), ("c", None)]
    rolling = engagement.rolling_active_users(
        make.events(*[visit(*row) for row in visits])
    )
    expected = [
        (2, 2, 2),
        (1, 2, 2),
        *[(0, 2, 2)] * 5,
        (0, 1, 2),
        *[(0, 0, 2)] * 20,
        (1, 1, 2),
    ]
    assert_same_rows(
        rolling,
        [(timestamp_at(days=n).date(), *counts) for n, counts in enumerate(expected)],
    )


def test_retention_weeks_start_on_monday(make):
    visits = [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("", -6),
        ("", 15),
        ("b", 7),
        (None, 0),
        ("c", None),
    ]
    assert_same_rows(
        engagement.weekly_retention(make.events(*[visit(*row) for row in visits])),
        [
            (MONDAY, 0, 2, 2, 1.0),
            (MONDAY, 1, 1, 2, 0.5),
            (MONDAY, 3, 1, 2, 0.5),
            (timestamp_at(days=1).date(), 0, 1, 1, 1.0),
        ],
    )


def test_version_adoption_uses_latest_event_per_user(make):
    events = make.events(
        visit("a", -1, id="99", service_version="1"),
        visit("a", 0, id="10", service_version="2"),
        visit("a", 0, id="9", service_version="3", resource_os_type="linux"),
        visit("b", -1, service_version="1"),
        visit("b", 0),
    )
    assert_same_rows(
        engagement.client_version_adoption(events.union(events)),
        [(MONDAY, "3", "linux", 1, 0.5), (MONDAY, "1", None, 1, 0.5)],
    )


def test_quiet_hours_wrap_from_sunday_to_monday(make):
    just_after_midnight = {"ts": timestamp_at(hours=22), "user_email": "a"}
    events = make.events(
        just_after_midnight, just_after_midnight, {"ts": timestamp_at(hours=23)}, {}
    )
    slots = sorted(
        collect_rows(timeline.quiet_hours(events)), key=lambda slot: slot[-1]
    )
    assert len(slots) == 168 and slots[0] == (1, 2, 0, 0, 1)
    busiest_slots = [
        (1, 1, 1, 0, 165),
        (7, 22, 2, 1, 166),
        (1, 0, 3, 1, 167),
        (7, 23, 3, 1, 168),
    ]
    assert slots[-4:] == busiest_slots


def test_quality_report(make):
    year_month = {"record_year": 2024, "record_month": 3}
    invalid = make_event("a", user_email="  ", record_day=9, **year_month)
    valid = make_event(
        "b", user_email="u", raw_attributes={"k": None}, record_day=10, **year_month
    )
    missing_ts = make_event(
        "c",
        None,
        None,
        session_id=None,
        service_version="1",
        record_day=9,
        **year_month,
    )
    assert_same_rows(
        quality.event_quality_report(make.events(invalid, invalid, valid, missing_ts)),
        [(None, 3, 1, 2, 0, 0, 2, 2), ("1", 1, 0, 1, 1, 1, 1, 0)],
    )


def test_lateness_bounds_are_inclusive(make):
    delays_ms = [0, 0, 60_000, 60_001, 3_600_000, 86_400_000, 86_400_001]
    feed = make.feed(
        {"ts": 2**62}, *[{"ts": epoch_ms_at() - delay} for delay in delays_ms], {}
    )
    assert_same_rows(
        quality.arrival_lateness(feed),
        [
            ("on_time", 2, 0),
            ("minute", 1, 60_000),
            ("hour", 2, 3_600_000),
            ("day", 1, 86_400_000),
            ("later", 1, 86_400_001),
            ("no_time", 2, None),
        ],
    )


def test_session_averages_and_hourly_counts_include_duplicates(make):
    duplicate = make_event("a", None, 1799, total_tokens=2)
    events = make.events(
        duplicate,
        duplicate,
        make_event("b", None, 1800, total_tokens=1),
        make_event("c", None, None, session_id="S"),
        make_event("d", None, None, session_id=None, total_tokens=9),
    )
    assert collect_rows(usage.avg_tokens_per_session(events)) == [(2, 5, 2.5)]
    assert collect_rows(usage.avg_tokens_per_session(make.events())) == [
        (0, None, None)
    ]
    assert_same_rows(
        timeline.events_per_hour(events),
        [(timestamp_at(minutes=-30), 2), (timestamp_at(minutes=30), 1)],
    )


def test_recovers_only_valid_timestamps_in_exact_format(make):
    ts_strings = [
        "2024-03-10T02:30:00.000Z",
        "2024-02-30T02:30:00.000Z",
        "2024-03-10T02:30:00Z",
        None,
    ]
    rows = [
        make_event(
            str(n),
            None,
            None,
            timestamp=2**62,
            raw_attributes={"event.timestamp": text},
        )
        for n, text in enumerate(ts_strings)
    ]
    unrecovered = [
        (str(n), 2**62, text, None, None) for n, text in enumerate(ts_strings)
    ][1:]
    assert_same_rows(
        quality.recover_event_times(make.events(*rows, rows[0], make_event("dated"))),
        [("0", 2**62, ts_strings[0], epoch_ms_at(), START), *unrecovered],
    )


def test_table_catalog_includes_both_tables_when_one_is_missing(spark, make, tmp_path):
    make.employees({"email": ""}, {}).write.parquet(f"{tmp_path}/employees.parquet")
    expected = [
        ("telemetry_events", name, n, 0, 0)
        for n, name in enumerate(schemas.EVENTS.names, 1)
    ]
    for n, name in enumerate(schemas.EMPLOYEES.names, 1):
        expected.append(("employees", name, n, 2, 1 if name == "email" else 2))
    assert_same_rows(table_catalog(spark, str(tmp_path)).drop("data_type"), expected)


def test_total_cost_rounds_after_summing(make):
    def compute_total(*costs):
        events = make.events(
            *[{"body": "app.api_request", "cost_usd": cost} for cost in costs]
        )
        return usage.total_cost(events).first().cost_usd

    assert compute_total(1e12 + 0.004, 0.004) == 1e12 + 0.01
    assert compute_total(9e21, 9e21) == 1.8e22
    assert compute_total(1e300, 1.0, None) == 1e300


def test_active_users_returns_overall_estimate_without_timestamps(make):
    daily_sketches = sketches.daily_activity_sketches(make.events({"user_email": "a"}))
    assert collect_rows(sketches.active_users_by_period(daily_sketches)) == [
        ("all", None, 0, 0, 0)
    ]
