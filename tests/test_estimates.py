"""Check approximate aggregations and clustering against exact results computed in Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import START, timestamp_at
from tests.compare import assert_same_rows, query_tables, collect_rows
from tokentrail.operators import segments, sketches
from tokentrail.plans import inputs, people, summaries


def week_start(ts):
    return ts.date() - dt.timedelta(days=ts.weekday())


def is_close(estimate, values):
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.fixture(scope="module")
def visits():
    """Generate visits with far more users than any sketch retains, three heavy hitters and nulls."""
    rng = random.Random(5)
    user_weights = {
        "robot": 0.33,
        "": 0.024,
        "busy": 0.024,
        "modest": 0.007,
        None: 0.02,
    }
    rows = []
    for i in range(90_000):
        user = rng.choices(
            [*user_weights, f"user {rng.randrange(50_000)}"],
            [*user_weights.values(), 0.6],
        )[0]
        ts = timestamp_at(days=rng.choice([0, 1, 25])) if i % 100 else None
        rows.append((ts, user, rng.choice([None, f"session {i // 3}"])))
    return rows


@pytest.fixture(scope="module")
def visit_frame(make, visits):
    return make.frame("ts timestamp_ntz, user_email string, session_id string", visits)


def test_distinct_counts_by_period_and_by_range(visits, visit_frame):
    rows_by_period = defaultdict(list)
    for row in visits:
        if row[0]:
            day = row[0].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                rows_by_period[period].append(row)

    daily_df = sketches.daily_activity_sketches(visit_frame)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.active_users_by_period(daily_df))
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, (events, users, sessions) in estimates.items():
        _, emails, session_ids = zip(*rows_by_period[period])
        assert (
            events == len(emails)
            and is_close(users, emails)
            and is_close(sessions, session_ids)
        )

    march = sketches.active_users_between(
        daily_df, START.date(), timestamp_at(days=1).date()
    ).first()
    _, emails, _ = zip(*rows_by_period["month", dt.date(2024, 3, 1)])
    assert march.events == len(emails) and is_close(march.users, emails)


def test_detects_heavy_hitters_among_many_infrequent_users(visits, visit_frame):
    counts = Counter(
        (week_start(ts), user) for ts, user, _ in visits if ts and user is not None
    )
    weekly_totals = Counter(week for week, _ in counts.elements())
    estimates = {
        row[:2]: row[2:] for row in collect_rows(sketches.heavy_users(visit_frame))
    }

    assert {
        key for key, count in counts.items() if count > 0.02 * weekly_totals[key[0]]
    } <= estimates.keys()
    for key, (events, week_events) in estimates.items():
        assert week_events == weekly_totals[key[0]]
        assert counts[key] >= 0.01 * week_events
        assert abs(events - counts[key]) <= 0.005 * week_events


def test_percentiles_are_observed_durations_within_rank_tolerance(make):
    rng = random.Random(7)
    subjects = [
        ("api_request", " M ", "x"),
        ("api_request", "m", None),
        ("tool_result", "m", " "),
    ]
    rows = [
        (START, *rng.choice(subjects), int(rng.lognormvariate(8, 3)) - 9)
        for _ in range(60_000)
    ]
    edge_case_rows = [
        (START, "tool_result", None, "once", 2**40),
        (None, *subjects[0], 1),
        (START, *subjects[0], None),
    ]
    schema = "ts timestamp_ntz, event_name string, model string, tool_name string, duration_ms bigint"
    expected = {
        ("api_request", "m"): sorted(row[4] for row in rows if row[1] == "api_request"),
        ("tool_result", None): sorted(
            row[4] for row in rows if row[1] == "tool_result"
        ),
        ("tool_result", "once"): [2**40],
    }

    estimates = sketches.latency_percentiles(
        make.frame(schema, rows + edge_case_rows)
    ).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        durations = expected[row.event_name, row.subject]
        assert (row.week, row.events) == (week_start(START), len(durations))
        for quantile, value in zip((0.5, 0.9, 0.99), row[-3:]):
            ranks = [
                rank for rank, duration in enumerate(durations, 1) if duration == value
            ]
            assert (
                min(abs(rank - quantile * row.events) for rank in ranks)
                <= 0.005 * row.events + 1
            )


def test_approximate_queries_count_all_timestamped_events(spark, tiny_dir):
    timestamped_df = inputs.events(spark, tiny_dir).where("ts IS NOT NULL")
    overall = (
        summaries.approx_active_users(spark, tiny_dir).where("grain = 'all'").first()
    )
    assert overall.events == timestamped_df.count()
    weekly_totals_df = (
        summaries.approx_heavy_users(spark, tiny_dir)
        .select("week", "week_events")
        .distinct()
    )
    with_user_df = timestamped_df.where("user_email IS NOT NULL")
    assert weekly_totals_df.agg(F.sum("week_events")).first()[0] == with_user_df.count()
    with_duration_df = timestamped_df.where(
        "duration_ms IS NOT NULL AND event_name IN ('api_request', 'tool_result')"
    )
    percentiles_df = summaries.approx_latency_percentiles(spark, tiny_dir)
    assert percentiles_df.agg(F.sum("events")).first()[0] == with_duration_df.count()


def test_segments_are_compact_and_deterministic(spark, small_dir):
    users = (
        people.user_usage_segments(spark, small_dir)
        .orderBy("tokens", "user_email")
        .collect()
    )
    _, profiles = query_tables(
        small_dir,
        """SELECT user_email, count(DISTINCT session_id),
            count(*) FILTER (event_name = 'tool_decision'), sum(total_tokens)
        FROM (SELECT DISTINCT ON (id) * FROM telemetry_events)
        WHERE user_email IS NOT NULL GROUP BY user_email""",
    )
    assert_same_rows([user[:4] for user in users], profiles)

    points = np.log1p(np.maximum([user[1:4] for user in users], 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([user.segment for user in users])

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(users)), labels].sum()

    assert set(labels) == {0, 1, 2, 3}
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert compute_inertia(labels) <= compute_inertia(
        np.arange(len(users)) * 4 // len(users)
    )
    repartitioned_df = inputs.events(spark, small_dir).repartition(3)
    assert_same_rows(segments.user_usage_segments(repartitioned_df), users)


def test_segments_recover_synthetic_user_clusters(make):
    profiles = {
        "idle": (1, 0, -5),
        "chatty": (1, 0, 10**6),
        "handy": (1, 40, 0),
        "busy": (20, 40, 10**6),
    }
    rows = [{"user_email": None, "total_tokens": 2**40}]
    for profile, (sessions, tool_calls, tokens) in profiles.items():
        for i in range(10):
            user = {"user_email": f"{profile} {i}"}
            rows += [user | {"session_id": str(n)} for n in range(sessions)]
            rows += [user | {"event_name": "tool_decision"}] * tool_calls
            rows += [
                user | {"id": user["user_email"], "total_tokens": tokens * (10 + i)}
            ] * 2

    users = segments.user_usage_segments(make.events(*rows)).collect()
    assert len(users) == 40 and max(user.tokens for user in users) == 19 * 10**6
    profile_segments = {(user.user_email.split()[0], user.segment) for user in users}
    assert sorted(segment for _, segment in profile_segments) == [0, 1, 2, 3]


def test_users_with_identical_usage_share_a_segment(make):
    events_df = make.events(
        *[{"user_email": user, "total_tokens": -5} for user in ("a", "b", "", None)]
    )
    users = segments.user_usage_segments(events_df).collect()
    assert len(users) == 3 and len({user.segment for user in users}) == 1
