"""Usage reports that join events to the employee directory.

Joins use exact email matches, and nulls never match. The directory has no unique key: unless a
report says otherwise, an employee with two entries is counted twice.

Reports pre-aggregate both tables to a few rows per email before joining, which avoids skew from
high-volume users or heavily duplicated entries. No join uses a broadcast hint; Spark broadcasts
automatically when one side is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnull, lit, struct, when

from tokentrail import schemas
from tokentrail.functions.aggregates import sum_or_zero
from tokentrail.functions.numbers import finite_or_null, zero_if_null
from tokentrail.functions.text import trim_and_lower
from tokentrail.functions.times import start_of_month
from tokentrail.operators.directory import (
    has_email_and_role_columns,
    select_standard_columns,
    with_email_key,
    with_role,
)
from tokentrail.operators.selections import (
    filter_not_null,
    filter_identified_events,
    is_event_type,
    deduplicate_events,
)
from tokentrail.operators.usage import order_result, user_usage

# Candidate event columns for the user's email and the client-reported practice, in priority order.
_USER_COLUMNS = ("user_email", "attr_user_email")
_EVENT_ROLE_COLUMNS = ("user_practice", "res_user_practice")


def join_employees(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Inner join events to the directory on email, returning one row per matching entry.

    Directory columns whose names collide with event columns are prefixed with ``employee_``.
    """
    event_cols = {name.lower() for name in events.columns}
    renames = {
        name: f"employee_{name}"
        for name in employees.columns
        if name.lower() in event_cols
    }
    directory = with_email_key(employees).withColumnsRenamed(renames)
    return events.join(directory, col("user_email") == col("email_key")).drop(
        "email_key"
    )


def enrich_with_role(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``matched`` and ``role`` to each event, returning one row per matching directory entry.

    Unmatched events are kept with a null role. If no directory file has both an email and a role
    column, every event falls back to its client-reported practice. When the directory is too
    large to broadcast, adaptive query execution splits skewed partitions across tasks.
    """
    directory = with_role(with_email_key(employees)).select("email_key", "role")
    joined = events.join(
        directory,
        _first_existing_column(events, _USER_COLUMNS) == directory["email_key"],
        "left",
    )
    reported_role = _first_existing_column(events, _EVENT_ROLE_COLUMNS)
    role = directory["role"] if _can_look_up_roles(events, employees) else reported_role
    return joined.select(
        events["*"], col("email_key").isNotNull().alias("matched"), role.alias("role")
    )


def count_directory_entries(
    employees: DataFrame, email_col: str, attribute_col: str
) -> DataFrame:
    """Count directory entries per non-null ``user_email`` and attribute value, as ``listings``."""
    grouped = filter_not_null(employees, email_col).groupBy(
        col(email_col).alias("user_email"), attribute_col
    )
    return grouped.agg(count("*").alias("listings"))


def tokens_by_level(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Sum tokens per seniority level, including the null level. Unmatched events are dropped."""
    user_totals = events.groupBy("user_email").agg(
        F.sum("total_tokens").alias("tokens")
    )
    matched = user_totals.join(
        count_directory_entries(select_standard_columns(employees), "email", "level"),
        "user_email",
    )
    return matched.groupBy("level").agg(
        F.sum(col("tokens") * col("listings")).alias("tokens")
    )


def usage_by_role(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return event counts and output tokens per role, sorted by tokens descending.

    Roles are assigned as in :func:`enrich_with_role`. Events without a role are dropped, and an
    empty directory produces an empty result.
    """
    agg_exprs = count("*").alias("events"), F.sum("output_tokens").alias(
        "output_tokens"
    )
    if _can_look_up_roles(events, employees):
        user_totals = events.groupBy(
            _first_existing_column(events, _USER_COLUMNS).alias("user_email")
        ).agg(*agg_exprs)
        roles = count_directory_entries(
            with_role(with_email_key(employees)), "email_key", "role"
        )
        with_roles = user_totals.join(roles, "user_email").withColumns(
            {name: col(name) * col("listings") for name in ("events", "output_tokens")}
        )
    else:
        by_reported_role = events.groupBy(
            _first_existing_column(events, _EVENT_ROLE_COLUMNS).alias("role")
        )
        with_roles = by_reported_role.agg(*agg_exprs).where(
            lit(not employees.isEmpty())
        )
    totals = (
        filter_not_null(with_roles, "role")
        .groupBy("role")
        .agg(*[sum_or_zero(name).alias(name) for name in ("events", "output_tokens")])
    )
    return order_result(totals, "-output_tokens", "role")


def tokens_by_role(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return output tokens per role, as computed by :func:`usage_by_role`."""
    return usage_by_role(events, employees).drop("events")


def cost_by_practice_and_level(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the monthly request chargeback, with subtotals at level, practice and month grain.

    To avoid double billing, events are deduplicated and employees with multiple entries are
    billed under the first, ordered by practice and level. Unmatched users are billed to a null
    practice and level.
    """
    requests = deduplicate_events(
        events.where(is_event_type(schemas.REQUEST_EVENT)),
        "user_email",
        start_of_month("ts").alias("month"),
        "total_tokens",
        finite_or_null("cost_usd").alias("cost_usd"),
    )
    monthly_usage = requests.groupBy("user_email", "month").agg(
        count("*").alias("requests"),
        F.sum("total_tokens").alias("tokens"),
        sum_or_zero("cost_usd").alias("cost_usd"),
    )
    nulls_last_key = struct(isnull("practice"), "practice", isnull("level"), "level")
    deduplicated_employees = (
        select_standard_columns(employees)
        .groupBy(col("email").alias("user_email"))
        .agg(F.min(nulls_last_key).alias("first"))
        .select("user_email", "first.practice", "first.level")
    )
    keys = ["month", "practice", "level"]
    grain = (
        when(grouping("practice") == 1, "month")
        .when(grouping("level") == 1, "practice")
        .otherwise("level")
    )
    metric_cols = ["requests", "tokens", "cost_usd"]
    return (
        monthly_usage.join(deduplicated_employees, "user_email", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in metric_cols])
        .select("grain", *keys, *metric_cols)
    )


def adoption_by_practice(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return headcount and the share of employees with any event, per practice and location."""
    directory = (
        _filter_employees_with_email(employees)
        .select("practice", "location", "email")
        .distinct()
    )
    active_users = filter_identified_events(events).select("user_email").distinct()
    counts = (
        directory.join(active_users, col("email") == col("user_email"), "left")
        .groupBy("practice", "location")
        .agg(count("*").alias("employees"), count("user_email").alias("active"))
    )
    headcount = col("employees")
    active = col("active")
    return counts.withColumns(
        {"idle": headcount - active, "adoption": active / headcount}
    )


def users_missing_from_directory(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return usage for users with no directory match, which role and level reports exclude.

    ``likely_email`` is the first directory email that matches after trimming and lowercasing.
    """
    emails = _filter_employees_with_email(employees).select("email").distinct()
    unmatched = user_usage(events).join(
        emails, col("user_email") == col("email"), "left_anti"
    )
    candidates = emails.groupBy(trim_and_lower("email").alias("folded")).agg(
        F.min("email").alias("likely_email")
    )
    return unmatched.join(
        candidates, trim_and_lower("user_email") == col("folded"), "left"
    ).drop("folded")


def directory_conflicts(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return duplicated employees and the tokens that role and level reports overcount for them.

    ``variants`` is the number of distinct (practice, level) pairs among an employee's entries.
    """
    variants = (
        _filter_employees_with_email(employees)
        .groupBy("email", "practice", "level")
        .count()
    )
    duplicates = (
        variants.groupBy("email")
        .agg(F.sum("count").alias("listings"), count("*").alias("variants"))
        .where(col("listings") > 1)
    )
    with_usage = duplicates.join(
        user_usage(events), col("email") == col("user_email"), "left"
    )
    tokens = zero_if_null("tokens")
    return with_usage.select(
        "email",
        "listings",
        "variants",
        tokens.alias("tokens"),
        (tokens * (col("listings") - 1)).alias("overcounted_tokens"),
    )


def _filter_employees_with_email(employees: DataFrame) -> DataFrame:
    return filter_not_null(select_standard_columns(employees), "email")


def _first_existing_column(events: DataFrame, candidates: tuple[str, ...]) -> Column:
    existing_cols = [events[name] for name in candidates if name in events.columns]
    return existing_cols[0] if existing_cols else lit(None).cast("string")


def _can_look_up_roles(events: DataFrame, employees: DataFrame) -> bool:
    """Return whether both tables have the columns required for a directory role lookup."""
    has_user_col = any(name in events.columns for name in _USER_COLUMNS)
    return has_user_col and has_email_and_role_columns(employees)
