"""Plans for user analytics: usage by role and level, engagement over time, and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokentrail.operators import engagement, identities, segments, workforce
from tokentrail.operators.reports import run_report
from tokentrail.plans import inputs
from tokentrail.plans.sql_parts import FINITE_COST, UNIQUE_EVENTS, total


def tokens_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total tokens per seniority level."""
    return run_report(
        "tokens_by_level", *inputs.read_events_and_employees(spark, data_dir)
    )


TOKENS_BY_LEVEL_SQL = f"""
SELECT level, {total("total_tokens")} AS tokens
FROM telemetry_events JOIN employees ON user_email = email
GROUP BY level
"""


def tokens_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum output tokens per employee role."""
    return workforce.tokens_by_role(*inputs.read_events_and_employees(spark, data_dir))


TOKENS_BY_ROLE_SQL = f"""
SELECT practice AS role, {total("output_tokens")} AS output_tokens
FROM telemetry_events JOIN employees ON user_email = email
WHERE practice IS NOT NULL
GROUP BY practice
"""


def events_with_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join events to employees on email to add practice, level and location."""
    return workforce.join_employees(
        *inputs.read_events_and_employees(spark, data_dir)
    ).select("id", "ts", "user_email", "total_tokens", "practice", "level", "location")


EVENTS_WITH_EMPLOYEES_SQL = """
SELECT id, ts, user_email, total_tokens, practice, level, location
FROM telemetry_events JOIN employees ON user_email = email
"""


def enrich_events_with_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to employees to add the user's role, keeping unmatched events."""
    enriched = workforce.enrich_with_role(
        *inputs.read_events_and_employees(spark, data_dir)
    )
    return enriched.select("id", "user_email", "output_tokens", "matched", "role")


ENRICH_EVENTS_WITH_ROLE_SQL = """
SELECT id, user_email, output_tokens, email IS NOT NULL AS matched, practice AS role
FROM telemetry_events LEFT JOIN employees ON user_email = email
"""


def cost_by_practice_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly chargeback by practice and level."""
    return workforce.cost_by_practice_and_level(
        *inputs.read_events_and_employees(spark, data_dir)
    )


COST_BY_PRACTICE_AND_LEVEL_SQL = f"""
WITH {UNIQUE_EVENTS},
payers AS (
    SELECT DISTINCT ON (email) * FROM employees
    ORDER BY email, practice NULLS LAST, level NULLS LAST
),
billed AS (
    SELECT date_trunc('month', ts)::DATE AS month, practice, level, total_tokens, cost_usd
    FROM unique_events LEFT JOIN payers ON user_email = email
    WHERE event_name = 'api_request'
)
SELECT CASE grouping(practice, level) WHEN 0 THEN 'level' WHEN 1 THEN 'practice' ELSE 'month' END
        AS grain,
    month, practice, level, count(*) AS requests, {total("total_tokens")} AS tokens,
    sum({FINITE_COST}) AS cost_usd
FROM billed
GROUP BY month, ROLLUP (practice, level)
"""


def adoption_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of employees who have used the assistant, by practice and location."""
    return workforce.adoption_by_practice(
        *inputs.read_events_and_employees(spark, data_dir)
    )


ADOPTION_BY_PRACTICE_SQL = """
SELECT practice, location, listed AS employees, active, listed - active AS idle,
    active / listed AS adoption
FROM (
    SELECT practice, location, count(DISTINCT email) AS listed, count(DISTINCT user_email) AS active
    FROM employees LEFT JOIN telemetry_events ON email = user_email
    WHERE email IS NOT NULL
    GROUP BY practice, location
)
"""


def users_missing_from_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with no employee record and suggest a match by normalized email."""
    return workforce.users_missing_from_directory(
        *inputs.read_events_and_employees(spark, data_dir)
    )


USERS_MISSING_FROM_DIRECTORY_SQL = f"""
SELECT user_email, count(*) AS events, {total("total_tokens")} AS tokens,
    (SELECT min(email) FROM employees WHERE lower(trim(email, ' ')) = lower(trim(user_email, ' ')))
        AS likely_email
FROM telemetry_events ANTI JOIN employees ON user_email = email
WHERE user_email IS NOT NULL
GROUP BY user_email
"""


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate directory emails and the overcount they cause in role and level reports."""
    return workforce.directory_conflicts(
        *inputs.read_events_and_employees(spark, data_dir)
    )


DIRECTORY_CONFLICTS_SQL = f"""
SELECT *, tokens * (listings - 1) AS overcounted_tokens
FROM (
    SELECT email, count(*) AS listings, count(DISTINCT (practice, level)) AS variants,
        (SELECT {total("total_tokens")} FROM telemetry_events WHERE user_email = email) AS tokens
    FROM employees WHERE email IS NOT NULL
    GROUP BY email HAVING count(*) > 1
)
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over rolling 1-day, 7-day and 28-day windows."""
    return engagement.rolling_active_users(inputs.events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
    SELECT DISTINCT user_email, ts::DATE AS visit FROM telemetry_events
    WHERE user_email IS NOT NULL AND ts IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(DISTINCT user_email) FILTER (visit = day) AS users_1d,
    count(DISTINCT user_email) FILTER (visit > day - 7) AS users_7d,
    count(DISTINCT user_email) AS users_28d
FROM calendar LEFT JOIN visits ON visit BETWEEN day - 27 AND day
GROUP BY day
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return engagement.weekly_retention(inputs.events(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH visits AS (
    SELECT DISTINCT user_email, date_trunc('week', ts)::DATE AS week FROM telemetry_events
    WHERE user_email IS NOT NULL AND ts IS NOT NULL
),
members AS (
    SELECT user_email, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM visits GROUP BY user_email
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
    count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM visits JOIN members USING (user_email)
GROUP BY cohort_week, week_offset, cohort_users
"""


def client_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of users by client version and operating system."""
    return engagement.client_version_adoption(inputs.events(spark, data_dir))


CLIENT_VERSION_ADOPTION_SQL = """
WITH latest AS (
    SELECT date_trunc('week', ts)::DATE AS week, service_version, resource_os_type AS os_type
    FROM telemetry_events
    WHERE user_email IS NOT NULL AND ts IS NOT NULL AND service_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY week, user_email ORDER BY ts DESC, id DESC) = 1
)
SELECT week, service_version, os_type, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM latest
GROUP BY week, service_version, os_type
"""


def linked_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails into connected components linked by shared accounts or machines."""
    return identities.linked_identities(inputs.events(spark, data_dir))


LINKED_IDENTITIES_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT user_email, nullif(user_account_uuid, '') AS account,
        nullif(user_serial, '') AS machine
    FROM telemetry_events WHERE user_email <> ''
),
links AS (
    SELECT a.user_email, b.user_email AS other FROM seen a JOIN seen b USING (account)
    UNION SELECT a.user_email, b.user_email FROM seen a JOIN seen b USING (machine)
),
reach(user_email, member) AS (
    SELECT user_email, user_email FROM seen
    UNION SELECT reach.user_email, other FROM reach JOIN links ON member = links.user_email
)
SELECT user_email, min(member) AS group_email, count(DISTINCT member) AS group_size
FROM reach GROUP BY user_email
"""


def user_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four usage segments."""
    return segments.user_usage_segments(inputs.events(spark, data_dir))
