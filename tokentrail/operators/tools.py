"""Reports on the assistant's tool usage, computed from deduplicated events."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from tokentrail import schemas
from tokentrail.operators.joins import join_summary
from tokentrail.operators.selections import (
    filter_not_null,
    is_event_type,
    deduplicate_events,
)
from tokentrail.operators.sessions import prepare_session_events
from tokentrail.sources.scratch import ScratchWorkspace, materialize


def tool_scorecard(events: DataFrame) -> DataFrame:
    """Compute call counts, acceptance and success rates, and mean duration for each tool.

    ``auto_accepted`` counts the calls that the user's configuration accepted without prompting.
    """
    is_decision = is_event_type(schemas.TOOL_DECISION_EVENT)
    is_result = is_event_type(schemas.TOOL_RESULT_EVENT)
    is_accepted = is_decision & (col("decision") == "accept")
    attributes = col("raw_attributes")
    flags = {
        "decisions": is_decision,
        "accepted": is_accepted,
        "auto_accepted": is_accepted & (attributes["source"] == "config"),
        "results": is_result,
        "succeeded": is_result & (attributes["success"] == "true"),
    }
    deduplicated = deduplicate_events(
        filter_not_null(events, "tool_name").where(is_decision | is_result),
        "tool_name",
        when(is_result, col("duration_ms")).alias("duration_ms"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    counts = {name: count_if(name) for name in flags}
    return deduplicated.groupBy("tool_name").agg(
        *[count.alias(name) for name, count in counts.items()],
        try_divide(counts["accepted"], counts["decisions"]).alias("accept_rate"),
        try_divide(counts["succeeded"], counts["results"]).alias("success_rate"),
        avg("duration_ms").alias("mean_duration_ms"),
    )


def tool_sequence_patterns(events: DataFrame) -> DataFrame:
    """Count each sequence of three consecutive tool calls (trigram) within a session.

    ``next_share`` is the conditional frequency of the third tool given the first two.
    """
    calls, ordering = prepare_session_events(
        _filter_tool_calls(events), col("tool_name").alias("tool_3")
    )
    trigrams = filter_not_null(
        ordering.previous(calls, "tool_3", ["tool_2", "tool_1"]), "tool_1"
    )
    patterns = trigrams.groupBy("tool_1", "tool_2", "tool_3").agg(
        F.count("*").alias("occurrences"),
        count_distinct("session_id").alias("sessions"),
    )
    prefix_total = F.sum("occurrences").over(Window.partitionBy("tool_1", "tool_2"))
    return patterns.withColumn("next_share", col("occurrences") / prefix_total)


def frequent_tool_sets(
    events: DataFrame, min_support: float = 0.05, min_sessions: int = 2
) -> DataFrame:
    """Find frequent itemsets, of any size, of tools used together in a session.

    Support is measured against all sessions that call any tool. Itemsets are mined with Spark's
    parallel FP-growth. Infrequent tools cannot belong to a frequent itemset, so they are pruned
    from the session baskets, which keeps a basket small however many tools its session used.
    """
    session_tools = (
        filter_not_null(_filter_tool_calls(events), "session_id")
        .select("session_id", "tool_name")
        .distinct()
    )
    with ScratchWorkspace() as workspace:
        return materialize(
            _mine_frequent_itemsets(
                workspace.materialize(session_tools),
                min_support,
                min_sessions,
                workspace,
            )
        )


def _mine_frequent_itemsets(
    session_tools: DataFrame,
    min_support: float,
    min_sessions: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    session_count = session_tools.select("session_id").distinct().count()
    min_count = max(
        min_sessions, math.ceil(Fraction(str(min_support)) * session_count), 1
    )
    if session_count < min_count:
        itemsets = session_tools.select(
            array("tool_name").alias("items"), lit(0).alias("freq")
        ).limit(0)
    else:
        frequent_tool = when(col("count") >= min_count, col("tool_name"))
        baskets = (
            join_summary(
                session_tools, session_tools.groupBy("tool_name").count(), ["tool_name"]
            )
            .groupBy("session_id")
            .agg(collect_list(frequent_tool).alias("items"))
        )
        # Subtract 0.5 so that floating-point error cannot change the effective count threshold.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / session_count)
        itemsets = fp_growth.fit(
            workspace.materialize(baskets.select("items"))
        ).freqItemsets
    return itemsets.select(
        array_join(sort_array("items"), ",").alias("tools"),
        size("items").alias("size"),
        col("freq").cast("bigint").alias("sessions"),
        try_divide("freq", lit(session_count)).alias("support"),
    )


def _filter_tool_calls(events: DataFrame) -> DataFrame:
    return filter_not_null(events, "tool_name").where(
        is_event_type(schemas.TOOL_DECISION_EVENT)
    )
