"""Check physical plan properties that matter at scale but can be verified on small tables."""

import re

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, collect_rows
from tests.plan_text import executed_plan, shuffled_bytes
from tokentrail.operators import selections, usage
from tokentrail.operators.joins import join_summary
from tokentrail.plans import inputs
from tokentrail.plans.catalog import runs


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("tokens_per_day", {"ts", "total_tokens"}),
        ("tokens_by_level", {"user_email", "total_tokens", "email", "level"}),
        (
            "tool_sequence_patterns",
            {"id", "event_name", "session_id", "tool_name", "ts"},
        ),
        (
            "enrich_events_with_role",
            {"id", "user_email", "output_tokens", "email", "practice"},
        ),
    ],
)
def test_reports_prune_columns_and_avoid_python_udfs(spark, tiny_dir, name, columns):
    plan = executed_plan(runs()[name].function(spark, tiny_dir))
    read_schemas = "".join(re.findall(r"ReadSchema: struct(<.*>)", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_prompt_turn_usage_shuffles_once_without_large_sessions(spark, small_dir):
    plan = executed_plan(runs()["prompt_turn_usage"].function(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_recent_events_avoids_global_sort(spark, tiny_dir):
    plan = executed_plan(usage.recent_events(inputs.events(spark, tiny_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_join_summary_splits_skewed_partition_without_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    joined = join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 30_000
    assert "skew=true" in executed_plan(joined)


def test_deduplication_shuffles_only_duplicated_events(make):
    rows = [{"id": str(n), "body": "x" * 1000} for n in range(300)]
    deduplicated = selections.deduplicate_full_rows(make.events(*rows, *rows[:3]))
    assert 0 < shuffled_bytes(deduplicated) < 30_000
    assert_same_rows(deduplicated, collect_rows(make.events(*rows)))


def test_deduplication_keeps_distinct_ids_on_bitmap_collision(make, monkeypatch):
    monkeypatch.setattr(selections, "_BITMAP_WORDS", 1)
    rows = [
        {"id": key, "raw_attributes": {"k": key}}
        for key in (None, *map(str, range(200)))
    ]
    deduplicated = selections.deduplicate_full_rows(make.events(*rows, *rows[:40]))
    assert_same_rows(deduplicated, collect_rows(make.events(*rows)))


def test_bitmap_has_few_false_positives_at_one_id_per_word(spark, monkeypatch):
    monkeypatch.setattr(selections, "_BITMAP_WORDS", 1000)
    ids = spark.range(21_000).select(col("id").cast("string"))
    bitmap = selections.build_id_bitmap(ids.where("id < 1000"))
    unmatched, matched = selections.split_by_bitmap(ids, bitmap)
    assert unmatched.where("id < 1000").isEmpty()
    assert 1000 <= matched.count() < 1020
