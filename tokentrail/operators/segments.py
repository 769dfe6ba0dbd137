"""Cluster users by the volume and pattern of their assistant usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tokentrail import schemas
from tokentrail.operators.arrange import repartition_deterministically
from tokentrail.operators.selections import (
    filter_identified_events,
    is_event_type,
    deduplicate_events,
)
from tokentrail.sources.scratch import materialize

PROFILE_FEATURES = ("sessions", "tool_calls", "tokens")


def user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate distinct sessions, tool calls and tokens per user from deduplicated events."""
    deduplicated = deduplicate_events(
        filter_identified_events(events),
        "user_email",
        "session_id",
        is_event_type(schemas.TOOL_DECISION_EVENT).alias("is_call"),
        "total_tokens",
    )
    return deduplicated.groupBy("user_email").agg(
        count_distinct("session_id").alias("sessions"),
        count_if("is_call").alias("tool_calls"),
        F.sum("total_tokens").alias("tokens"),
    )


def user_usage_segments(
    events: DataFrame, num_segments: int = 4, seed: int = 42, num_runs: int = 3
) -> DataFrame:
    """Return each user's profile with a ``segment`` assigned by k-means.

    Usage is heavy-tailed, so each feature is log1p-transformed and then standardised. A single
    run can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    profiles = materialize(user_profiles(events))
    log_features = [log1p(greatest(name, lit(0))) for name in PROFILE_FEATURES]
    user_count, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if user_count == 0:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    repartitioned = repartition_deterministically(profiles, ["user_email"], user_count)
    training_data = repartitioned.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=num_segments, maxIter=100, tol=0.01, predictionCol="segment")
    models = [
        kmeans.fit(training_data, {kmeans.seed: seed + run}) for run in range(num_runs)
    ]
    # Equivalent clusterings may use different labels; floating-point noise must not break the tie.
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        m for m in models if m.summary.trainingCost <= min_cost * (1 + 1e-9) + 1e-9
    )
    return best_model.transform(training_data).drop("features")
