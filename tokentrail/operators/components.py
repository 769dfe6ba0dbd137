"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from tokentrail.operators.joins import join_summary
from tokentrail.sources.scratch import ScratchWorkspace


def connected_components(
    edges: DataFrame, output_workspace: ScratchWorkspace
) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to a ``label`` that is unique to its component.

    A node missing from the result is its own label. Uses local contraction (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018): every node merges
    into the node with the lowest hash within two hops. For any topology, an iteration removes a
    constant fraction of the nodes in expectation, so long chains take O(log n) iterations.
    """
    with ScratchWorkspace() as workspace:
        edges = workspace.materialize(_normalize_edges(edges))
        mappings = []
        while not edges.isEmpty():
            mapping = workspace.materialize(
                _compute_contraction_labels(edges, seed=len(mappings))
            )
            contracted = workspace.materialize(
                _normalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
            )
            workspace.release(edges)
            edges = contracted
            mappings.append(mapping)
        # Later mappings are smaller, so composing them in reverse keeps every join small.
        labels = edges.toDF("node", "label").limit(0)
        for mapping in reversed(mappings):
            labels = relabel(mapping, "label", labels)
        return output_workspace.materialize(labels)


def relabel(df: DataFrame, column_name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column_name`` with their labels, leaving unmatched nodes unchanged."""
    joined = df.join(
        labels.toDF("_from", "_to"), col(column_name) == col("_from"), "left"
    )
    return joined.withColumn(column_name, coalesce("_to", column_name)).drop(
        "_from", "_to"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``label``: the node with the lowest hash within two hops."""
    directed_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    ranks = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    one_hop_min = directed_edges.groupBy("b").agg(F.min(least(*ranks)).alias("lowest"))
    by_node = join_summary(directed_edges, one_hop_min, ["b"]).groupBy(
        col("a").alias("node")
    )
    return by_node.agg(F.min("lowest")["node"].alias("label"))
