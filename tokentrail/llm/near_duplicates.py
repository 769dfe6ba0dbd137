"""Cluster near-duplicate documents with MinHash LSH, verifying matches on full shingle sets.

1. Documents with identical sets are linked directly, and only the smallest id goes on to banding.
2. Tensored banding (see :mod:`tokentrail.llm.minhash`) hashes similar documents into buckets.
3. Each bucket's most representative member is its anchor, and each document is compared with its
   most frequent anchor. A cluster of any size thus costs one comparison per member.
4. Buckets contained in one connected component are resolved. Among the members of the others, an
   exact prefix filter finds every edge that could still merge two components.

Buckets are only aggregated and joined, never collected or expanded into all their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tokentrail.llm import arrays, minhash, tasks
from tokentrail.llm.minhash import SimilarityConfig
from tokentrail.operators.components import connected_components, relabel
from tokentrail.operators.joins import join_summary
from tokentrail.sources.scratch import ScratchWorkspace, materialize

# Broadcast up to this many ids when filtering documents; larger id sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Number of probe entries per shingle posting list in the first pass, and its per-pass growth factor.
_FIRST_SEEKERS = 32
_SEEKER_GROWTH = 16


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Full texts are compared; a text that is null or has no words matches
    nothing. Rows that share an id are treated as one document, which can match on any of their
    texts. Rows with a null id are excluded from matching: they have no component and are kept.
    Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    with ScratchWorkspace() as workspace:
        sketches = workspace.materialize(_compute_sketches(texts, config))
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("b")
        )
        exact_matches = join_summary(
            valid_sketches.withColumnRenamed("doc_id", "a"), representatives, ["digest"]
        )

        members = _bucket_members(valid_sketches, workspace)
        candidate_ids = workspace.materialize(members.select("doc_id").distinct())
        shingle_sets = workspace.materialize(
            _compute_shingle_sets(_filter_by_ids(texts, candidate_ids, "semi"), config)
        )
        edges = _verify_pairs(_anchor_pairs(members), shingle_sets, config).union(
            exact_matches.select("a", "b")
        )
        labels = connected_components(edges, workspace)
        unresolved_sets = shingle_sets.join(
            _find_unresolved_ids(members, labels), "doc_id", "semi"
        )
        labels = _merge_linked_components(
            _prefixes(unresolved_sets, config), shingle_sets, labels, config, workspace
        )

        min_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
        components = join_summary(labels, min_ids, ["label"]).select(
            "node", "component_id"
        )
        assignments = sketches.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        assignments = relabel(assignments, "component_id", components)
        return materialize(
            assignments.withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with all columns; see :func:`find_near_duplicates`.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    assignments = find_near_duplicates(documents, config).dropna(subset="doc_id")
    row_counts = assignments.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(row_counts.where("NOT kept OR count > 1"))
    unique_docs = _filter_by_ids(documents, duplicate_ids, "anti")
    if duplicate_ids.where("kept").isEmpty():
        return unique_docs
    duplicate_groups = _filter_by_ids(
        documents, duplicate_ids.where("kept"), "semi"
    ).groupBy("doc_id")
    first_row = min_by(struct("*"), tasks.sanitize_text())
    return unique_docs.union(
        duplicate_groups.agg(first_row.alias("row")).select("row.*")
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select("doc_id")
    lookup_df = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return df.join(lookup_df, df["doc_id"] == lookup_df["doc_id"], how)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(batch, config.shingle_words)
        return {
            "n_shingles": np.diff(offsets),
            "digest": minhash.set_digests(shingles, offsets),
            "halves": minhash.half_keys(shingles, offsets, config),
        }

    schema = "n_shingles long, digest binary, halves array<long>"
    return tasks.with_computed_columns(
        texts, tasks.sanitize_text(), sketch_batch, schema
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(batch, config.shingle_words)
        return {"shingles": arrays.to_lists(shingles.view(np.int64), offsets)}

    shingled_df = tasks.with_computed_columns(
        texts.distinct(), tasks.sanitize_text(), shingle_batch, "shingles array<long>"
    )
    return shingled_df.drop("text")


def _bucket_members(sketches: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``anchor`` for buckets with at least two sets.

    A half-key unique to one set cannot be part of a shared bucket key, so it is dropped before
    the half-keys are paired. This filters out most documents.
    """
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), any_value("halves").alias("halves")
    )
    distinct_sketches = workspace.materialize(distinct_sketches.drop("digest"))
    half_keys = distinct_sketches.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = join_summary(
        half_keys, half_keys.groupBy("half").count().where("count > 1"), ["half"]
    )
    is_left = col("half") % 2 == 0
    half_keys_by_doc = shared_half_keys.groupBy("doc_id").agg(
        collect_list(when(is_left, col("half"))).alias("left"),
        collect_list(when(~is_left, col("half"))).alias("right"),
        (F.sum("count") + _doc_id_hash_fraction()).alias("typicality"),
    )
    half_keys_by_doc = workspace.materialize(
        half_keys_by_doc.where("size(left) > 0 AND size(right) > 0")
    )
    bucket_keys = (
        half_keys_by_doc.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(xxhash64("left", "right").alias("bucket"), "doc_id", "typicality")
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        max_by("doc_id", "typicality").alias("anchor"), count("*").alias("members")
    )
    members = join_summary(bucket_keys, buckets.where("members > 1"), ["bucket"])
    members = workspace.materialize(members.select("bucket", "doc_id", "anchor"))
    workspace.release(distinct_sketches, half_keys_by_doc)
    return members


def _anchor_pairs(members: DataFrame) -> DataFrame:
    anchor_counts = (
        members.where("doc_id != anchor").groupBy("doc_id", "anchor").count()
    )
    return anchor_counts.groupBy(col("doc_id").alias("a")).agg(
        max_by("anchor", "count").alias("b")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    pairs_with_sets = pairs.join(shingle_sets.toDF("a", "set_a"), "a").join(
        shingle_sets.toDF("b", "set_b"), "b"
    )
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    union_size = size("set_a") - intersection_size + size("set_b")
    return pairs_with_sets.where(
        100 * intersection_size >= config.percent * union_size
    ).select("a", "b")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel(df.withColumn("component", col("doc_id")), "component", labels)


def _find_unresolved_ids(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the member ids for every anchor whose buckets span more than one component."""
    doc_anchors = members.select("doc_id", "anchor").distinct()
    anchor_status = (
        _with_component(doc_anchors, labels)
        .groupBy("anchor")
        .agg((F.min("component") != F.max("component")).alias("is_split"))
    )
    return join_summary(
        doc_anchors, anchor_status.where("is_split"), ["anchor"]
    ).select("doc_id")


def _prefixes(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one shared with a match.

    Given the rarest shared shingle, the overlap is at most that shingle plus the set's more
    frequent ones. Only the rarest few can therefore qualify, and ``reach`` is an upper bound on
    the matching set's size (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). A passage quoted by many otherwise different documents is too frequent to
    appear in a prefix.
    """
    sized_sets = shingle_sets.withColumns(
        {"size": size("shingles"), "version": xxhash64("shingles")}
    )
    postings = sized_sets.select(
        "doc_id", "version", "size", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    percent = config.percent
    return (
        join_summary(postings, frequencies, ["shingle"])
        .withColumn("overlap", row_number().over(frequency_window))
        .where(f"100L * overlap >= {percent}L * size")
        .withColumn("reach", expr(f"{100 + percent}L * overlap DIV {percent} - size"))
        .select("shingle", "doc_id", "size", "reach")
    )


def _merge_linked_components(
    postings: DataFrame,
    shingle_sets: DataFrame,
    labels: DataFrame,
    config: SimilarityConfig,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Merge components connected by a verified match within any shingle's posting list.

    Only entries outside a list's largest component need to probe for matches. A small sample
    probes first: if it merges two large components, the remaining pairs between them are never
    generated. The sample grows with each pass until no such entries remain.
    """
    postings = workspace.materialize(postings)
    min_sizes = postings.groupBy("shingle").agg(F.min("size").alias("smallest"))
    pending = join_summary(postings, min_sizes, ["shingle"]).where("reach >= smallest")
    probes_per_list = _FIRST_SEEKERS
    while True:
        labelled_postings = workspace.materialize(
            _with_component(pending.select(postings.columns), labels)
        )
        shingle_stats = (
            labelled_postings.groupBy("shingle", "component").count().groupBy("shingle")
        )
        shingle_stats = shingle_stats.agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        unresolved = join_summary(
            labelled_postings, shingle_stats.where("outsiders > 0"), ["shingle"]
        )
        unresolved = workspace.materialize(unresolved)
        is_outside_largest = col("component") != col("largest")
        is_probe = is_outside_largest & (
            _doc_id_hash_fraction() * col("outsiders") < probes_per_list
        )
        pairs = _find_candidate_pairs(unresolved.where(is_probe), unresolved)
        edges = workspace.materialize(_verify_pairs(pairs, shingle_sets, config))
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels), workspace)
        pending = unresolved.where(~is_probe)
        if pending.where(is_outside_largest).isEmpty():
            return labels
        probes_per_list *= _SEEKER_GROWTH


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    join_condition = expr(
        "x.shingle = y.shingle AND x.component != y.component"
        " AND x.size <= y.reach AND y.size <= x.reach"
    )
    candidates = postings.alias("x").join(probes.alias("y"), join_condition)
    id_columns = ("x.doc_id", "y.doc_id")
    return candidates.select(
        least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
    ).distinct()


def _doc_id_hash_fraction() -> Column:
    """Hash ``doc_id`` to a deterministic pseudo-random value in [0, 1)."""
    return pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
