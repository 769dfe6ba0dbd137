import math
import random

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, assert_same_rows
from tokentrail.llm import queries
from tokentrail.llm.top_k import quantize, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread, bin_bits", [(1, 2), (300, 8), (2**28, 16)])
def test_handles_ties_duplicates_and_large_scores_across_blocks(make, spread, bin_bits):
    rng = random.Random(spread)
    rows = [
        (n - 20, [rng.randint(-spread, spread) for _ in range(4)]) for n in range(90)
    ]
    rows += [(100 + n, rows[0][1]) for n in range(60)] + [rows[3]] * 9
    rows += [(200, [0, 0, 0, 0]), (210, []), (220, [spread]), (230, [1] * 7)]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    input_dfs = make.frame(VECTOR_SCHEMA, query_rows * 2), make.frame(
        VECTOR_SCHEMA, rows
    )
    assert_same_rows(
        top_k(*input_dfs, 5, 14, bin_bits), brute_force(query_rows, rows, 5)
    )


@pytest.mark.parametrize("rows", [[], [(1, [2])], [(1, [2]), (2, [-300]), (3, [4000])]])
def test_handles_fewer_than_k_candidates(make, rows):
    vectors_df = make.frame(VECTOR_SCHEMA, rows).withColumns(
        {n: lit("x") for n in ("count", "row")}
    )
    assert_same_rows(top_k(vectors_df, vectors_df, 5), brute_force(rows, rows, 5))


def test_quantize_floors_components_and_drops_invalid_vectors(make):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [(1, [0.5, -0.001, 0.999]), (None, [1.0]), *enumerate(invalid_vectors, 2)]
    embeddings_df = make.frame("vec_id long, embedding array<float>", rows)
    assert_same_rows(
        quantize(embeddings_df.withColumn("vector", lit("x"))), [(1, [128, -1, 255])]
    )


def test_query_matches_reference_sql(spark, small_dir):
    neighbors_df = queries.nearest_embeddings(spark, small_dir)
    assert_matches_sql(neighbors_df, small_dir, queries.NEAREST_EMBEDDINGS_SQL)
