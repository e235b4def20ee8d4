import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from freightmart.llm import ball_tree, queries, queries_sql
from freightmart.llm.vector_search import quantize, top_k_inner_products
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_matches_sql
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        sample_dir,
        queries_sql.NEAREST_VECTORS,
    )


@pytest.mark.parametrize(
    "largest", [2, 10**9], ids=["many ties", "beyond floating point"]
)
def test_top_k_matches_brute_force_search(spark, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (6000, 4))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 6000, 200):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]
    neighbors = top_k_inner_products(
        vectors.filter("vec_id % 200 = 0"),
        vectors,
        7,
        max_shard_size=600,
        query_block_size=12,
    )
    assert collect_sorted_rows(neighbors) == expected


def test_ball_tree_prunes_distant_nodes_and_score_lower_bound_prunes_more(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    expanded_nodes = []
    original_halves = ball_tree.Ball.halves
    monkeypatch.setattr(
        ball_tree.Ball,
        "halves",
        lambda node: expanded_nodes.append(node) or original_halves(node),
    )

    scores, _ = ball_tree.search(
        vectors[:1], np.array([ball_tree.NO_SCORE]), np.array([-1]), vectors, 5
    )
    assert scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert 0 < len(expanded_nodes) < 64
    expanded_nodes.clear()
    scores, _ = ball_tree.search(
        vectors[:1], 2 * scores[:, 0], np.array([-1]), vectors, 5
    )
    assert not expanded_nodes and (scores == ball_tree.NO_SCORE).all()


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [1.0, -0.26]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (1, [9.0, 9.0]),
        (2, [-1.0]),
        (3, []),
    ]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings = make_df(
        spark, "vec_id long, embedding array<float>", [*valid, *invalid, (9, [1e12])]
    )
    vectors = embeddings.select("vec_id", quantize(col("embedding"), 4).alias("vector"))
    neighbors = top_k_inner_products(vectors.filter("vec_id IN (0, 4, 6)"), vectors, 10)
    assert collect_sorted_rows(neighbors) == [
        (0, 1, 1, 4),
        (0, 2, 3, 0),
        (0, 3, 2, -16),
    ]


def test_handles_empty_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k_inner_products(empty_df, single_row_df, 3).count()
        == top_k_inner_products(single_row_df, empty_df, 3).count()
        == 0
    )
