"""Test that top-k search matches brute-force scoring and prunes most pairs where possible."""

import random

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKSearch
from tallyhouse.llm.top_k import quantise, top_k_search
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import with_conflicting_columns
from tests.rows import evaluate


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries.items()):
        scores = {
            candidate_id: sum(map(int.__mul__, query, vector))
            for candidate_id, vector in candidates.items()
        }
        del scores[query_id]
        ranked = sorted(
            (-min(max(score, LOWEST), HIGHEST), candidate_id)
            for candidate_id, score in scores.items()
        )
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:k], 1)
        )


def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    valid_vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(5)] for vec_id in range(-20, 200)
    }
    valid_vectors |= dict.fromkeys(range(200, 300), [2, 2, 2, 2, 2])
    valid_vectors |= {
        300: [],
        301: [1, 1],
        302: [1] * 9,
        303: [0] * 5,
        304: [2**61 + 1, 3],
        305: [-(2**62), 1],
    }
    edge_case_rows = [
        (400, None),
        (401, [1, None]),
        (None, [9] * 5),
        (7, valid_vectors[7]),
        (8, [99]),
    ]
    vectors_df = create_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    query_vectors = {
        vec_id: vector
        for vec_id, vector in valid_vectors.items()
        if vec_id % 5 == 0 or vec_id >= 300
    }
    queries_df = vectors_df.filter("vec_id % 5 = 0 OR vec_id >= 300")
    result_df = top_k_search(
        queries_df, vectors_df, 7, shard_rows=32, block_rows=40, leaf_rows=4
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(query_vectors, valid_vectors, 7)
    )


def test_returns_all_available_candidates_when_fewer_than_k(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [-2])])
    result_df = top_k_search(vectors_df, vectors_df, 5, exclude_self=False)
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 1),
        (1, 2, 2, -2),
        (2, 1, 2, 4),
        (2, 2, 1, -2),
    ]
    assert top_k_search(vectors_df, create_vectors_df(spark, []), 5).count() == 0


def test_bounds_prune_clustered_points_and_score_threshold_prunes_more():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-1000, 1000, (32, 8)), 64, axis=0) + rng.integers(
        -9, 9, (2048, 8)
    )
    tree = BallTree.from_bytes(BallTree.build(np.arange(2048), points, 16).to_bytes())
    queries = points[::50]

    def run_search(min_score):
        search = TopKSearch(
            tree,
            queries,
            3,
            np.full(len(queries), min_score),
            np.full(len(queries), HIGHEST),
        )
        return search.run()[2], search.pairs_scored

    scores, pairs_scored = run_search(LOWEST)
    assert scores.tolist() == np.sort(queries @ points.T)[:, :-4:-1].ravel().tolist()
    assert pairs_scored < len(queries) * len(points) / 4
    scores, pairs_scored = run_search(10**9)
    assert (len(scores), pairs_scored) == (0, 0)


def test_quantise_floors_values_and_returns_null_for_non_finite_input(spark):
    inputs = [
        [0.5, -0.01, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    results = evaluate(
        spark, quantise(F.col("value"), 64), inputs, "value array<float>"
    )
    assert results == [[32, -1, 63], [], None, None, None, None, [HIGHEST]]
