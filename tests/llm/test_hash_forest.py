"""Test hash forest nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from basketmine.execution import create_literal_table
from basketmine.llm import hash_forest
from basketmine.llm.hash_forest import HashForest, nearest_neighbours
from tests.helpers import assert_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>"
    return with_conflicting_columns(create_literal_table(spark, list(rows), schema))


def exact_nearest_neighbours(points, query_ids, k=10) -> dict:
    """Map (query id, neighbour id) to distance for each query's ``k`` nearest neighbours."""
    distances = {q: np.linalg.norm(points - points[q], axis=1) for q in query_ids}
    return {
        (q, n): row[n] for q, row in distances.items() for n in row.argsort()[1 : k + 1]
    }


def recall(rows, expected) -> float:
    return len({(row.query_id, row.vec_id) for row in rows} & expected.keys()) / len(
        expected
    )


def test_calibrated_effort_meets_recall_on_held_out_queries(spark):
    points = np.random.default_rng(0).normal(size=(3000, 48))
    df = make_vectors_df(spark, enumerate(points.tolist()))
    forest = HashForest.build(df, shard_size=1000)
    effort = forest.effort_for(df.filter("vec_id % 50 = 1"), 10)
    rows = forest.search(df.filter("vec_id % 50 = 0"), 10, effort).collect()
    assert effort < 0.7 and len(rows) == 600
    assert recall(rows, exact_nearest_neighbours(points, range(0, 3000, 50))) >= 0.9
    for row in rows:
        distance = math.dist(points[row.query_id], points[row.vec_id])
        assert row.score == pytest.approx(distance, 1e-12)


def test_clusters_far_from_the_origin_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = (
        1000 + rng.normal(0, 10, (100, 16)).repeat(30, 0) + rng.normal(size=(3000, 16))
    )
    df = make_vectors_df(spark, enumerate(points.tolist()))
    rows = HashForest.build(df).search(df.filter("vec_id % 50 = 0"), 10, 0.02).collect()
    assert recall(rows, exact_nearest_neighbours(points, range(0, 3000, 50))) >= 0.98


def test_every_query_block_searches_every_shard(spark, any_plan, monkeypatch):
    monkeypatch.setattr(hash_forest, "_BLOCK_QUERIES", 7)
    points = np.random.default_rng(2).normal(size=(200, 5))
    df = make_vectors_df(spark, enumerate(points.tolist()))
    forest = HashForest.build(df, 4, shard_size=30)
    queries = df.filter("vec_id < 30")
    for result_df in (
        forest.exact_search(queries, 10),
        forest.search(queries, 10, effort=1.0),
    ):
        actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
        assert actual == pytest.approx(exact_nearest_neighbours(points, range(30)))


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    df = make_vectors_df(spark, ((n, [1.0, 2.0 + n * (n % 3 > 0)]) for n in range(300)))
    result_df = HashForest.build(df, shard_size=50).search(
        df.filter("vec_id = 3"), 3, 0.0
    )
    assert_rows(result_df, [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (3, 3, 9, 0.0)])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [3.0, 1.0]), *valid_rows]
    )
    assert_rows(nearest_neighbours(df, df), [(10, 1, 11, 5.0), (11, 1, 10, 5.0)])


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, [])
        ).collect()
        == []
    )
