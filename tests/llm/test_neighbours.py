"""Test prefix forest nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import read_rows, values
from touchline.llm import queries
from touchline.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    find_nearest_neighbours,
)
from touchline.sources.tables import create_small_dataframe


def create_vectors_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def recall(result, ids: np.ndarray, matrix: np.ndarray, k: int = 5) -> float:
    """Compute recall@k, asserting that every query has `k` rows in rank order with exact cosine scores."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = values(result), []
    for i in np.flatnonzero(ids % 50 == 0):
        cosines = {
            key: cosine
            for key, cosine in zip(ids, unit_vectors @ unit_vectors[i], strict=True)
            if key != ids[i]
        }
        _, ranks, neighbours, scores = zip(
            *(row for row in rows if row[0] == ids[i]), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx([cosines[key] for key in neighbours], abs=1e-12)
        hits += [key in neighbours for key in sorted(cosines, key=cosines.get)[-k:]]
    return float(np.mean(hits))


def test_recall_on_sample_data(spark, data_dir):
    rows = read_rows(str(data_dir / "sf0.1"), "embeddings")
    ids, matrix = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    assert (
        recall(queries.nearest_embeddings(spark, str(data_dir / "sf0.1")), ids, matrix)
        >= 0.95
    )


@pytest.mark.parametrize("wanted", [0.9, 1.0])
def test_reaches_target_recall_with_multiple_shards_and_blocks(spark, wanted):
    matrix = np.random.default_rng(1).normal(size=(1500, 24))
    vectors = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    settings = ForestSettings(trees=16, recall=wanted, shard_rows=400, block_queries=10)
    result = find_nearest_neighbours(
        vectors.where("vec_id % 50 = 0"), vectors, 5, settings
    )
    assert recall(result, np.arange(1500), matrix) >= wanted


def test_queries_with_close_neighbours_compare_few_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(500, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    forest = PrefixForest(np.arange(5000), matrix, ForestSettings())
    for query_id in range(0, 5000, 100):
        assert set(forest.search(matrix[query_id], query_id, 5)[0]) < set(
            range(query_id + 1, query_id + 10)
        )
    assert forest.compared < 50 * 25


def test_shard_search_stops_early_with_high_similarity_floor():
    matrix = np.random.default_rng(3).normal(size=(5001, 32))
    comparison_counts = []
    for floor in (-1, 0.9):
        forest = PrefixForest(np.arange(1, 5001), matrix[1:], ForestSettings())
        forest.search(matrix[0], 0, 5, floor)
        comparison_counts.append(forest.compared)
    assert comparison_counts[1] < 10 and comparison_counts[0] > 500
    assert forest.search(matrix[7], 0, 5, floor=0.999)[0].tolist() == [7]


def test_handles_ties_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [3.0, 4.0]),
        (7, [6.0, 8.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [1e300, 0.0]),
        (4, [0.0, -1e-300]),
    ]
    rows += [
        (None, [3.0, 4.0]),
        (5, [3.0, 4.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = with_conflicting_columns(create_vectors_df(spark, rows))
    actual = values(
        find_nearest_neighbours(
            vectors.where("vec_id IN (0, 5) OR vec_id >= 10"), vectors
        )
    )
    assert [row[:3] for row in actual] == [(0, 1, 2), (0, 2, 7), (0, 3, 3), (0, 4, 4)]
    assert [row[3] for row in actual] == pytest.approx([1, 1, 0.6, -0.8])


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = create_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)]
    )
    result = find_nearest_neighbours(
        vectors.where("vec_id = 2"), vectors, 4, ForestSettings(shard_rows=200)
    )
    assert values(result, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
