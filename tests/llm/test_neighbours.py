"""Test random-projection nearest-neighbour search against brute-force inner product search."""

import numpy as np
import pytest

from rowmark.llm import nearest_neighbours
from rowmark.llm.kdtree import KdTree, BestFirstSearch
from rowmark.llm.neighbours import ProjectedIndex, SearchParams, chi_square_quantile
from rowmark.llm.queries import embedding_neighbours
from rowmark.llm.regions import (
    compute_norms,
    compute_padding_coordinate,
    partition_into_regions,
)
from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, collect_rows, sample_folder

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Compute recall, counting a neighbour as a hit only if its score matches exactly."""
    assert len(actual) == len(expected)
    result_sets = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    ]
    return len(result_sets[0] & result_sets[1]) / len(expected)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(p, dof) for p, dof in [(0.95, 1), (0.5, 6), (0.99, 12)]
    ]
    assert actual == pytest.approx([3.841, 5.348, 26.217], abs=1e-3)


@pytest.mark.parametrize("n_points", [1, 8, 9, 500])
def test_best_first_search_visits_each_point_once_in_distance_order(n_points):
    points = np.random.default_rng(1).integers(0, 6, (n_points, 3)).astype(float)
    query = np.ones(3)
    sq_distances = np.square(points - query).sum(axis=1)
    search = BestFirstSearch(KdTree(points, leaf_points=8), query)
    seen = []
    while (sq_radius := search.frontier()) < INF:
        seen += search.advance(sq_radius).tolist()
        assert sorted(seen) == np.flatnonzero(sq_distances <= sq_radius).tolist()
    assert len(seen) == n_points


def test_search_stops_early_on_well_separated_clusters():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    params = SearchParams(
        10, rng.normal(size=(33, 12)), chi_square_quantile(0.97, 12), True
    )
    rows, n_verified = ProjectedIndex(np.arange(4000), vectors, params).nearest(
        0, vectors[0]
    )
    assert n_verified < 100 and set(rows) < set(range(1, 40))


def test_recall_on_sample_embeddings(spark, sample):
    vectors = dict(
        collect_rows(sample("embeddings", "sf0.1").select("vec_id", "embedding"))
    )
    actual = collect_rows(embedding_neighbours(spark, sample_folder("sf0.1")))
    assert (
        recall(
            actual, brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(table):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(SCHEMA, *vectors.items()).coalesce(2)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, shard_rows=400, block_queries=30
    )
    assert (
        recall(collect_rows(actual), brute_force_knn(vectors, range(0, 1500, 20), 10))
        >= 0.95
    )


def make_clustered_vectors(n_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(n_clusters, 24)), (cluster_size, 1))
    vectors += rng.normal(0, 0.05, vectors.shape)
    return vectors / compute_norms(vectors)[:, None]


@pytest.mark.parametrize("max_sample", [1, 200, 250_000])
def test_region_bounding_boxes_contain_their_vectors_for_any_sample_size(
    table, max_sample
):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(900, 8)) * rng.lognormal(0, 1, (900, 1))
    matrix[::3], projection = matrix[0], rng.normal(size=(9, 4))
    df = table("id bigint, vector array<double>", *enumerate(matrix.tolist())).coalesce(
        2
    )
    assigned_df, regions = partition_into_regions(df, projection, 100, max_sample)
    region_idx = np.searchsorted(
        regions.numbers, assigned_df.toArrow().sort_by("id")["region"]
    )
    assert (
        np.bincount(region_idx).tolist() == regions.sizes.tolist()
        and len(region_idx) == 900
    )
    max_norms = regions.longest[region_idx]
    padded = np.column_stack(
        [
            matrix / max_norms[:, None],
            compute_padding_coordinate(compute_norms(matrix), max_norms),
        ]
    )
    points = padded @ projection
    np.testing.assert_allclose(
        points.clip(regions.low[region_idx], regions.high[region_idx]), points
    )


def test_region_pruning_preserves_recall_on_clustered_data(table):
    matrix = make_clustered_vectors(101, 40)
    projection = np.random.default_rng(6).normal(size=(25, 12))
    vectors = dict(enumerate(matrix.tolist()))
    df = table(SCHEMA, *vectors.items()).coalesce(2)
    expected = brute_force_knn(vectors, range(0, len(matrix), 20), 10)
    actual = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, shard_rows=128)
    assert recall(collect_rows(actual), expected) >= 0.95

    _, regions = partition_into_regions(
        df.toDF("id", "vector"), projection, 128, 250_000
    )
    params = SearchParams(10, projection, chi_square_quantile(0.97, 12), True)
    kth_scores = {
        query_id: score for query_id, rank, _, score in expected if rank == 10
    }
    probe_counts = [
        len(params.open_regions(regions, matrix[n], kth_score))
        for n, kth_score in kth_scores.items()
    ]
    assert len(regions.numbers) == 32 and np.mean(probe_counts) < 4


def test_shard_merge_handles_ties_and_fewer_than_k_results(table):
    vectors = {n: [2.0, 1.0] if n % 2 else [1.0, n / 100] for n in range(60)}
    df = table(SCHEMA, *vectors.items()).coalesce(2)
    for k in (3, 100):
        actual = nearest_neighbours(df, df.filter("vec_id IN (1, 40)"), k, shard_rows=8)
        assert sorted(collect_rows(actual)) == brute_force_knn(vectors, [1, 40], k)


def test_skips_invalid_vectors_and_breaks_ties_by_id(table):
    valid_rows = [
        (-1, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (5, [-1e150, 1.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0]]
    df = table(
        SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])
    ).coalesce(1)
    df = with_conflicting_columns(df, "vector", "score", "shard")
    actual = nearest_neighbours(df, df.filter("vec_id < 0 OR vec_id >= 10"))
    assert sorted(collect_rows(actual)) == [
        (-1, 1, 3, 2.0),
        (-1, 2, 7, 2.0),
        (-1, 3, 5, -1e150),
    ]
    assert actual.dtypes[:2] == [("query_id", "bigint"), ("rank", "int")]


def test_returns_no_rows_without_candidates(table):
    single_df = table(SCHEMA, (0, [1.0])).coalesce(1)
    empty_df = table(SCHEMA).coalesce(1)
    assert [
        nearest_neighbours(*pair).count()
        for pair in [
            (single_df, single_df),
            (empty_df, single_df),
            (empty_df, empty_df),
        ]
    ] == [0] * 3
