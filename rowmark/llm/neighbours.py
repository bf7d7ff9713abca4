"""Approximate nearest neighbour search by inner product, using a few Gaussian projections.

Implements Sun, Wang, Qin, Zhang and Lin, "SRS: solving c-approximate nearest neighbor queries in
high dimensional Euclidean space with a tiny index" (2014). Under m Gaussian projections, a squared
distance is multiplied by a chi-square variable with m degrees of freedom. Once candidates have been
verified out to a high quantile of that variable times the k-th true squared distance, any closer
vector has been found with high probability.

Inner product search is reduced to distance search by padding vectors to the same norm with an extra
coordinate, as in Bachrach et al., "Speeding up the Xbox recommender system using a Euclidean
transformation for inner-product spaces" (2014).

The tree has two levels. The top level partitions the projected space into regions, and each task
builds the subtree for one shard of a region. Each query first searches its nearest region. The k-th
score found there becomes its minimum score (the ``floor`` column), and a second pass searches only
the regions that the stopping condition cannot prune.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmark.llm.kdtree import KdTree, BestFirstSearch
from rowmark.llm.regions import (
    Regions,
    to_matrix,
    compute_norms,
    compute_padding_coordinate,
    partition_into_regions,
)
from rowmark.plans.lineage import materialize_to_parquet
from rowmark.plans.sampling import shuffle_partitions
from rowmark.schema import col

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_CELL_KEYS = ["region", "shard", "block"]

# Minimum number of queries that justifies shuffling a shard to another task and indexing it again.
_WORTHWHILE_QUERIES = 500

_RADIUS_GROWTH_FACTOR = 1.6
# Added to squared distances so rounding errors cannot exclude a duplicate of the k-th neighbour.
_ROUNDING_TOLERANCE = 1e-9


class SearchParams(NamedTuple):
    """Parameters shared by all tasks. ``stop_ratio`` is the chi-square quantile for stopping."""

    k: int
    projection: np.ndarray
    stop_ratio: float
    exclude_own: bool

    def centre(self, query: np.ndarray) -> np.ndarray:
        return query / compute_norms(query) @ self.projection[:-1]

    def stop(
        self, normalised_score: float, max_norm: np.ndarray | float
    ) -> np.ndarray | float:
        """Return the squared projected distance at which the search can stop.

        ``normalised_score`` is the current k-th best score divided by the query norm.
        """
        return self.stop_ratio * (
            2 - 2 * normalised_score / max_norm + _ROUNDING_TOLERANCE
        )

    def nearest_region(self, regions: Regions, query: np.ndarray) -> np.ndarray:
        """Return the region to search first, if any, breaking ties by largest vector norm."""
        return regions.numbers[
            np.lexsort((-regions.longest, regions.gaps(self.centre(query))))[:1]
        ]

    def open_regions(
        self, regions: Regions, query: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the regions that cannot be pruned, given k scores of at least ``min_score``."""
        stop_distances = self.stop(min_score / compute_norms(query), regions.longest)
        return regions.numbers[~(regions.gaps(self.centre(query)) >= stop_distances)]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    n_projections: int = 12,
    confidence: float = 0.97,
    exclude_own: bool = True,
    seed: int = 0,
    shard_rows: int = 16_000,
    block_queries: int = 8_000,
    max_sample: int = 250_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Each true neighbour is found with probability at least ``confidence``. The output columns are
    ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the double-precision inner product
    of the original vectors. Ties are broken by smallest ID. With ``exclude_own``, the vector with
    the same ID as the query is excluded.

    Indexing and the first search pass run eagerly. Region boundaries are fitted on at most
    ``max_sample`` projected vectors, but all vectors are indexed. Regions well above ``shard_rows``
    rows are hash-partitioned into shards, and each shard's queries into blocks of up to about
    ``block_queries``. Each task searches one shard for one block, so memory stays bounded no matter
    how many vectors or queries are identical.

    Rows are dropped if the ID is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by ID, keeping the lexicographically smallest vector. Vectors
    with fewer dimensions are zero-padded. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1 or n_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and n_projections must be positive, and confidence between 0 and 1"
        )
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    n_dims = max(
        df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries)
    )
    vectors, queries = (
        df.groupBy("id").agg(F.min("vector").alias("vector"))
        for df in (vectors, queries)
    )
    projection = np.random.default_rng(seed).standard_normal(
        (n_dims + 1, n_projections)
    )
    params = SearchParams(
        k, projection, chi_square_quantile(confidence, n_projections), exclude_own
    )
    partitioned_vectors, regions = partition_into_regions(
        vectors, projection, shard_rows, max_sample
    )
    index = _ShardedIndex(
        partitioned_vectors, regions, params, shard_rows, block_queries
    )

    route_to_nearest = _make_region_router(
        lambda query: params.nearest_region(regions, query), n_dims
    )
    queries = materialize_to_parquet(
        queries.withColumn("home", route_to_nearest("vector")), "queries"
    )
    initial_probes = index.visits(
        queries.withColumn("floor", F.lit(-math.inf)), "home", _assign_shard()
    )
    initial_results = materialize_to_parquet(
        index.search(initial_probes), "first-neighbours"
    )

    min_scores = initial_results.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    route_to_unpruned = _make_region_router(
        lambda query, score: params.open_regions(regions, query, score), n_dims
    )
    routes = queries.join(min_scores, "id", "left").fillna(-math.inf, "floor")
    routes = materialize_to_parquet(
        routes.withColumn("onward", route_to_unpruned("vector", "floor")), "routes"
    )
    extra_probes = index.visits(
        routes, "onward", F.expr("explode(sequence(0, n_shards - 1))")
    )
    already_searched = F.array_contains("home", F.col("region")) & (
        F.col("shard") == _assign_shard()
    )
    candidates = initial_results.union(
        index.search(extra_probes.filter(~already_searched))
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF by bisection, evaluating the CDF as a power series."""

    def cdf(x: float) -> float:
        powers = (dof / 2 + i for i in range(int(x) + 60))
        return sum(
            math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class ProjectedIndex:
    """Index of one shard's vectors, backed by a kd-tree of their projections.

    If the region has multiple shards, ``max_norm`` is the largest vector norm in the whole region.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        params: SearchParams,
        max_norm: float = 0.0,
    ):
        self.ids = ids
        self.vectors = vectors
        self.search = params
        norms = compute_norms(vectors)
        self.longest = norms.max(initial=max_norm)
        padded = np.column_stack(
            [vectors / self.longest, compute_padding_coordinate(norms, self.longest)]
        )
        self.tree = KdTree(padded @ params.projection)

    def nearest(
        self, query_id: int, query: np.ndarray, min_score: float = -math.inf
    ) -> tuple[np.ndarray, int]:
        """Return the row indices of the top matches and the number of candidates verified."""
        params = self.search
        query_norm = compute_norms(query)
        traversal = BestFirstSearch(self.tree, params.centre(query))
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0)
        radius = 0.0
        stop_distance = params.stop(min_score / query_norm, self.longest)
        n_verified = 0
        while (frontier := traversal.frontier()) < stop_distance:
            radius = min(max(radius * _RADIUS_GROWTH_FACTOR, frontier), stop_distance)
            rows = traversal.advance(radius)
            if params.exclude_own:
                rows = rows[self.ids[rows] != query_id]
            n_verified += len(rows)
            # Unlike matmul, einsum rounds identical rows the same way regardless of their position.
            new_scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            top_rows, scores = self._best_of(
                np.append(top_rows, rows), np.append(scores, new_scores)
            )
            if len(top_rows) == params.k:
                stop_distance = min(
                    stop_distance, params.stop(scores[-1] / query_norm, self.longest)
                )
        return top_rows, n_verified

    def _best_of(
        self, rows: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        k = self.search.k
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


class _ShardedIndex:
    """Distributed vector index that routes queries to shards.

    Every table collected or broadcast here has only one small row per region.
    """

    def __init__(
        self,
        partitioned_vectors: DataFrame,
        regions: Regions,
        params: SearchParams,
        shard_rows: int,
        block_queries: int,
    ):
        self._spark = partitioned_vectors.sparkSession
        self._block_queries = block_queries
        self._search = params
        self._longest = dict(zip(regions.numbers.tolist(), regions.longest))
        n_shards = np.rint(regions.sizes / shard_rows).clip(min=1)
        self._n_shards = self._by_region(regions.numbers, "n_shards", n_shards)
        self._rows = partitioned_vectors.join(self._n_shards, "region").withColumn(
            "shard", _assign_shard()
        )

    def visits(
        self, queries: DataFrame, regions_column: str, shard: Column
    ) -> DataFrame:
        """Expand each query into one probe per listed ``region`` and selected ``shard``."""
        exploded = queries.withColumn("region", F.explode(regions_column))
        return exploded.join(self._n_shards, "region").withColumn("shard", shard)

    def search(self, probes: DataFrame) -> DataFrame:
        """Return each probe's top matches scoring at least its ``floor``. Counts probes eagerly."""
        probe_counts = probes.groupBy("region", "n_shards").count().toArrow()
        region_ids, n_shards, n_probes = (
            column.to_numpy() for column in probe_counts.columns
        )
        probes_per_partition = n_probes.sum() / shuffle_partitions(self._spark)
        block_size = min(
            max(probes_per_partition / 2, _WORTHWHILE_QUERIES), self._block_queries
        )
        n_blocks = self._by_region(
            region_ids, "n_blocks", np.ceil(n_probes / n_shards / block_size)
        )
        shards = self._rows.join(n_blocks, "region").selectExpr(
            "id",
            "vector",
            "region",
            "shard",
            "explode(sequence(0, n_blocks - 1)) AS block",
        )
        block_expr = "int(pmod(xxhash64(id, region), n_blocks)) AS block"
        blocks = probes.join(n_blocks, "region").selectExpr(
            "id", "vector", "floor", "region", "shard", block_expr
        )
        params, max_norms = self._search, self._longest

        def search_cell(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, params, max_norms[key[0].as_py()])

        cogrouped = shards.groupBy(_CELL_KEYS).cogroup(blocks.groupBy(_CELL_KEYS))
        return cogrouped.applyInArrow(
            search_cell, "query_id bigint, vec_id bigint, score double"
        )

    def _by_region(
        self, region_ids: np.ndarray, count_column: str, counts: np.ndarray
    ) -> DataFrame:
        table = pa.table({"region": region_ids, count_column: counts.astype(np.int32)})
        return F.broadcast(self._spark.createDataFrame(table))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _assign_shard() -> Column:
    return F.expr("int(pmod(xxhash64(id), n_shards))")


def _make_region_router(
    select_regions: Callable[..., np.ndarray], n_dims: int
) -> Callable[..., Column]:
    """Wrap ``select_regions`` in an Arrow UDF whose first argument is the query vector column."""

    @F.arrow_udf("array<int>")
    def route(*columns: pa.Array) -> pa.Array:
        queries = to_matrix(columns[0], n_dims)
        extra_args = (column.to_numpy() for column in columns[1:])
        return pa.array(
            list(map(select_regions, queries, *extra_args)), pa.list_(pa.int32())
        )

    return route


def _search_shard(
    shard: pa.Table, block: pa.Table, params: SearchParams, max_norm: float
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    n_dims = len(params.projection) - 1
    # Input order is nondeterministic, so sort to ensure task retries build the same tree.
    shard = shard.sort_by("id")
    vectors = to_matrix(shard["vector"], n_dims)
    queries = to_matrix(block["vector"], n_dims)
    index = ProjectedIndex(shard["id"].to_numpy(), vectors, params, max_norm)
    query_ids = block["id"].to_numpy()
    min_scores = block["floor"].to_numpy()
    matches = [rows for rows, _ in map(index.nearest, query_ids, queries, min_scores)]
    query_rows = np.repeat(np.arange(len(block)), list(map(len, matches)))
    vector_rows = np.concatenate(matches)
    # Sum the products left to right so the score matches its definition bit for bit.
    scores = np.zeros(len(vector_rows))
    for dim in range(n_dims):
        scores += vectors[vector_rows, dim] * queries[query_rows, dim]
    table = pa.table(
        [query_ids[query_rows], index.ids[vector_rows], scores], schema=_RESULT_SCHEMA
    )
    return table.filter(~(scores < min_scores[query_rows]))
