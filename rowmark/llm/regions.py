"""Top levels of a distributed kd-tree, whose leaves partition the projected space into regions.

Splits are fitted on a sample, which only affects region assignment. Every vector is assigned a
region and each bounding box is computed from all of its vectors, so searches can rely on the boxes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import hash_to_uniform
from rowmark.llm.kdtree import KdSplits, KdTree
from rowmark.plans.lineage import materialize_to_parquet

_SAMPLES_PER_REGION = 64


class Regions(NamedTuple):
    """Statistics for the non-empty regions, sorted by ascending region number.

    ``low`` and ``high`` bound the projections of a region's vectors after they are divided by the
    region's maximum norm (``longest``) and padded to unit norm with ``compute_padding_coordinate``.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    longest: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each bounding box."""
        return np.square(point - point.clip(self.low, self.high)).sum(axis=1)


def partition_into_regions(
    vectors: DataFrame,
    projection: np.ndarray,
    rows_per_region: int,
    max_sample_size: int,
) -> tuple[DataFrame, Regions]:
    """Return a DataFrame of ``id``, ``vector`` and ``region``, plus eagerly computed region stats.

    Regions are capped at roughly ``rows_per_region`` rows, unless their vectors are identical or
    ``max_sample_size`` prevents further splits. ``max_sample_size`` also bounds the amount of data
    collected to the driver.
    """
    n_dims = len(projection) - 1
    n_projections = projection.shape[1]

    @F.arrow_udf("struct<length: double, point: array<double>>")
    def project(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch, n_dims)
        offsets = np.arange(len(matrix) + 1) * n_projections
        points = pa.ListArray.from_arrays(offsets, (matrix @ projection[:-1]).ravel())
        return pa.StructArray.from_arrays(
            [compute_norms(matrix), points], ["length", "point"]
        )

    projected = vectors.withColumn("image", project("vector")).select(
        "id", "vector", "image.*"
    )
    projected = materialize_to_parquet(projected, "projections")
    splits = _compute_splits_from_sample(
        projected, n_projections, rows_per_region, max_sample_size
    )

    @F.arrow_udf("int")
    def assign_region(points: pa.Array) -> pa.Array:
        return pa.array(splits.leaves_of(to_matrix(points, n_projections)), pa.int32())

    assigned = projected.withColumn("region", assign_region("point"))
    return assigned.select("id", "vector", "region"), _compute_region_stats(
        assigned, projection[-1]
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding vectors shorter than ``n_dims``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), n_dims))
    matrix[np.arange(n_dims) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, avoiding overflow from intermediate squares."""
    return np.hypot.reduce(vectors, axis=-1, initial=0)


def compute_padding_coordinate(
    norms: np.ndarray, max_norm: np.ndarray | float
) -> np.ndarray:
    """Compute the extra coordinate that gives a vector unit norm after division by ``max_norm``."""
    return np.sqrt(np.maximum(1 - np.square(norms / max_norm), 0))


def _compute_splits_from_sample(
    projected: DataFrame, n_projections: int, rows_per_region: int, max_sample_size: int
) -> KdSplits:
    n_rows = max(projected.count(), 1)
    sample_size = min(
        math.ceil(_SAMPLES_PER_REGION * n_rows / rows_per_region), max_sample_size
    )
    sample_key = hash_to_uniform(F.xxhash64("id"))
    sample = (
        projected.filter(sample_key < 2 * sample_size / n_rows)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    points = to_matrix(sample.select("point").toArrow()["point"], n_projections)
    return KdTree(
        points if len(points) else np.zeros((1, n_projections)), _SAMPLES_PER_REGION
    ).cuts


def _compute_region_stats(
    assigned: DataFrame, padding_projection: np.ndarray
) -> Regions:
    axes = range(len(padding_projection))
    extents = assigned.groupBy("region").agg(
        F.count("*").alias("size"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.array(*(F.min(F.col("point")[axis]) for axis in axes)).alias("low"),
        F.array(*(F.max(F.col("point")[axis]) for axis in axes)).alias("high"),
    )
    stats = extents.toArrow().sort_by("region")
    region_ids, sizes, min_norms, max_norms = (
        column.to_numpy() for column in stats.columns[:4]
    )
    low, high = (
        to_matrix(stats[bound], len(axes)) / max_norms[:, None]
        for bound in ("low", "high")
    )
    # The padding shift is zero for the maximum-norm vector and largest for the minimum-norm vector.
    shift = np.outer(
        compute_padding_coordinate(min_norms, max_norms), padding_projection
    )
    return Regions(
        region_ids, sizes, max_norms, low + shift.clip(max=0), high + shift.clip(min=0)
    )
