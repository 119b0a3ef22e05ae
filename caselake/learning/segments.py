"""Customer segmentation by k-means on channel usage and the share of open complaints.

Many customers have identical features, so they are first aggregated into distinct weighted points.
Spark ML's k-means ignores weights during initialization and does not accept initial centroids. On such data
it often converges to a poor local optimum, so the algorithm is implemented here.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import literal, named_columns
from caselake.models.fact import IS_OPEN, read_current_complaints
from caselake.reports.customers import CHANNEL_COUNTS
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import materialize, materialized
from caselake.storage.warehouse import Warehouse

NUM_SEGMENTS = 5
FEATURE_EXPRESSIONS = {
    **{f"log_{name}": f"log1p({name})" for name in CHANNEL_COUNTS},
    "open_share": "open_share",
}

# Initial centroids are chosen after binning the points into grid cells of this width. Coordinates are clipped
# to the grid edge, so there are at most 21 * 21 * 21 * 5 cells, regardless of the number of customers.
_CELL_WIDTH = 0.25
_GRID_EDGE = 5

_RESTARTS = 20
_MAX_ITERATIONS = 1_000


def _nearest_centroid(centroids: np.ndarray) -> str:
    """Build a SQL expression for the squared ``distance`` to the nearest centroid and that centroid's ``segment``."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        squared_diffs = [
            f"pow({expr} - {literal(value)}, 2)"
            for expr, value in zip(FEATURE_EXPRESSIONS.values(), centroid)
        ]
        candidates.append(
            f"named_struct('distance', {' + '.join(squared_diffs)}, 'segment', {index})"
        )
    return f"array_min(array({', '.join(candidates)}))"


def _init_centroids(points: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Return the lowest-cost centroids from several runs of weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    if len(points) <= count:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(count):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(count)[squared_distances(centroids).argmin(axis=1)].T * weights
            )
            if not membership.any(axis=1).all():
                break
            centroids, previous = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _compute_centroids(
    points: DataFrame, group_expr: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and total weight of each group of points, ordered by group key."""
    averages = {
        name: f"sum(weight * {expr}) / sum(weight)"
        for name, expr in FEATURE_EXPRESSIONS.items()
    }
    groups = sorted(
        points.groupBy(*named_columns(grp=group_expr))
        .agg(*named_columns(**averages, weight="sum(weight)"))
        .collect()
    )
    stats = np.array([row[1:] for row in groups]).reshape(
        -1, len(FEATURE_EXPRESSIONS) + 1
    )
    return stats[:, :-1], stats[:, -1]


def _add_farthest_centroids(
    points: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Add the point farthest from its nearest centroid until there are ``count`` centroids or no points remain."""
    while len(centroids) < count:
        farthest_expr = f"max(struct({_nearest_centroid(centroids)}.distance, {', '.join(FEATURE_EXPRESSIONS.values())}))"
        distance, *point = points.selectExpr(farthest_expr).collect()[0][0]
        if distance < 1e-24:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def fit_centroids(
    profiles: DataFrame,
    count: int = NUM_SEGMENTS,
    max_iterations: int = _MAX_ITERATIONS,
) -> np.ndarray:
    """Fit k-means and return one centroid per row. Each iteration is one aggregation over the distinct points."""
    grid_cell = ", ".join(
        f"floor(least({expr}, {_GRID_EDGE}) / {_CELL_WIDTH})"
        for expr in FEATURE_EXPRESSIONS.values()
    )
    with materialized(
        profiles.groupBy(*CHANNEL_COUNTS, "open_share").agg(
            *named_columns(weight="count(*)")
        )
    ) as points:
        next_centroids = _init_centroids(
            *_compute_centroids(points, f"array({grid_cell})"), count
        )
        if not len(next_centroids):
            return next_centroids
        for _ in range(max_iterations):
            centroids = _add_farthest_centroids(points, next_centroids, count)
            next_centroids, _ = _compute_centroids(
                points, f"{_nearest_centroid(centroids)}.segment"
            )
            if next_centroids.shape == centroids.shape and np.allclose(
                next_centroids, centroids, rtol=0, atol=1e-4
            ):
                return centroids
    raise ArithmeticError(
        f"the segments did not settle within {max_iterations} iterations"
    )


def customer_segments(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster customers with complaints into five segments, and store the centroids."""
    profiles = materialize(
        read_current_complaints(spark, tables_dir)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                **CHANNEL_COUNTS, open_share=f"count_if({IS_OPEN}) / count(*)"
            )
        )
    )
    centroids = fit_centroids(profiles)
    schema = ", ".join(
        ["segment int", *[f"{name} double" for name in FEATURE_EXPRESSIONS]]
    )
    centroids_df = create_literal_df(
        spark,
        [(index, *centroid) for index, centroid in enumerate(centroids.tolist())],
        schema,
    )
    Warehouse(spark, warehouse_dir).mart("segment_means").replace(centroids_df)
    segment_expr = (
        f"{_nearest_centroid(centroids)}.segment" if len(centroids) else "int(NULL)"
    )
    return profiles.selectExpr("*", f"{segment_expr} AS segment")
