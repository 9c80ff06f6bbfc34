"""Learner segmentation using k-means on paid, trial and unpaid enrollment counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    log1p,
    when,
)

from lectern.functions.crm import PAID, STATUSES, has_status, all_not_null
from lectern.session import materialize

NUM_SEGMENTS = 5

Point = tuple[float, ...]


def _feature_columns() -> list[Column]:
    return [log1p(status) for status in STATUSES]


def _squared_distances(centers: list[Point]) -> Column:
    """Return an array of squared Euclidean distances from a row's features to each center."""
    squared_diffs = [
        [
            f"pow(log1p({status}) - {coord!r}D, 2)"
            for status, coord in zip(STATUSES, center)
        ]
        for center in centers
    ]
    return array(*(expr(" + ".join(terms)) for terms in squared_diffs))


def _nearest_center(centers: list[Point]) -> Column:
    distances = _squared_distances(centers)
    return array_position(distances, array_min(distances)).cast("int")


def _compute_centroids(points: DataFrame, segment: Column) -> list[Point]:
    weighted_means = [
        F.sum(feature * col("users")) / F.sum("users") for feature in _feature_columns()
    ]
    rows = (
        points.groupBy(segment)
        .agg(*(F.round(mean, 12) for mean in weighted_means))
        .collect()
    )
    return sorted(tuple(row[1:]) for row in rows)


def _add_farthest_centers(
    points: DataFrame, centers: list[Point], num_segments: int
) -> list[Point]:
    """Add the points with the largest weighted squared distance to their nearest center as new centers.

    Stop when there are `num_segments` centers or every point is a center.
    """
    while len(centers) < num_segments:
        distance = array_min(_squared_distances(centers))
        candidates = points.filter(distance > 1e-20).orderBy(
            desc(distance * col("users")), *STATUSES
        )
        farthest = candidates.select(_feature_columns()).first()
        if farthest is None:
            break
        centers = [*centers, tuple(farthest)]
    return centers


def fit_kmeans(points: DataFrame, num_segments: int) -> list[Point]:
    """Run Lloyd's algorithm over distinct points weighted by their `users` count.

    Clusters are initialized by payment count, so the result is never worse than that baseline. MLlib's
    k-means does not accept initial centers, so it cannot guarantee this. Every change lowers the cost, so
    iteration stops when a set of centers repeats.
    """
    seen_centers = [[]]
    segment = least(col(PAID), lit(num_segments - 1))
    while (centroids := _compute_centroids(points, segment)) not in seen_centers:
        seen_centers.append(
            sorted(_add_farthest_centers(points, centroids, num_segments))
        )
        segment = _nearest_center(seen_centers[-1])
    return centroids


def segment_learners(
    enrollments: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Count each user's distinct enrollments per status and assign a `segment`, numbered by ascending payments."""
    status = when(has_status(*STATUSES), col("payment_status"))
    events = enrollments.filter(all_not_null("user_id")).select(
        "id", "user_id", status.alias("payment_status")
    )
    status_counts = [count_if(has_status(name)).alias(name) for name in STATUSES]
    learners = materialize(events.distinct().groupBy("user_id").agg(*status_counts))
    points = materialize(learners.groupBy(*STATUSES).agg(count("*").alias("users")))
    centers = fit_kmeans(points, num_segments)
    return learners.withColumn(
        "segment", _nearest_center(centers) if centers else lit(1)
    )
