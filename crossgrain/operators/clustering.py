"""Deterministic k-means over an array column."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.sources.scratch import checkpoint

_SEED = 7
_INIT_SAMPLE_SIZE = 8192
_INIT_RUNS = 4
_STEPS_PER_INIT_RUN = 40
# Decimal sums are exact, so they do not depend on summation order.
_DECIMAL_TYPE = "decimal(18, 9)"


def cluster(
    df: DataFrame, point: Column, k: int, iterations: int = 15, tolerance: float = 1e-3
) -> tuple[DataFrame, list[list[float]]]:
    """Fit up to ``k`` centres and add the index of each row's nearest centre as ``cluster``.

    Duplicate points are fitted as one weighted point. The centres are initialised from a bounded,
    hash-based sample, then refined with Lloyd's algorithm over all points, stopping early once
    every coordinate moves by less than ``tolerance``. Neither step depends on input partitioning.
    """
    weighted = checkpoint(df.groupBy(point.alias("point")).count())
    sampling_key = (F.pmod(F.xxhash64("point"), F.lit(1 << 52)) + 1) / F.col("count")
    sample = weighted.orderBy(sampling_key, "point").limit(_INIT_SAMPLE_SIZE).collect()
    if not sample:
        return df.withColumn("cluster", F.lit(0)), []
    centres = _initialise_centres(*map(np.array, zip(*sample, strict=True)), k)
    weight = F.col("count").cast("decimal(18, 0)")
    sums = (
        F.sum(F.col("point")[axis].cast(_DECIMAL_TYPE) * weight)
        for axis in range(centres.shape[1])
    )
    mean = F.array(*(total.cast("double") / F.sum("count") for total in sums))
    for _ in range(iterations):
        prev_centres = centres.copy()
        for index, centre in (
            weighted.groupBy(_nearest_centre(F.col("point"), prev_centres))
            .agg(mean)
            .collect()
        ):
            centres[index] = centre
        if np.abs(centres - prev_centres).max() < tolerance:
            break
    return df.withColumn("cluster", _nearest_centre(point, centres)), centres.tolist()


def _nearest_centre(point: Column, centres: np.ndarray) -> Column:
    def distance_with_index(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centre, lambda x, y: (x - y) * (x - y))
        total = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(total.alias("distance"), index.alias("index"))

    centres_col = F.from_json(
        F.lit(json.dumps(centres.tolist())), "array<array<double>>"
    )
    return F.array_min(F.transform(centres_col, distance_with_index))["index"]


def _initialise_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run k-means++ on the sample several times and return the centres with the lowest inertia."""
    rng, points = np.random.default_rng(_SEED), points.astype(float)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        labels = None
        for _ in range(_STEPS_PER_INIT_RUN):
            prev_labels = labels
            labels = squared_distances(centres).argmin(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            for index in np.unique(labels):
                centres[index] = np.average(
                    points, axis=0, weights=weights * (labels == index)
                )
        return centres

    runs = (run_kmeans() for _ in range(_INIT_RUNS))
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
