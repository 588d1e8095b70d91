"""K-means clustering of instruments by the mean and volatility of their overnight and intraday returns.

A few instruments with unadjusted splits are extreme outliers, and a single k-means run often converges to
a poor local optimum. Many initialisations therefore share each pass over the data, and the worse half is
dropped after each pass (successive halving). Only their centroids are collected to the driver.
"""

import json
import warnings

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)

from afterbell.functions.stats import varies
from afterbell.schemas import COMPONENTS
from afterbell.sources.scratch import snapshot

MIN_DAYS = 60
FEATURES = tuple(
    f"{part}_{measure}" for part in COMPONENTS for measure in ("mean", "spread")
)
STARTS = 64
_MAX_PASSES = 50
# Squared-distance tolerance: identical histories can differ by this much due to floating-point summation order.
_ROUNDING = 1e-12


def _standardise_features(profiles: DataFrame) -> DataFrame:
    moments = (
        struct(avg(name), when(varies(name), stddev_pop(name))) for name in FEATURES
    )
    return profiles.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, profiles.agg(*moments).first())
        }
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return a row per point and run (`start`), with the nearest centroid `cluster_no` and squared distance `error`.

    `centroids` is indexed by run, cluster and feature.
    """
    centroids_col = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distances = transform(
        "centres",
        lambda centroid: sum(
            (col(name) - centroid[i]) ** 2 for i, name in enumerate(FEATURES)
        ),
    )
    return (
        points.select("*", posexplode(centroids_col).alias("start", "centres"))
        .withColumn("distances", distances)
        .withColumn("error", array_min("distances"))
        .withColumn(
            "cluster_no", (array_position("distances", col("error")) - 1).cast("int")
        )
    )


def _init_centres(points: DataFrame, count: int) -> np.ndarray:
    """Return `STARTS` k-means++ initialisations, each with `count` centroids or fewer if distinct points run out.

    Each point draws an exponential variate with its error as the rate, so taking the minimum samples a point in
    proportion to its error. The variates are derived from hashes, so they do not depend on partitioning.
    """
    centroids = np.zeros((STARTS, 0, len(FEATURES)))
    for step in range(count):
        uniform = (pmod(xxhash64("ticker", "start", lit(step)), lit(1 << 52)) + 1) / (
            1 << 52
        )
        rate = coalesce("error", lit(1.0))
        weighted_sample = min_by(array(*FEATURES), -log(uniform) / rate)
        samples = (
            _assign_clusters(points, centroids)
            .filter(rate > _ROUNDING)
            .groupBy("start")
            .agg(weighted_sample)
            .collect()
        )
        if len(samples) < STARTS:
            break
        centroids = np.concatenate(
            [centroids, [[centroid] for _, centroid in sorted(samples)]], axis=1
        )
    return centroids


def _update_centres(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one k-means iteration. Return each run's new centroids, sum of squared errors, and reduction in error."""
    groups = _assign_clusters(points, centroids).groupBy("start", "cluster_no")
    updated = centroids.copy()
    errors = np.zeros(len(centroids))
    improvements = np.zeros(len(centroids))
    for run, cluster, size, error, *mean in groups.agg(
        F.count("*"), F.sum("error"), *map(avg, FEATURES)
    ).collect():
        updated[run, cluster] = mean
        errors[run] += error
        improvements[run] += size * ((centroids[run, cluster] - mean) ** 2).sum()
    return updated, errors - improvements, improvements


def _fit_best_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate k-means until no remaining run reduces its error by over 0.1%, and return the best run's centroids."""
    for _ in range(_MAX_PASSES):
        updated, errors, improvements = _update_centres(points, centroids)
        best_runs = np.argsort(errors, kind="stable")[: max(1, len(centroids) // 2)]
        centroids = updated[best_runs]
        if (improvements <= 1e-3 * errors + _ROUNDING)[best_runs].all():
            break
    else:
        warnings.warn(
            f"the clusters were still moving after {_MAX_PASSES} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return centroids[0]


def cluster_tickers(days: DataFrame, count: int = 4) -> DataFrame:
    """Assign a `cluster_no` to each ticker with enough history, numbering clusters by rising overnight volatility."""
    profiles = days.groupBy("ticker").agg(
        F.count("*").alias("day_count"),
        *(avg(f"log_{part}").alias(f"{part}_mean") for part in COMPONENTS),
        *(F.stddev(f"log_{part}").alias(f"{part}_spread") for part in COMPONENTS),
    )
    points = _standardise_features(
        snapshot(profiles.filter(col("day_count") >= MIN_DAYS))
    )
    initial_centroids = _init_centres(points, count)
    if initial_centroids.size == 0:
        return points.select("ticker", "day_count", lit(0).alias("cluster_no"))
    centroids = _fit_best_centroids(points, initial_centroids)
    sorted_centroids = centroids[
        np.argsort(centroids[:, FEATURES.index("overnight_spread")], kind="stable")
    ]
    return _assign_clusters(points, sorted_centroids[None]).select(
        "ticker", "day_count", "cluster_no"
    )
