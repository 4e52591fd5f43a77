"""K-means from several starts at once, on distinct weighted points."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The function below travels to the Python workers by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct points that starts are drawn from, and starts tried on them.
SAMPLED_POINTS, STARTS = 5000, 60
#: The best starts are finished on all points; each pass over the data serves them all.
FINISHED = 8


def _assign(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and its squared distance; ties go to the first centre."""
    squared = ((points[:, None, :] - centers) ** 2).sum(axis=2)
    return squared.argmin(axis=1), squared.min(axis=1)


def _sums(points: np.ndarray, weights: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For each centre: weight and weighted coordinates of its points, and their weighted squared distance."""
    nearest, squared = _assign(points, centers)
    columns = [weights, *(weights * points.T), weights * squared]
    return np.stack([np.bincount(nearest, column, minlength=len(centers)) for column in columns], axis=1)


def _moved(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre at the mean of its points; one without points stays."""
    weight = sums[:, :1]
    return np.where(weight > 0, sums[:, 1:-1] / np.where(weight > 0, weight, 1), centers)


def _start(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Centres drawn one by one, far points more likely, then moved until they rest."""
    chosen = [random.choice(len(points), p=weights / weights.sum())]
    while len(chosen) < k:
        far = weights * _assign(points, points[chosen])[1]
        if far.sum() == 0:
            break
        chosen.append(random.choice(len(points), p=far / far.sum()))
    centers = points[chosen]
    for _ in range(200):
        moved = _moved(centers, _sums(points, weights, centers))
        if np.allclose(moved, centers):
            break
        centers = moved
    return centers


def k_means(points: DataFrame, k: int, max_passes: int = 100, seed: int = 1) -> np.ndarray:
    """Centres (at most ``k`` rows) that split the points with a low total squared distance to them.

    ``points`` holds ``x`` (array of doubles) and ``weight``, each ``x`` once. Starts
    are drawn and tried on up to ``SAMPLED_POINTS`` points, chosen by a hash; the
    ``FINISHED`` best are then moved over all points until none gains more than a
    millionth, and the one with the lowest total wins. No points give no centres.
    """
    sample = points.select("x", "weight").orderBy(F.xxhash64("x"), "x").limit(SAMPLED_POINTS).toPandas()
    if sample.empty:
        return np.zeros((0, 0))
    known, weights = np.stack(sample["x"].to_numpy()), sample["weight"].to_numpy(float)
    random = np.random.default_rng(seed)
    tried = [_start(known, weights, k, random) for _ in range(STARTS)]
    totals = [_sums(known, weights, centers)[:, -1].sum() for centers in tried]
    running, different = [], set()
    for i in np.argsort(totals, kind="stable"):
        if (mark := round(totals[i], 6)) not in different and len(running) < FINISHED:
            different.add(mark)
            running.append(tried[i])
    if len(sample) < SAMPLED_POINTS:
        return running[0]  # the sample was all points

    before = np.full(len(running), np.inf)
    for _ in range(max_passes):
        def passed(frames: Iterator[pd.DataFrame], starts=tuple(running)) -> Iterator[pd.DataFrame]:
            for frame in frames:
                x, w = np.stack(frame["x"].to_numpy()), frame["weight"].to_numpy(float)
                yield pd.concat(
                    pd.DataFrame({"start": i, "center": range(len(c)), "sums": list(_sums(x, w, c))}) for i, c in enumerate(starts)
                )

        parts = points.select("x", "weight").mapInPandas(passed, "start int, center int, sums array<double>")
        size = known.shape[1] + 2
        added = parts.groupBy("start", "center").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")).toPandas()
        sums = [np.stack(added[added["start"] == i].sort_values("center")["sums"].to_numpy()) for i in range(len(running))]
        now = np.array([part[:, -1].sum() for part in sums])
        if (before - now <= 1e-6 * now).all():
            break
        before, running = now, [_moved(centers, part) for centers, part in zip(running, sums, strict=True)]
    return running[int(now.argmin())]
