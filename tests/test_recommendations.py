"""Co-purchases, seller recommendations and shopper segments."""

import numpy as np
import pyarrow as pa
import pytest

from shopper_analytics import schemas
from shopper_analytics.operators import clustering
from shopper_analytics.plans import segments

CLICK, PURCHASE = 0, 2


def log_of(spark, rows):
    """A log of (shopper, item, seller, action) rows."""
    return spark.createDataFrame([(u, i, 1, s, None, "1111", a) for u, i, s, a in rows], schemas.USER_LOG)


@pytest.mark.parametrize("sampled", [5000, 60])
def test_segments_are_as_tight_as_many_restarts_find(spark, data_root, monkeypatch, sampled):
    monkeypatch.setattr(clustering, "SAMPLED_POINTS", sampled)
    log = spark.read.schema(schemas.USER_LOG).parquet(f"{data_root}/sf0.01/user_log.parquet")
    found = segments.shopper_segments(log).toPandas()
    assert found["user_id"].is_unique and len(found) == log.select("user_id").distinct().count()
    counts = ["clicks", "carts", "purchases", "favourites"]
    assert (found.groupby(counts)["segment"].nunique() == 1).all() and set(found["segment"]) == {1, 2, 3, 4, 5}
    points = np.log1p(found[counts].to_numpy(float))
    total = sum(((part - part.mean(axis=0)) ** 2).sum() for part in (points[found["segment"] == i] for i in range(1, 6)))
    draw, best = np.random.default_rng(2), np.inf
    for _ in range(200):
        centers = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else centers[i] for i in range(5)])
        best = min(best, ((points - centers[nearest]) ** 2).sum())
    assert total <= 1.02 * best


def test_segments_of_few_and_no_shoppers(spark):
    found = segments.shopper_segments(log_of(spark, [(1, 1, 1, CLICK), (2, 1, 1, CLICK), (3, 1, 1, None), (4, 1, 1, PURCHASE)])).orderBy("user_id").collect()
    groups = [row["segment"] for row in found]
    assert groups[0] == groups[1] and len(set(groups)) == 3
    assert segments.shopper_segments(log_of(spark, [])).count() == 0
