"""Cross-validation, feature drift, scores of a delivery and returning buyers, with answers worked out apart."""

import numpy as np
import pytest

from shopper_analytics import jobs, schemas
from shopper_analytics.operators.running import running_sums
from shopper_analytics.plans import features, model_checks, models, retention


def feature_frame(spark, users, x, labels):
    rows = [(int(u), 1, None if y is None else int(y), *map(int, row)) for u, row, y in zip(users, x, labels, strict=True)]
    return spark.createDataFrame(rows, "user_id long, merchant_id long, label int, " + ", ".join(f"{name} long" for name in schemas.FEATURE_COLUMNS))


def penalised_weights(x, y, penalty):
    """Newton's method on all rows at once."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        gradient = x.T @ (p - y) / max(len(y), 1) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / max(len(y), 1) + penalty * np.eye(len(w)), gradient)
    return w


def test_cross_validation_scores_each_fold_with_the_others(spark):
    draw = np.random.default_rng(6)
    x, users = draw.integers(0, 4, (150, 6)), draw.integers(-40, 40, 150)
    y = (draw.random(150) < 1 / (1 + np.exp(1 - x[:, 0] + 0.5 * x[:, 3]))).astype(int)
    frame = feature_frame(spark, [*users, 5], np.vstack([x, x[:1]]), [*y, None])
    found = model_checks.lr_cross_validation(frame, (0.01, 0.1)).orderBy("penalty").collect()
    expected = []
    for penalty in (0.01, 0.1):
        losses = []
        for fold in range(5):
            held = users % 5 == fold
            score = x[held] @ penalised_weights(x[~held], y[~held], penalty)
            losses += np.logaddexp(0, np.where(y[held] == 1, -score, score)).tolist()
        expected.append(np.mean(losses))
    assert [row["pairs"] for row in found] == [150, 150]
    assert np.allclose([row["log_loss"] for row in found], expected, rtol=1e-7)
    assert [row["best"] for row in found] == [loss == min(expected) for loss in expected]


def test_cross_validation_of_one_shopper_and_of_nobody(spark):
    one = model_checks.lr_cross_validation(feature_frame(spark, [3, 3], [[1] * 6, [2] * 6], [1, 0])).collect()
    assert all(np.isclose(row["log_loss"], np.log(2)) for row in one)  # no other fold, so no weights
    assert [row["penalty"] for row in one if row["best"]] == [0.1]  # the larger penalty among equals
    assert model_checks.lr_cross_validation(feature_frame(spark, [1], [[1] * 6], [None])).count() == 0


def test_drift_is_the_largest_gap_and_symmetric(spark):
    train = feature_frame(spark, range(4), [[v, 0, 0, 0, 0, 0] for v in (1, 2, 2, 5)], [1, 0, None, 0])
    test = feature_frame(spark, range(2), [[v, 0, 0, 0, 0, 0] for v in (2, 9)], [0, 0])
    first = model_checks.pair_feature_drift(train, test).orderBy("position").first()
    assert (first["feature"], first["train_mean"], first["test_mean"], first["max_gap"]) == ("age_range", 2.5, 5.5, 0.5)
    back = model_checks.pair_feature_drift(test, train).orderBy("position").first()
    assert (back["train_mean"], back["max_gap"]) == (5.5, 0.5)
    alone = model_checks.pair_feature_drift(train, test.where("false")).orderBy("position").collect()
    assert len(alone) == 6 and alone[0]["train_mean"] == 2.5 and all(row["test_mean"] is None and row["max_gap"] is None for row in alone)


def test_running_sums_span_many_ranges(spark):
    rows = [(g, float(v), (v * 7 + g) % 5) for g in (1, 2) for v in range(500)]
    frame = spark.createDataFrame(rows, "g int, v double, n long").repartition(7)
    found = {(row["g"], row["v"]): row["n"] for row in running_sums(frame, "g", "v", ["n"]).collect()}
    for group in (1, 2):
        sums = np.cumsum([n for g, _, n in rows if g == group])
        assert [found[group, float(v)] for v in range(500)] == sums.tolist()


def test_delivery_is_scored_with_the_saved_model(spark, data_root):
    path = f"{data_root}/odd"
    scores = sorted(map(tuple, jobs.score_delivery_with_saved_model(spark, path).collect()))
    fitted = models.fit_all_logistic(jobs.pair_features_train(spark, path))
    log, info = jobs.parse_log_lines(spark, path), jobs.parse_profile_lines(spark, path)
    pairs = log.where("action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL").selectExpr("user_id", "seller_id AS merchant_id").distinct()
    rows = features.pair_features(pairs, log, info).collect()
    expected = [(r["user_id"], r["merchant_id"], 1 / (1 + np.exp(-sum(w * r[c] for w, c in zip(fitted.weights, schemas.FEATURE_COLUMNS, strict=True))))) for r in rows]
    assert len(scores) == len(expected) > 0
    for got, want in zip(scores, sorted(expected), strict=True):
        assert got[:2] == want[:2] and got[2] == pytest.approx(want[2], rel=1e-9)


def test_returning_buyers_by_hand(spark):
    rows = [
        (1, 10, "0131", 2), (1, 10, "0131", 2), (1, 10, "0302", 2), (1, 10, "0401", 2),  # back after 31 days in a leap year
        (2, 10, "0511", 2), (2, 10, "1332", 2), (2, 20, "0512", 2), (3, 20, "0105", 0), (4, 20, None, 2), (5, 10, "0105", 2), (5, 10, "0106", 2),
    ]
    log = spark.createDataFrame([(u, 1, 1, s, None, day, a) for u, s, day, a in rows], schemas.USER_LOG)
    sellers = {row["seller_id"]: tuple(row)[1:] for row in retention.seller_returning_buyers(log).collect()}
    assert sellers == {10: (3, 2, 2 / 3, 16.0), 20: (1, 0, 0.0, None)}
    months = {(row["cohort_month"], row["month"]): (row["cohort_buyers"], row["buyers"]) for row in retention.monthly_buyer_retention(log).collect()}
    assert months == {
        ("01", "01"): (2, 2), ("01", "02"): (2, 0), ("01", "03"): (2, 1), ("01", "04"): (2, 1), ("01", "05"): (2, 0), ("05", "05"): (1, 1),
    }
    assert retention.monthly_buyer_retention(log.where("false")).count() == 0
