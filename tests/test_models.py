"""Repeat-buyer models: split, exact fits checked against independent solvers, scoring and metrics."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shopper_analytics import jobs, schemas
from shopper_analytics.plans import features, models

from .edge_data import frames


def feature_rows(spark, xs, ys):
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("merchant_id", T.LongType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("features", VectorUDT()),
        ]
    )
    data = [(i, 1, float(y), Vectors.dense([float(v) for v in x])) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(data, schema)


def synthetic(seed=3, n=400):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(0, 9, n), rng.integers(0, 3, n), rng.integers(0, 6, n), rng.integers(0, 2, n), rng.integers(0, 4, n), rng.integers(0, 3, n)]
    ).astype(float)
    logits = -1.0 + 0.8 * x[:, 4] - 0.3 * x[:, 2] + 0.1 * x[:, 0]
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    return x, y


def svm_by_dual_coordinate_descent(x, y, reg, sweeps=20000):
    """min reg/2 |w|^2 + mean hinge, solved in the dual one coordinate at a time."""
    n = len(y)
    s = 2 * y - 1
    c = 1.0 / (reg * n)
    alpha = np.zeros(n)
    w = np.zeros(x.shape[1])
    q = (x * x).sum(1)
    for _ in range(sweeps):
        biggest = 0.0
        for i in range(n):
            if q[i] == 0:
                continue
            g = s[i] * (w @ x[i]) - 1
            new = min(max(alpha[i] - g / q[i], 0.0), c)
            if new != alpha[i]:
                w += (new - alpha[i]) * s[i] * x[i]
                biggest = max(biggest, abs(new - alpha[i]))
                alpha[i] = new
        if biggest < 1e-13:
            break
    return w


def logistic_by_numpy_newton(x, y, steps=200):
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (p - y)
        h = (x * (p * (1 - p))[:, None]).T @ x
        w -= np.linalg.solve(h, g)
    return w


def test_split_is_repeatable_and_partitions_the_rows(spark):
    pairs = spark.range(20000).select(
        (F.col("id") % 5000).alias("user_id"), (F.col("id") % 37).alias("merchant_id"), (F.col("id") % 2).alias("label")
    )
    a = models.split_train_holdout(pairs).select("user_id", "merchant_id", "label", "split")
    b = models.split_train_holdout(pairs.repartition(13)).select("user_id", "merchant_id", "label", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = dict(a.groupBy("split").count().collect())
    assert counts["train"] + counts["holdout"] == 20000
    assert abs(counts["train"] / 20000 - 0.7) < 0.01
    holdout_pos = a.where("split = 'holdout'").agg(F.avg("label")).first()[0]
    assert abs(holdout_pos - 0.5) < 0.02


def test_exact_svm_matches_dual_coordinate_descent(spark):
    x, y = synthetic()
    fitted = models.train_svm(feature_rows(spark, x, y), max_steps=200)
    reference = svm_by_dual_coordinate_descent(x, y, 0.01)
    close = np.abs(fitted.weights - reference) <= np.maximum(0.02 * np.abs(reference), 1e-4)
    assert close.all(), (fitted.weights, reference)


def test_exact_logistic_matches_numpy_newton(spark):
    x, y = synthetic(seed=5)
    fitted = models.train_logistic(feature_rows(spark, x, y))
    reference = logistic_by_numpy_newton(x, y)
    assert np.allclose(fitted.weights, reference, rtol=1e-5, atol=1e-7)


def test_repeated_rows_weigh_like_copies(spark):
    x, y = synthetic(seed=7, n=60)
    doubled = feature_rows(spark, np.vstack([x, x]), np.concatenate([y, y]))
    once = feature_rows(spark, x, y)
    assert np.allclose(models.train_logistic(doubled).weights, models.train_logistic(once).weights, rtol=1e-6)


def test_svm_separates_a_separable_set(spark):
    x = np.array([[0, 0, 1, 0, 1, 0], [0, 0, 2, 0, 2, 1], [0, 0, 1, 1, 0, 0], [0, 0, 3, 0, 0, 3]], dtype=float)
    y = np.array([1.0, 1.0, 0.0, 0.0])
    fitted = models.train_svm(feature_rows(spark, x, y), reg_param=0.001, max_steps=200)
    assert ((x @ fitted.weights > 0) == (y == 1)).all()


def test_predictions_are_sign_of_score_and_zero_features_score_half(spark):
    x, y = synthetic(seed=11)
    model = models.train_logistic(feature_rows(spark, x, y))
    test = spark.createDataFrame(
        [(1, 1, *[int(v) for v in x[0]]), (2, 2, 0, 0, 0, 0, 0, 0), (3, 3, *[int(v) for v in x[1]])],
        "user_id long, merchant_id long, age_range int, gender int, log_count long, cart_count long, buy_count long, collect_count long",
    )
    scored = {r["user_id"]: r for r in models.score_pairs(model, test).collect()}
    assert scored[2]["prob"] == 0.5 and scored[2]["prediction"] == 0.0
    for uid, row in [(1, x[0]), (3, x[1])]:
        assert scored[uid]["prediction"] == float(row @ model.weights > 0)
        assert scored[uid]["prob"] == pytest.approx(1 / (1 + np.exp(-(row @ model.weights))))


def test_holdout_metrics_closed_forms_agree_with_the_evaluator(spark):
    rows = [(1.0, 1.0)] * 30 + [(1.0, 0.0)] * 10 + [(0.0, 1.0)] * 15 + [(0.0, 0.0)] * 45
    scored = spark.createDataFrame(rows, "label double, prediction double")
    m = models.holdout_metrics(scored).first()
    assert (m["true_pos"], m["false_neg"], m["false_pos"], m["true_neg"]) == (30, 10, 15, 45)
    assert m["error_rate"] == pytest.approx(0.25)
    assert m["area_under_roc"] == pytest.approx(models.area_under_roc(scored))
    assert m["area_under_pr"] == pytest.approx(models.area_under_pr(scored))


def test_metrics_with_no_positive_predictions(spark):
    scored = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = models.holdout_metrics(scored).first()
    assert m["area_under_roc"] == 0.5
    assert m["area_under_pr"] == pytest.approx(0.25)
    one_class = spark.createDataFrame([(0.0, 0.0)], "label double, prediction double")
    assert models.holdout_metrics(one_class).first()["area_under_roc"] is None


def test_error_rate_of_empty_holdout_is_null(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = models.error_rate(empty).first()
    assert row["holdout_rows"] == 0 and row["error_rate"] is None


def test_model_jobs_run_on_the_tables(spark, data_root):
    path = f"{data_root}/sf0.01"
    comparison = {r["model"]: r for r in jobs.repeat_buyer_model_comparison(spark, path).collect()}
    assert comparison[models.LOGISTIC]["holdout_rows"] == comparison[models.SVM]["holdout_rows"] > 0
    predictions = jobs.repeat_buyer_lr_predict(spark, path)
    assert predictions.columns == ["user_id", "merchant_id", "prediction"]
    assert predictions.count() == jobs.pair_features_test(spark, path).count()
    probs = jobs.repeat_buyer_lr_probabilities(spark, path)
    assert probs.where("prob < 0 OR prob > 1 OR prob IS NULL").count() == 0
    weights = jobs.repeat_buyer_svm_weights_all(spark, path)
    assert [r["feature"] for r in weights.orderBy("position").collect()] == schemas.FEATURE_COLUMNS


def test_holdout_laws_at_the_largest_scale(spark, data_root):
    from shopper_analytics.session import cut_lineage

    fitted = models.fit_on_split(jobs.pair_features_train(spark, f"{data_root}/sf0.1"), materialize=cut_lineage)
    holdout = fitted.holdout()
    rows = holdout.count()
    assert rows >= 1000
    always_zero = holdout.agg(F.avg("label")).first()[0]
    for model in (fitted.logistic, fitted.svm):
        assert models.error_rate(model.transform(holdout)).first()["error_rate"] <= always_zero + 0.03
    scored = fitted.logistic.transform(holdout)
    log_loss = scored.select(
        F.avg(
            -(
                F.col("label") * F.log(F.greatest("prob", F.lit(1e-300)))
                + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("prob"), F.lit(1e-300)))
            )
        )
    ).first()[0]
    assert log_loss < np.log(2)


def test_feature_importance_refits_without_each_feature(spark):
    x, y = synthetic(seed=13, n=300)
    rows = [
        (i, i % 17, int(lbl), *[int(v) for v in xi]) for i, (xi, lbl) in enumerate(zip(x, y))
    ]
    train = spark.createDataFrame(
        rows,
        "user_id long, merchant_id long, label int, age_range int, gender int, "
        "log_count long, cart_count long, buy_count long, collect_count long",
    )
    got = {r["dropped_feature"]: r for r in models.feature_importance(train).collect()}
    assert set(got) == {"none", *schemas.FEATURE_COLUMNS}
    assert got["none"]["error_change"] == 0.0
    assert len({r["holdout_rows"] for r in got.values()}) == 1
    for name, row in got.items():
        assert row["error_change"] == pytest.approx(row["error_rate"] - got["none"]["error_rate"])
