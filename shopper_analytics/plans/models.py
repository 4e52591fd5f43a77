"""Repeat-buyer classifiers over the six pair features: split, fit, score and measure.

Features are age_range, gender, log_count, cart_count, buy_count and
collect_count, unscaled and in that order. Logistic regression has no
intercept and no penalty; the linear SVM has no intercept and minimises
mean hinge loss plus 0.005 |w|^2 (L2 parameter 0.01) on unscaled features.

Scale notes: the features are small integers, so fitting first collapses
the labelled rows to distinct (features, label) with a row count and fits
with that count as the instance weight. The weighted objective is the same
function as the per-row one, so the optimum is unchanged, while every
optimizer pass reads the collapsed table (one shuffle with map-side
combining) instead of all pairs. The split hashes each row's pair key, so it
is repeatable under any partitioning and never looks at the label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codes
from ..operators import linear_fit

# Newton decrement at which logistic fitting stops: scores of rows with a
# finite optimum are then converged far below any reporting precision.
LOGISTIC_TOLERANCE = 1e-10
TRAIN = "train"
HOLDOUT = "holdout"
WEIGHT = "weight"
LOGISTIC = "logistic_regression"
SVM = "linear_svm"


def assemble_features(df: DataFrame, input_cols=schemas.FEATURE_COLUMNS, output_col: str = "features") -> DataFrame:
    """Pack the feature columns, in order, into one vector column; no scaling or encoding."""
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol=output_col, handleInvalid="error")
    return assembler.transform(df.withColumns({c: F.col(c).cast("double") for c in input_cols}))


def split_train_holdout(df: DataFrame, fraction: float = 0.7, seed: int = 1) -> DataFrame:
    """Add ``split`` = 'train' for about ``fraction`` of rows, else 'holdout'.

    The draw is a hash of (user_id, merchant_id, seed), so the same input and
    seed give the same assignment whatever the partitioning.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("user_id"), F.col("merchant_id"), F.lit(seed)), F.lit(buckets))
    return df.withColumn("split", F.when(draw < int(round(fraction * buckets)), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT)))


def labelled_vectors(features: DataFrame) -> DataFrame:
    """Feature rows with a 0/1 label, as label (double) and ``features`` (vector)."""
    rows = features.where(F.col("label").isin(0, 1))
    return assemble_features(rows).select(
        "user_id", "merchant_id", F.col("label").cast("double").alias("label"), "features"
    )


def compress_arrays(rows: DataFrame) -> DataFrame:
    """Distinct (x, label) with ``weight`` = number of rows; ``x`` is the feature array."""
    as_array = rows.select(vector_to_array("features").alias("x"), "label")
    return as_array.groupBy("x", "label").agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


@dataclass
class LinearClassifier:
    """A linear model without intercept: score = weights . features.

    ``kind`` is 'logistic' (adds ``prob`` = 1 / (1 + exp(-score))) or 'svm'.
    The prediction is 1.0 when the score is above 0 (for logistic
    regression: when the probability exceeds 0.5), else 0.0. Scoring is a
    column expression, so it runs where the rows are, with no shuffle.
    """

    weights: np.ndarray
    kind: str
    objective: float = float("nan")
    steps: int = 0

    @property
    def coefficients(self):
        return self

    def toArray(self):
        return np.asarray(self.weights, dtype=float)

    def score(self, cols=schemas.FEATURE_COLUMNS) -> F.Column:
        expr = F.lit(0.0)
        for w, c in zip(self.weights, cols):
            expr = expr + F.lit(float(w)) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame) -> DataFrame:
        if all(c in df.columns for c in schemas.FEATURE_COLUMNS):
            score = self.score()
        else:
            arr = vector_to_array("features") if "features" in df.columns else F.col("x")
            score = F.lit(0.0)
            for i, w in enumerate(self.weights):
                score = score + F.lit(float(w)) * arr[i]
        out = df.withColumn("raw_score", score)
        out = out.withColumn("prediction", F.when(F.col("raw_score") > 0, 1.0).otherwise(0.0))
        if self.kind == "logistic":
            out = out.withColumn("prob", 1.0 / (1.0 + F.exp(-F.col("raw_score"))))
        return out

    def save(self, spark, path: str, mode: str = "errorifexists") -> None:
        """Write the weights as a small parquet table (one row per feature)."""
        rows = [(i + 1, name, float(w), self.kind) for i, (name, w) in enumerate(zip(schemas.FEATURE_COLUMNS, self.weights))]
        spark.createDataFrame(rows, "position int, feature string, weight double, kind string").write.mode(
            mode
        ).parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearClassifier":
        rows = spark.read.parquet(path).orderBy("position").collect()
        return cls(np.array([r["weight"] for r in rows]), rows[0]["kind"] if rows else "logistic")


def train_logistic(train_rows: DataFrame, max_steps: int = 100) -> LinearClassifier:
    """Unpenalised logistic regression without intercept, by Newton's method.

    When the rows are separable along some direction no finite maximum
    exists; the weights then grow along it until the steps stop paying off,
    which drives the probabilities of those rows towards 0 or 1 while every
    other row converges.
    """
    fit = linear_fit.fit_linear(
        compress_arrays(train_rows), len(schemas.FEATURE_COLUMNS), "logistic", 0.0, max_steps, tol=LOGISTIC_TOLERANCE
    )
    return LinearClassifier(fit.weights, "logistic", fit.objective, fit.steps)


def train_svm(train_rows: DataFrame, reg_param: float = 0.01, max_steps: int = 100) -> LinearClassifier:
    """Linear SVM without intercept minimising mean hinge loss + reg_param/2 |w|^2, near exactly."""
    fit = linear_fit.fit_linear(
        compress_arrays(train_rows), len(schemas.FEATURE_COLUMNS), "hinge", reg_param, max_steps
    )
    return LinearClassifier(fit.weights, "svm", fit.objective, fit.steps)


def score_pairs(model: LinearClassifier, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0) and, for logistic regression, ``prob`` of label 1.

    ``rows`` hold the six feature columns; they stay distributed.
    """
    return model.transform(rows)


def model_weights(model, model_name: str) -> DataFrame:
    """model, position, feature, weight of a fitted linear model (six rows)."""
    spark = _spark()
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = [(model_name, i + 1, name, w) for i, (name, w) in enumerate(zip(schemas.FEATURE_COLUMNS, weights))]
    return spark.createDataFrame(rows, "model string, position int, feature string, weight double")


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def confusion(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: holdout_rows, true_pos, false_pos, true_neg, false_neg."""
    y = F.col(label)
    p = F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count_if((y == 1) & (p == 1)).alias("true_pos"),
        F.count_if((y == 0) & (p == 1)).alias("false_pos"),
        F.count_if((y == 0) & (p == 0)).alias("true_neg"),
        F.count_if((y == 1) & (p == 0)).alias("false_neg"),
    )


def holdout_metrics(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Confusion counts, error rate and the ROC and PR areas of 0/1 predictions.

    With recall R, specificity S, precision P and positive rate b the areas
    are (R + S) / 2 and R*P + (1 - R)*(P + b)/2, which is what the
    trapezoid rule gives for a two-level score; with no positive prediction
    they are 0.5 and b. Both are null when the holdout lacks a class.
    """
    c = confusion(scored, prediction, label)
    tp, fp, tn, fn, n = (F.col(x).cast("double") for x in ["true_pos", "false_pos", "true_neg", "false_neg", "holdout_rows"])
    both = ((tp + fn) > 0) & ((tn + fp) > 0)
    recall = tp / (tp + fn)
    specificity = tn / (tn + fp)
    precision = tp / (tp + fp)
    base = (tp + fn) / n
    no_pos = (tp + fp) == 0
    roc = F.when(both, F.when(no_pos, F.lit(0.5)).otherwise((recall + specificity) / 2))
    pr = F.when(both, F.when(no_pos, base).otherwise(recall * precision + (1 - recall) * (precision + base) / 2))
    return c.select(
        "holdout_rows",
        "true_pos",
        "false_pos",
        "true_neg",
        "false_neg",
        F.when(n > 0, (fp + fn) / n).alias("error_rate"),
        roc.alias("area_under_roc"),
        pr.alias("area_under_pr"),
    )


def error_rate(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: holdout_rows, errors, error_rate (null for an empty holdout)."""
    wrong = F.col(label) != F.col(prediction)
    return (
        scored.agg(F.count(F.lit(1)).alias("holdout_rows"), F.count_if(wrong).alias("errors"))
        .withColumn(
            "error_rate",
            F.when(F.col("holdout_rows") > 0, F.col("errors") / F.col("holdout_rows")),
        )
    )


def area_under_pr(scored: DataFrame, score_col: str = "prediction", label: str = "label") -> float:
    """Area under the precision-recall curve by Spark's evaluator, from ``score_col``."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderPR", numBins=0
    ).evaluate(scored)


def area_under_roc(scored: DataFrame, score_col: str = "prediction", label: str = "label") -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0
    ).evaluate(scored)


@dataclass
class RepeatBuyerModels:
    """Both classifiers fitted on one split, with the split rows kept lazily."""

    split: DataFrame
    logistic: object
    svm: object

    def holdout(self) -> DataFrame:
        return self.split.where(F.col("split") == HOLDOUT)


def fit_on_split(
    train_features: DataFrame,
    fraction: float = 0.7,
    seed: int = 1,
    max_iter: int = 100,
    which=(LOGISTIC, SVM),
    materialize=None,
) -> RepeatBuyerModels:
    """Split the labelled feature rows and fit the requested models on the 'train' part.

    ``materialize`` (e.g. ``session.cut_lineage``) stores the split rows once,
    so fitting and holdout scoring do not both recompute the features.
    """
    split = split_train_holdout(labelled_vectors(train_features), fraction, seed)
    if materialize is not None:
        split = materialize(split)
    fit_rows = split.where(F.col("split") == TRAIN)
    lr = train_logistic(fit_rows, max_iter) if LOGISTIC in which else None
    svm = train_svm(fit_rows, max_steps=max_iter) if SVM in which else None
    return RepeatBuyerModels(split=split, logistic=lr, svm=svm)


def predictions(model, test_features: DataFrame) -> DataFrame:
    """user_id, merchant_id, prediction for every test feature row."""
    return score_pairs(model, test_features).select("user_id", "merchant_id", "prediction")


def probabilities(model, test_features: DataFrame) -> DataFrame:
    """user_id, merchant_id, prob of label 1 from a logistic regression."""
    return score_pairs(model, test_features).select("user_id", "merchant_id", "prob")


def model_comparison(models: RepeatBuyerModels) -> DataFrame:
    """model, holdout_rows, errors, error_rate of both models on the same holdout rows."""
    holdout = models.holdout()
    lr = error_rate(models.logistic.transform(holdout)).withColumn("model", F.lit(LOGISTIC))
    svm = error_rate(models.svm.transform(holdout)).withColumn("model", F.lit(SVM))
    return lr.unionByName(svm).select("model", "holdout_rows", "errors", "error_rate")


def split_rows(train_features: DataFrame, fraction: float = 0.7, seed: int = 1) -> DataFrame:
    """user_id, merchant_id, label, split for every feature row with a label."""
    from .features import pair_feature_vectors

    return split_train_holdout(pair_feature_vectors(train_features), fraction, seed).select(
        "user_id", "merchant_id", "label", "split"
    )


def lr_holdout_metrics(models: RepeatBuyerModels) -> DataFrame:
    return holdout_metrics(models.logistic.transform(models.holdout()))


def svm_holdout_error(models: RepeatBuyerModels) -> DataFrame:
    return error_rate(models.svm.transform(models.holdout()))


def fit_all_logistic(train_features: DataFrame, max_steps: int = 100) -> LinearClassifier:
    """Logistic regression fitted on every labelled row (labels 0 or 1)."""
    return train_logistic(labelled_vectors(train_features), max_steps)


def fit_all_svm(train_features: DataFrame, max_steps: int = 200) -> LinearClassifier:
    """Linear SVM fitted on every labelled row to its optimum."""
    return train_svm(labelled_vectors(train_features), max_steps=max_steps)


def feature_weights(model) -> DataFrame:
    """position, feature, weight of a fitted model."""
    return model_weights(model, "model").select("position", "feature", "weight")


def predict_pairs_lr(train: DataFrame, test: DataFrame, log: DataFrame, info: DataFrame, materialize=None) -> DataFrame:
    """user_id, merchant_id, prediction: logistic regression fitted on 70% of the labelled pairs."""
    from .features import pair_features_test, pair_features_train

    fitted = fit_on_split(pair_features_train(train, log, info), which=[LOGISTIC], materialize=materialize)
    return predictions(fitted.logistic, pair_features_test(test, log, info))


def predict_pairs_svm(train: DataFrame, test: DataFrame, log: DataFrame, info: DataFrame, materialize=None) -> DataFrame:
    """user_id, merchant_id, prediction: linear SVM fitted on the same 70% of the labelled pairs."""
    from .features import pair_features_test, pair_features_train

    fitted = fit_on_split(pair_features_train(train, log, info), which=[SVM], materialize=materialize)
    return predictions(fitted.svm, pair_features_test(test, log, info))


def score_delivery(raw_lines: DataFrame, model: LinearClassifier) -> DataFrame:
    """user_id, merchant_id, prob of every (shopper, seller) with a purchase in delivered text lines.

    Actions and profiles come from the delivery alone. A pair appears once for
    each profile row of its shopper, or once without any.
    """
    from .delivery import parse_log_lines, parse_profile_lines
    from .features import pair_features_test

    log = parse_log_lines(raw_lines)
    bought = log.where((F.col("action_type") == codes.PURCHASE) & F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
    pairs = bought.select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
    return probabilities(model, pair_features_test(pairs, log, parse_profile_lines(raw_lines)))


def _without_feature(rows: DataFrame, position: int) -> DataFrame:
    """The rows with one feature (0-based ``position``) set to 0, which removes it from a model without intercept."""
    arr = vector_to_array("features")
    masked = F.transform(arr, lambda v, j: F.when(j == position, F.lit(0.0)).otherwise(v))
    return rows.withColumn("features", array_to_vector(masked))


def feature_importance(train_features: DataFrame, fraction: float = 0.7, seed: int = 1, materialize=None) -> DataFrame:
    """dropped_feature, holdout_rows, errors, error_rate, error_change for the logistic regression.

    The model is refitted on the same 'train' rows without each feature in
    turn ('none' is the full model) and scored on the same holdout;
    error_change is the error rate minus the full model's.
    """
    split = split_train_holdout(labelled_vectors(train_features), fraction, seed)
    if materialize is not None:
        split = materialize(split)
    fit_rows = split.where(F.col("split") == TRAIN)
    holdout = split.where(F.col("split") == HOLDOUT)
    parts = []
    for position, name in [(-1, "none")] + list(enumerate(schemas.FEATURE_COLUMNS)):
        rows = fit_rows if position < 0 else _without_feature(fit_rows, position)
        model = train_logistic(rows)
        scored = model.transform(holdout if position < 0 else _without_feature(holdout, position))
        parts.append(error_rate(scored).withColumn("dropped_feature", F.lit(name)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    full = F.max(F.when(F.col("dropped_feature") == "none", F.col("error_rate"))).over(Window.partitionBy())
    return result.select(
        "dropped_feature", "holdout_rows", "errors", "error_rate", (F.col("error_rate") - full).alias("error_change")
    )
