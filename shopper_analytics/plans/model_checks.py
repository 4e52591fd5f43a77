"""Checks around the repeat-buyer model: which penalty it needs, and whether new pairs look like the labelled ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.linear_fit import cross_validate_logistic
from ..operators.running import running_sums
from .features import PAIR_FEATURES_TEST_SQL, PAIR_FEATURES_TRAIN_SQL
from .models import WEIGHT, labelled_vectors

PENALTIES = (0.0001, 0.001, 0.01, 0.1)


def lr_cross_validation(train_features: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = 5) -> DataFrame:
    """penalty, pairs, log_loss, best: each penalty's mean log loss on shoppers the model wasn't fitted on.

    A shopper's fold is ``user_id`` modulo ``folds``. Rows are counted by features,
    label and fold first, and every pass over them serves all fits. ``best`` marks
    the lowest loss, the larger penalty among equals. Without labelled rows there
    is no output.
    """
    rows = labelled_vectors(train_features).withColumn("fold", F.pmod("user_id", F.lit(folds)).cast("int"))
    counted = rows.groupBy(vector_to_array("features").alias("x"), "label", "fold").agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))
    losses, pairs = cross_validate_logistic(counted, len(schemas.FEATURE_COLUMNS), penalties, folds)
    best = min(zip(losses, (-p for p in penalties), strict=True)) if pairs else None
    found = [(float(p), int(pairs), float(loss), (loss, -p) == best) for p, loss in zip(penalties, losses, strict=True) if pairs]
    return train_features.sparkSession.createDataFrame(found, "penalty double, pairs long, log_loss double, best boolean")


def pair_feature_drift(train_features: DataFrame, test_features: DataFrame) -> DataFrame:
    """position, feature, train_mean, test_mean, max_gap: how far the two sides differ in each feature.

    ``max_gap`` is the largest difference between the shares of rows up to a value.
    Rows are counted by value in one pass, and the running sums over the values
    are spread over tasks.
    """
    names = schemas.FEATURE_COLUMNS
    each = ", ".join(f"{i}, CAST({name} AS DOUBLE)" for i, name in enumerate(names, 1))

    def values(side: DataFrame, train: int) -> DataFrame:
        return side.selectExpr(f"stack({len(names)}, {each}) AS (position, value)", f"{train} AS train")

    both = values(train_features, 1).unionByName(values(test_features, 0))
    counts = both.groupBy("position", "value").agg(F.sum("train").alias("train"), F.sum(1 - F.col("train")).alias("test"))
    upto = running_sums(counts.withColumns({"train_sum": F.col("train") * F.col("value"), "test_sum": F.col("test") * F.col("value")}), "position", "value", ["train", "test"])
    rows = upto.groupBy("position").agg(
        F.max("train").alias("n_train"), F.max("test").alias("n_test"), F.sum("train_sum").alias("train_sum"), F.sum("test_sum").alias("test_sum")
    )
    share = {side: F.try_divide(F.col(side), F.col(f"n_{side}")) for side in ("train", "test")}
    gaps = upto.select("position", "train", "test").join(rows, "position").groupBy("position").agg(F.max(F.abs(share["train"] - share["test"])).alias("max_gap"))
    found = rows.join(gaps, "position")
    every = train_features.sparkSession.createDataFrame(list(enumerate(names, 1)), "position int, feature string")
    means = [F.try_divide(f"{side}_sum", f"n_{side}").alias(f"{side}_mean") for side in ("train", "test")]
    return every.join(found, "position", "left").select("position", "feature", *means, "max_gap")


def _gap_sql(position: int, name: str) -> str:
    return f"""
SELECT {position} AS position, '{name}' AS feature, (SELECT avg({name}) FROM train) AS train_mean, (SELECT avg({name}) FROM test) AS test_mean,
       max(abs((SELECT count(*) FROM train WHERE train.{name} <= v.{name}) / (SELECT count(*) FROM train)
             - (SELECT count(*) FROM test WHERE test.{name} <= v.{name}) / (SELECT count(*) FROM test))) AS max_gap
FROM (SELECT {name} FROM train UNION SELECT {name} FROM test) v"""


PAIR_FEATURE_DRIFT_SQL = (
    f"WITH train AS ({PAIR_FEATURES_TRAIN_SQL}), test AS ({PAIR_FEATURES_TEST_SQL})"
    + " UNION ALL ".join(_gap_sql(position, name) for position, name in enumerate(schemas.FEATURE_COLUMNS, 1))
)
