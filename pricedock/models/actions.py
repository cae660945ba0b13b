"""Predict a review action for each price row from historical review decisions.

Actions depend on thresholds for the mark's deviation from the quotes and on which values are
missing. A shallow decision tree learns these thresholds while remaining interpretable.
"""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.layout import QUOTE_COLUMNS
from pricedock.models.holdout import Scored, with_holdout
from pricedock.operators.deviations import with_deviation
from pricedock.session import checkpoint

log = logging.getLogger(__name__)

ACTIONS = ("accept", "review", "challenge", "manual")
# Without training data, send every row for human review.
_FALLBACK_ACTION = "review"
# Distances are never negative, so this sentinel lets the tree split on missing values.
_MISSING_DISTANCE = -1


def predict_review_action(prices: DataFrame, max_depth: int = 6) -> Scored:
    """Return each row with its ``label`` (null if unlabeled) and the ``predicted`` action."""
    examples_df = checkpoint(_build_examples(prices)).withColumn(
        "features", array_to_vector("features")
    )
    train_df = examples_df.where("label IS NOT NULL AND NOT is_test")
    if train_df.isEmpty():
        predictions_df = examples_df.withColumn("predicted", F.lit(_FALLBACK_ACTION))
    else:
        predictions_df = _fit_and_predict(train_df, examples_df, max_depth)
    scored_df = predictions_df.select(
        "geneva_sycode", "price_type", "label", "is_test", "predicted"
    )

    test_df = scored_df.where("label IS NOT NULL AND is_test")
    metrics_df = test_df.selectExpr(
        "count(*) AS n_rows", "avg(int(label = predicted)) AS accuracy"
    )
    result = Scored(scored_df, metrics_df.first().asDict())
    log.info("review actions on the test rows: %s", result.test_metrics)
    return result


def _build_examples(prices: DataFrame) -> DataFrame:
    quote_distances = (
        f"abs(try_divide(nullif(ag_mark_micros, 0), {name}_micros) - 1)"
        for name in QUOTE_COLUMNS
    )
    distances_sql = ", ".join(
        f"coalesce({d}, {_MISSING_DISTANCE})" for d in ("deviation", *quote_distances)
    )
    action = F.expr("lower(trim(review_action))")
    return with_holdout(with_deviation(prices)).select(
        "geneva_sycode",
        "price_type",
        "is_test",
        F.when(action.isin(*ACTIONS), action).alias("label"),
        F.expr(f"array({distances_sql}, n_quotes, sign(ag_mark_micros)) AS features"),
    )


def _fit_and_predict(
    train_df: DataFrame, examples_df: DataFrame, max_depth: int
) -> DataFrame:
    actions = F.lit(list(ACTIONS))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ACTIONS)}}
    label_index = (F.array_position(actions, F.col("label")) - 1.0).alias(
        "class_no", metadata=label_metadata
    )
    classifier = DecisionTreeClassifier(
        labelCol="class_no",
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=20,
        seed=0,
    )
    model = classifier.fit(train_df.select("features", label_index))
    log.debug("%s", model.toDebugString)
    return model.transform(examples_df).withColumn(
        "predicted", F.get(actions, F.expr("int(prediction)"))
    )
