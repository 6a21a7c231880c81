"""Predict alert levels for events that have none in the feed."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from seismark.functions.severity import ALERT_LEVELS, alert_name, alert_rank
from seismark.models.evaluation import store_predictions
from seismark.models.linear import argmax_sql, weighted_sum_sql
from seismark.operators.materialize import materialize_with_metrics
from seismark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Shaking increases with magnitude and decreases with log depth. Both features are quantised, in
# steps far finer than the label noise, so that any number of events yields few distinct examples.
_FEATURE_EXPRESSIONS = {
    "strength": "rint(magnitude * 50) / 50",
    "burial": "rint(ln(greatest(depth, 0d) + 5) * 10) / 10",
}


def train(events: DataFrame) -> tuple[LogisticRegressionModel | None, str]:
    """Fit a classifier to the labelled events and return it with the most frequent alert level.

    The events are scanned once and aggregated into weighted examples, which the solver iterates
    over. If no event is labelled, return ``None`` and the lowest level.
    """
    labelled = events.filter(col("alert").isin(*ALERT_LEVELS))
    examples, class_counts = materialize_with_metrics(
        _with_features(labelled).groupBy(*_FEATURE_EXPRESSIONS, "alert").count(),
        **{
            level: expr(f"sum(IF(alert = '{level}', count, 0))")
            for level in ALERT_LEVELS
        },
    )
    if not any(class_counts.values()):
        log.warning("No event has an alert level to learn from")
        return None, ALERT_LEVELS[0]
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    )
    examples = assembler.transform(examples).withColumn(
        "label", alert_rank("alert") - 1
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=1e-4,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = regression.fit(examples)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("The alert model had not converged after %d rounds", MAX_ITERATIONS)
    return model, max(class_counts, key=class_counts.get)


def predict(model: LogisticRegressionModel | None, events: DataFrame) -> DataFrame:
    """Add ``predicted_alert`` from magnitude and depth, or the lowest level without a model."""
    if model is None:
        return events.withColumn("predicted_alert", lit(ALERT_LEVELS[0]))
    class_params = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    scores = ", ".join(
        weighted_sum_sql(_FEATURE_EXPRESSIONS, *params) for params in class_params
    )
    scored = _with_features(events).selectExpr("*", f"array({scores}) AS scores")
    level = alert_name(expr(f"{argmax_sql('scores')} + 1"))
    return scored.select(*events.columns, level.alias("predicted_alert"))


def train_and_evaluate(
    warehouse: Warehouse, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled events before the cutoff, and store predictions for all other events."""
    is_labelled = alert_rank("alert").isNotNull()
    is_training = is_labelled & (col("time") < cutoff)
    model, majority_class = train(events.filter(is_training))
    predictions = predict(model, events.filter(~is_training))
    return store_predictions(
        warehouse,
        "alert",
        predictions.select(
            "earthquake_id", "time", "magnitude", "alert", "predicted_alert"
        ),
        held_out_rows=count_if(is_labelled),
        error_rate=avg(when(is_labelled, expr("int(alert != predicted_alert)"))),
        error_rate_of_commonest=avg(
            when(is_labelled, expr(f"int(alert != '{majority_class}')"))
        ),
    )


def _with_features(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    )
