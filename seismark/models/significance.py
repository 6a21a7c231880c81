"""Impute missing significance values so that the affected GeoJSON features can still be loaded."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from seismark.functions.features import finite_or_null, flatten_features
from seismark.functions.severity import ALERT_LEVELS
from seismark.models.evaluation import store_predictions
from seismark.models.linear import weighted_sum_sql
from seismark.operators.materialize import materialize_with_metrics
from seismark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_FOLDER = "models/significance"

# Significance grows with the square of the magnitude, with the alert level, and with how widely
# and how strongly an event was felt. An event with no felt reports is treated as not felt.
_FEATURE_EXPRESSIONS = {
    "linear": "magnitude",
    "squared": "magnitude * abs(magnitude)",
    "reports": "log1p(greatest(felt, 0))",
    "intensity": "coalesce(cdi, 0d)",
    "shaking": "log1p(greatest(felt, 0)) * coalesce(cdi, 0d)",
    **{level: f"double(lower(trim(alert)) <=> '{level}')" for level in ALERT_LEVELS},
}


def extract_model_inputs(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries into the model's input columns, dropping rows without a magnitude."""
    flattened = flatten_features(
        deliveries, "delivery_id", "received_at", *_felt_report_columns()
    )
    return flattened.filter("magnitude IS NOT NULL")


def train(df: DataFrame) -> tuple[LinearRegressionModel | None, float]:
    """Fit to the labelled rows and return the model and label mean, or ``(None, 0.0)`` if none."""
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="predictors"
    )
    labelled = assembler.transform(
        _with_features(df.filter("significance IS NOT NULL"))
    )
    examples, metrics = materialize_with_metrics(
        labelled.select("predictors", "significance"), mean=avg("significance")
    )
    if metrics["mean"] is None:
        log.warning("No row has a significance to learn from")
        return None, 0.0
    regression = LinearRegression(
        featuresCol="predictors",
        labelCol="significance",
        regParam=1e-3,
        solver="normal",
    )
    return regression.fit(examples), metrics["mean"]


def load(warehouse: Warehouse) -> LinearRegressionModel:
    """Load the model saved by :func:`train_and_evaluate`."""
    return LinearRegressionModel.load(warehouse.path(MODEL_FOLDER))


def predict(model: LinearRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_significance``, to two decimals, or 0 without a model."""
    score = (
        weighted_sum_sql(
            _FEATURE_EXPRESSIONS, model.coefficients.toArray(), model.intercept
        )
        if model
        else 0
    )
    prediction_sql = (
        f"rint(greatest({score}, 0d) * 100) / 100 AS predicted_significance"
    )
    return _with_features(df).selectExpr(*df.columns, prediction_sql)


def impute_significance(
    model: LinearRegressionModel, deliveries: DataFrame
) -> DataFrame:
    """Fill null ``sig`` values with predictions so that the deliveries can be loaded."""
    predictions = predict(
        model, flatten_features(deliveries, "*", *_felt_report_columns())
    )
    prediction_sql = (
        "nvl2(magnitude, try_cast(rint(predicted_significance) AS bigint), NULL)"
    )
    imputed_properties = col("properties").withField(
        "sig", expr(f"coalesce(significance, {prediction_sql})")
    )
    return predictions.withColumn("properties", imputed_properties).select(
        deliveries.columns
    )


def train_and_evaluate(
    warehouse: Warehouse, deliveries: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled rows received before the cutoff, save the model, and score the rest."""
    inputs = extract_model_inputs(deliveries)
    is_training = isnotnull("significance") & (col("received_at") < cutoff)
    model, mean = train(inputs.filter(is_training))
    predictions = predict(model, inputs.filter(~is_training))
    errors = {
        "held_out_rows": count("significance"),
        "rmse": expr("sqrt(avg(pow(predicted_significance - significance, 2)))"),
        "rmse_of_mean": expr(f"sqrt(avg(pow({mean!r}d - significance, 2)))"),
    }
    if model:
        model.write().overwrite().save(warehouse.path(MODEL_FOLDER))
    predictions = predictions.select(
        "delivery_id", "significance", "predicted_significance"
    )
    return store_predictions(warehouse, "significance", predictions, **errors)


def _felt_report_columns() -> list[Column]:
    return [expr("properties.felt"), finite_or_null("properties.cdi").alias("cdi")]


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    )
