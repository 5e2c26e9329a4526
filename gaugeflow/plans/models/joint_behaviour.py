"""How a device's variables move together: estimating one from others, and spotting odd mixes."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_of, sum_of
from gaugeflow.functions.numbers import clamp
from gaugeflow.functions.times import timestamp_literal
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.readings import NOMINAL_RANGES, pivot_points, to_nominal_scale
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.scratch import materialize

CO2_INPUTS = ("temperature", "humidity", "power")

# Added to each variance, so that a stuck sensor doesn't make the covariance singular.
RIDGE = 1e-6

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_SCORE = 20.515


@dataclass(frozen=True)
class Co2Model:
    """CO2 in ppm as an intercept plus a weight for each input variable."""

    intercept: float
    weights: dict[str, float]


def _is_nominal(variable: str) -> Column:
    return F.col(variable).between(*NOMINAL_RANGES[variable])


def _get_co2_snapshots(readings: DataFrame) -> DataFrame:
    return (
        pivot_points(readings, [*CO2_INPUTS, "co2"])
        .where(all_of(map(_is_nominal, CO2_INPUTS)))
        .withColumn("actual_co2", F.when(_is_nominal("co2"), F.col("co2")))
    )


def train_co2_model(readings: DataFrame) -> Co2Model:
    """Fit one linear model for the fleet, so that it also serves devices without the sensor.

    If no device has reported CO2 yet, the model estimates the middle of the nominal range.
    """
    examples = materialize(
        _get_co2_snapshots(readings).select(*CO2_INPUTS, "actual_co2").dropna()
    )
    if examples.isEmpty():
        return Co2Model(sum(NOMINAL_RANGES["co2"]) / 2, dict.fromkeys(CO2_INPUTS, 0.0))
    vectors = examples.withColumn("features", array_to_vector(F.array(*CO2_INPUTS)))
    fitted = LinearRegression(
        labelCol="actual_co2", solver="normal", regParam=1e-6
    ).fit(vectors)
    return Co2Model(
        fitted.intercept, dict(zip(CO2_INPUTS, map(float, fitted.coefficients)))
    )


def estimate_co2(readings: DataFrame, model: Co2Model) -> DataFrame:
    """``estimated_co2`` wherever temperature, humidity and power are nominal, beside the actual."""
    terms = (F.col(name) * weight for name, weight in model.weights.items())
    estimate = clamp(sum_of(terms) + model.intercept, *NOMINAL_RANGES["co2"])
    return _get_co2_snapshots(readings).select(
        *MESSAGE_KEY, "actual_co2", F.round(estimate, 2).alias("estimated_co2")
    )


def compute_anomaly_scores(
    readings: DataFrame, since: datetime, min_snapshots: int = 30
) -> DataFrame:
    """Squared Mahalanobis distance of each message from ``since`` on to its device's earlier ones.

    It is high when values that are each in range don't fit together. Means and covariances are
    plain aggregates; only the inversion of one small matrix per device runs in NumPy.
    """
    variables = list(NOMINAL_RANGES)
    size = len(variables)
    scaled = {name: to_nominal_scale(name, name) for name in variables}
    is_new = F.col("event_time") >= timestamp_literal(since)

    @F.pandas_udf("array<double>")
    def invert(covariances: pd.Series) -> pd.Series:
        matrices = np.stack(covariances).reshape(-1, size, size) + RIDGE * np.eye(size)
        return pd.Series(list(np.linalg.inv(matrices).reshape(-1, size * size)))

    covariances = [F.covar_samp(*sorted([a, b])) for a in variables for b in variables]
    models = (
        pivot_points(readings.where(~is_new), variables)
        .where(all_of(map(_is_nominal, variables)))
        .withColumns(scaled)
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("trained_on"),
            F.array(*map(F.avg, variables)).alias("mean"),
            F.array(*covariances).alias("covariance"),
        )
        .where(F.col("trained_on") >= min_snapshots)
        .select(
            *DEVICE_KEY, "trained_on", "mean", invert("covariance").alias("precision")
        )
    )

    offsets = {
        name: scaled[name] - F.col("mean")[place]
        for place, name in enumerate(variables)
    }
    score = sum_of(
        F.col(a) * F.col(b) * F.col("precision")[row * size + column]
        for row, a in enumerate(variables)
        for column, b in enumerate(variables)
    )
    snapshots = pivot_points(readings.where(is_new), variables).dropna()
    return (
        join_lookup(snapshots, models, DEVICE_KEY, "event_time")
        .withColumns(offsets)
        .select(*MESSAGE_KEY, "trained_on", score.alias("score"))
        .withColumn("anomalous", F.col("score") > ANOMALY_SCORE)
    )
