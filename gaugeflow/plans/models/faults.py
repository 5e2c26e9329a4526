"""Classify faulty device-days with a logistic regression trained on inspection labels.

A faulty device overheats and reports errors. Each device has its own baseline and daily
seasonality, so values are compared with the same hour on that device's previous days.
No feature uses data from after the end of its day.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null, folded
from gaugeflow.functions.numbers import clamp
from gaugeflow.functions.times import HOUR, block_of_day, utc_date
from gaugeflow.readings import NOMINAL_RANGES, to_nominal_scale
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY
from gaugeflow.sources.scratch import materialize

DEVICE_DAY_KEY = [*DEVICE_KEY, "event_date"]
BASELINE_DAYS = 14

# On the nominal scale (0 to 1 is normal), values outside this range are error codes or spikes.
PLAUSIBLE_RANGE = (-0.5, 1.75)

REGULARIZATION = 0.02


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Build a ``features`` array for each device and UTC day with readings; 0 means normal."""
    variable = F.col("variable_id")
    is_error = (variable == "status") & (folded("string_val") == "error")

    def hourly_mean(name: str) -> Column:
        scaled = to_nominal_scale(name, "double_val")
        return F.avg(
            F.when((variable == name) & scaled.between(*PLAUSIBLE_RANGE), scaled)
        ).alias(name)

    hourly_stats = (
        readings.filter(all_not_null(*MESSAGE_KEY))
        .groupBy(
            *DEVICE_KEY,
            utc_date("event_time").alias("event_date"),
            block_of_day("event_time", HOUR).alias("hour"),
        )
        .agg(
            *map(hourly_mean, NOMINAL_RANGES),
            F.count("*").alias("rows"),
            F.count_if(variable == "status").alias("reports"),
            F.count_if(is_error).alias("errors"),
            F.count_if(variable == "log").alias("logs"),
        )
        .repartition(*DEVICE_KEY)
    )

    same_hour_window = Window.partitionBy(*DEVICE_KEY, "hour").orderBy(
        F.unix_date("event_date")
    )
    baseline_window = same_hour_window.rangeBetween(-BASELINE_DAYS, -1)
    deviations = {
        f"{name}_shift": F.col(name) - F.avg(name).over(baseline_window)
        for name in NOMINAL_RANGES
    }
    # Previous faults inflate the average, so also compare temperature with its baseline minimum.
    deviations["over_coolest"] = F.col("temperature") - F.min("temperature").over(
        baseline_window
    )

    feature_array = F.array(
        *(
            F.round(F.coalesce(feature, F.lit(0.0)), 9)
            for feature in _feature_aggregates()
        )
    )
    return (
        hourly_stats.withColumns(deviations)
        .groupBy(*DEVICE_DAY_KEY)
        .agg(feature_array.alias("features"))
    )


def _feature_aggregates() -> list[Column]:
    """Return daily aggregates of hourly rows. Temperature level counts twice if there is no baseline."""
    deviation_cols = [*(f"{name}_shift" for name in NOMINAL_RANGES), "over_coolest"]
    centred_temperature = F.median("temperature") - 0.5
    error_rate = F.try_divide(F.sum("errors"), F.sum("reports"))
    return [
        *(clamp(F.median(name), -0.5, 0.5) for name in deviation_cols),
        centred_temperature,
        F.when(F.count("over_coolest") == 0, centred_temperature),
        F.sqrt(error_rate),
        F.sqrt(F.sum("logs") / F.sum("rows")),
        error_rate.isNull().cast("double"),
    ]


def build_daily_labels(fault_labels: DataFrame) -> DataFrame:
    """Return the latest non-null inspection result for each device-day as its ``label``."""
    return (
        fault_labels.dropna(subset="faulty")
        .groupBy(*DEVICE_KEY, F.col("label_date").alias("event_date"))
        .agg(F.max_by("faulty", "label_id").cast("double").alias("label"))
    )


def train_fault_model(
    features: DataFrame, fault_labels: DataFrame, before: date, path: str
) -> None:
    """Fit the model on labelled days earlier than ``before`` and save it to a new path.

    As in Laplace smoothing, one all-zero example is added per class. The model is therefore well
    defined, with a neutral prior, even before any inspection has found a fault.
    """
    labels = build_daily_labels(fault_labels.filter(F.col("label_date") < before))
    prior = features.sparkSession.range(2).select(
        F.array_repeat(F.lit(0.0), len(_feature_aggregates())),
        F.col("id").cast("double"),
    )
    examples = (
        features.join(labels, DEVICE_DAY_KEY).select("features", "label").union(prior)
    )
    vectors = examples.hint("rebalance").withColumn(
        "features", array_to_vector("features")
    )
    LogisticRegression(regParam=REGULARIZATION).fit(materialize(vectors)).save(path)


def score_days(features: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to get ``fault_probability`` and ``predicted_faulty`` (probability >= 0.5)."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        *DEVICE_DAY_KEY,
        probability.alias("fault_probability"),
        (probability >= 0.5).alias("predicted_faulty"),
    )
