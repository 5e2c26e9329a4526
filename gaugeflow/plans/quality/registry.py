"""Audit device readings against the registered device configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import all_not_null, folded
from gaugeflow.functions.times import utc_date
from gaugeflow.readings import with_setting_as_of
from gaugeflow.schemas import DEVICE_KEY, MESSAGE_KEY


def audit_registry(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Classify each device ID in either input as ok, never_reported, misspelled or unregistered.

    An ID is misspelled if it differs from a registered one only in case and padding.
    """
    reported = (
        readings.filter(all_not_null(*DEVICE_KEY))
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    registered = settings.select(
        *DEVICE_KEY, F.lit(True).alias("registered")
    ).distinct()
    canonical_ids = settings.groupBy(folded("device_id").alias("folded")).agg(
        F.min("device_id").alias("spelled")
    )
    is_registered = F.col("registered")
    status = (
        F.when(is_registered & F.col("row_count").isNotNull(), "ok")
        .when(is_registered, "never_reported")
        .when(F.col("spelled").isNotNull(), "misspelled")
        .otherwise("unregistered")
    )
    registered_as = F.when(is_registered, F.col("device_id")).otherwise(
        F.col("spelled")
    )
    return (
        reported.join(registered, DEVICE_KEY, "full")
        .join(canonical_ids, folded("device_id") == F.col("folded"), "left")
        .select(
            "device_id",
            status.alias("verdict"),
            registered_as.alias("registered_as"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            "first_time",
            "last_time",
        )
    )


def find_missing_variables(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Find variables configured as of event time but missing from messages, per device and day."""
    reported_variables = F.collect_set(
        F.when(F.col("string_val").isNotNull(), F.col("variable_id"))
    )
    keyed_readings = readings.filter(all_not_null(*MESSAGE_KEY))
    messages = keyed_readings.groupBy(*MESSAGE_KEY).agg(
        reported_variables.alias("carried")
    )
    variable_names = F.filter(F.transform("variables", folded), lambda name: name != "")
    normalized_settings = settings.withColumn(
        "variables", F.array_distinct(variable_names)
    )
    return (
        with_setting_as_of(messages, normalized_settings, "event_time", "variables")
        .withColumn("variable_id", F.explode("variables"))
        .groupBy("device_id", utc_date("event_time").alias("event_date"), "variable_id")
        .agg(
            F.count("*").alias("expected"),
            F.count_if(F.array_contains("carried", F.col("variable_id"))).alias(
                "delivered"
            ),
        )
        .filter(F.col("delivered") < F.col("expected"))
    )
