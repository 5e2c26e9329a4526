"""Redelivery frequency and delay metrics for the readings log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import HOUR, SECOND, elapsed, floor_time
from gaugeflow.messages.wire import decode_readings
from gaugeflow.readings import has_key
from gaugeflow.schemas import READING_COLUMNS, READING_KEY


def profile_redeliveries(records: DataFrame) -> DataFrame:
    """Count duplicates and corrections by the hour in which their key first arrived.

    A duplicate repeats a reading exactly; a correction has the same key but a different value. The
    maximum delays show how long to retain deduplication state and how long a day partition can change.
    """
    version_stats = (
        decode_readings(records)
        .filter(has_key())
        .groupBy(*READING_COLUMNS)
        .agg(
            (F.count("*") - 1).alias("copies"),
            F.min("log_time").alias("arrival"),
            elapsed(F.min("log_time"), F.max("log_time"), SECOND).alias("copy_delay"),
        )
    )
    key_stats = version_stats.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        (F.count("*") - 1).alias("corrections"),
        F.min("arrival").alias("first_arrival"),
        F.max("copy_delay").alias("copy_delay"),
        elapsed(F.min("arrival"), F.max("arrival"), SECOND).alias("correction_delay"),
    )
    return key_stats.groupBy(floor_time("first_arrival", HOUR).alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.sum("copies").alias("copies"),
        F.sum("corrections").alias("corrections"),
        F.max("copy_delay").alias("max_copy_delay_seconds"),
        F.max("correction_delay").alias("max_correction_delay_seconds"),
    )
