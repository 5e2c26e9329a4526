"""Report dates for the predefined queries. The underlying jobs take dates as arguments."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from gaugeflow.functions.times import DAY, Period, as_utc

REPORT_DATE_CONF = "spark.gaugeflow.reportDate"
DEFAULT_REPORT_DATE = "2026-01-03"

# Excludes uninitialized device clocks, which start at 1970, 1980 or 2000.
MIN_PLAUSIBLE_DATE = date(2001, 1, 1)


def get_as_of_time(spark: SparkSession) -> datetime:
    """Return the as-of time for reports: midnight UTC at the start of the report date."""
    return as_utc(
        date.fromisoformat(spark.conf.get(REPORT_DATE_CONF, DEFAULT_REPORT_DATE))
    )


def get_lookback_period(spark: SparkSession, days: int) -> Period:
    """Return the period covering the last ``days`` full UTC days before the report date."""
    end = get_as_of_time(spark)
    return Period(end - days * DAY, end)


def get_plausible_period(spark: SparkSession) -> Period:
    """Return the range of plausible event times, ending one year after the report date."""
    return Period(as_utc(MIN_PLAUSIBLE_DATE), get_as_of_time(spark) + 366 * DAY)
