"""Raw device messages: JSON objects with an id, a timestamp and any number of variables.

Variables have no declared schema. They are unpivoted into rows, so new ones need no schema change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from gaugeflow.functions.json_text import entries, entry_shapes, json_type, last_entry
from gaugeflow.functions.numbers import parse_number
from gaugeflow.functions.times import parse_time
from gaugeflow.schemas import READING_COLUMNS

# Reserved keys (case-sensitive) that hold message metadata rather than measurements.
DEVICE_KEY = "device_id"
TIME_KEY = "timestamp"


def is_variable(key: ColumnOrName) -> Column:
    return ~as_column(key).isin(DEVICE_KEY, TIME_KEY)


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse each record's ``value`` once, keeping all records.

    Adds ``entries`` (null unless the payload is a JSON object), ``device_id``, ``time_text`` and
    ``event_time``. If the id or timestamp key is duplicated, the last value is used.
    """
    parsed = with_columns_evaluated_once(
        records, entries=entries(F.col("value").cast("string"))
    )
    with_time = parsed.withColumn("time_text", last_entry("entries", TIME_KEY))
    return with_columns_evaluated_once(
        with_time,
        device_id=last_entry("entries", DEVICE_KEY),
        event_time=parse_time("time_text"),
    )


def variable_count() -> Column:
    """Count the readings in a parsed message whose payload is a JSON object."""
    return F.size(
        F.array_remove(F.array_remove(F.map_keys("entries"), DEVICE_KEY), TIME_KEY)
    )


def unpivot_entries(messages: DataFrame) -> DataFrame:
    """Explode ``entries`` into rows with ``position``, ``variable_id`` and ``string_val``."""
    entry = F.posexplode("entries").alias("position", "variable_id", "string_val")
    return messages.select("*", entry).drop("entries")


def extract_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one reading per variable of each parsed message, plus the ``keep`` columns."""
    variables = unpivot_entries(messages).filter(is_variable("variable_id"))
    return variables.withColumn("double_val", parse_number("string_val")).select(
        *keep, *READING_COLUMNS
    )


def normalize(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert raw log records to readings, skipping payloads that are not JSON objects."""
    return extract_readings(parse_messages(records), keep)


def unpivot_typed_entries(messages: DataFrame) -> DataFrame:
    """Apply ``unpivot_entries`` and add each value's original ``json_type``."""
    with_shapes = with_columns_evaluated_once(
        messages, shapes=entry_shapes(F.col("value").cast("string"))
    )
    return unpivot_entries(with_shapes).withColumn(
        "json_type", json_type(F.get("shapes", "position"))
    )
