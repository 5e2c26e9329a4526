"""Schema discovery, schema drift detection and JSON flattening for schemaless messages."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import is_finite, parse_number
from gaugeflow.functions.times import utc_date
from gaugeflow.messages.raw import is_variable, parse_messages, unpivot_typed_entries
from gaugeflow.sources.scratch import materialize

VALUE_TYPES = ("array", "boolean", "number", "object", "string")


def discover_schema(records: DataFrame) -> DataFrame:
    """Return counts, maximum value length and first/last seen times per variable and JSON type."""
    variables = unpivot_typed_entries(parse_messages(records)).where(
        is_variable("variable_id")
    )
    return variables.groupBy("variable_id", "json_type").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(is_finite(parse_number("string_val"))).alias("numeric_values"),
        F.max(F.length("string_val")).alias("max_length"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Detect variable additions, removals and type changes since a device's previous active day."""
    daily_types = materialize(_collect_daily_types(records))
    device_window = Window.partitionBy("device_id").orderBy("log_date")
    active_days = (
        daily_types.select("device_id", "log_date")
        .distinct()
        .withColumn("previous_date", F.lag("log_date").over(device_window))
        .withColumn("next_date", F.lead("log_date").over(device_window))
    )
    variable_types = daily_types.where(is_variable("variable_id")).join(
        active_days, ["device_id", "log_date"]
    )

    # Emit each day's types twice: as new_types for that day and old_types for the next active day.
    null_string = F.lit(None).cast("string")
    stacked_types = F.stack(
        F.lit(2),
        *("log_date", "previous_date", null_string, "types"),
        *("next_date", "log_date", "types", null_string),
    ).alias("log_date", "previous_date", "old_types", "new_types")
    old_types = F.col("old_types")
    new_types = F.col("new_types")
    change = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .otherwise("retyped")
    )
    comparison_key = ["device_id", "log_date", "variable_id", "previous_date"]
    return (
        variable_types.select("device_id", "variable_id", stacked_types)
        .dropna(subset=["log_date", "previous_date"])
        .groupBy(*comparison_key)
        .agg(F.max(old_types).alias("old_types"), F.max(new_types).alias("new_types"))
        .where(~old_types.eqNullSafe(new_types))
        .select(*comparison_key, change.alias("change"), old_types, new_types)
    )


def _collect_daily_types(records: DataFrame) -> DataFrame:
    """List JSON types per device, day and key. The device ID key is kept to mark the day as active."""
    messages = parse_messages(records).where(F.col("device_id").isNotNull())
    observed_types = [
        F.when(F.bool_or(F.col("json_type") == name), name) for name in VALUE_TYPES
    ]
    return (
        unpivot_typed_entries(messages)
        .groupBy("device_id", utc_date("log_time").alias("log_date"), "variable_id")
        .agg(F.concat_ws(",", *observed_types).alias("types"))
        .withColumn("types", F.nullif("types", F.lit("")))
    )


def flatten_nested(records: DataFrame) -> DataFrame:
    """Flatten objects and arrays into one reading per leaf, with paths like ``diag.slots[0].id``."""
    nested_entries = unpivot_typed_entries(
        parse_messages(records.where(_may_be_nested()))
    ).where(is_variable("variable_id") & F.col("json_type").isin("object", "array"))
    extract_leaves_udf = F.pandas_udf(
        _extract_leaves_batch, "array<struct<steps: string, leaf: string>>"
    )
    source_columns = ["log_offset", "device_id", "event_time"]
    return nested_entries.select(
        *source_columns, "variable_id", F.inline(extract_leaves_udf("string_val"))
    ).select(
        *source_columns,
        F.concat("variable_id", "steps").alias("path"),
        F.col("leaf").alias("string_val"),
        parse_number("leaf").alias("double_val"),
    )


def _may_be_nested() -> Column:
    """Check for an inner ``[`` or ``{`` to avoid parsing flat messages, which are the majority."""
    payload = F.col("value").cast("string")
    return payload.contains("[") | (F.locate("{", payload, 2) > 0)


def _extract_leaves_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda json_text: list(_iter_leaves(json_text)))


def _iter_leaves(json_text: str) -> Iterator[dict[str, str | None]]:
    """Yield the path and value of each leaf in a nested JSON value.

    This runs in Python because Spark has no recursive expressions and one pass per level costs more.
    Numbers keep Spark's string formatting. Objects load as tuples of pairs to preserve duplicate keys.
    """
    stack = [
        (
            "",
            json.loads(
                json_text, object_pairs_hook=tuple, parse_int=str, parse_float=str
            ),
        )
    ]
    while stack:
        path, node = stack.pop()
        if node and isinstance(node, tuple):
            stack.extend((f"{path}.{key}", child) for key, child in node)
        elif node and isinstance(node, list):
            stack.extend(
                (f"{path}[{index}]", child) for index, child in enumerate(node)
            )
        else:
            yield {
                "steps": _replace_lone_surrogates(path),
                "leaf": _serialize_leaf(node),
            }


def _serialize_leaf(leaf: object) -> str | None:
    if leaf is None:
        return None
    if isinstance(leaf, str):
        return _replace_lone_surrogates(leaf)
    return "{}" if isinstance(leaf, tuple) else json.dumps(leaf)


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON can escape them, but UTF-8 can't encode them."""
    return text.encode(errors="replace").decode()
