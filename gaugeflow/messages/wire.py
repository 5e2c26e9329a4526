"""Wire format for readings: one five-field JSON object per record, keyed by device."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import (
    ColumnOrName,
    all_not_null,
    any_of,
    as_column,
    with_columns_evaluated_once,
)
from gaugeflow.functions.json_text import (
    entries,
    entry_shapes,
    last_entry,
    last_entry_is_number,
    may_contain_text,
    payload_text,
)
from gaugeflow.functions.times import parse_time
from gaugeflow.schemas import LOG_POSITION_COLUMNS, READING_COLUMNS

# JSON serialization options: UTC timestamps with millisecond precision, and null fields omitted.
WIRE_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}

# JSON numbers can't represent non-finite doubles, so they are serialized as these strings.
NON_FINITE_TEXTS = ("NaN", "Infinity", "-Infinity")

WIRE_SCHEMA = (
    "device_id string, event_time string, variable_id string, string_val string, "
    "double_val double, unparsed string"
)


def reading_to_json() -> Column:
    """Serialize a row's five reading columns to the wire format."""
    return F.to_json(F.struct(*READING_COLUMNS), WIRE_FORMAT_OPTIONS)


def encode_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode readings as ``key`` and ``value`` bytes. The key preserves per-device ordering."""
    key = F.col("device_id").cast("binary")
    value = reading_to_json().cast("binary")
    return readings.select(*keep, key.alias("key"), value.alias("value"))


def as_text(records: DataFrame) -> DataFrame:
    """Decode published records to human-readable ``message_key`` and ``message_value`` columns."""
    return records.select(
        payload_text("key").alias("message_key"),
        payload_text("value").alias("message_value"),
    )


def with_wire_fields(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Parse a reading's JSON into columns, leaving the timestamp as a string in ``time_text``.

    A regular payload is parsed once, with the declared schema. That can't distinguish a missing
    field from a null, or a numeric string from a number, so the few irregular payloads are also
    parsed into ``entries`` and ``shapes``. All fields are null unless ``is_object`` is true.
    """
    options = {"columnNameOfCorruptRecord": "unparsed"}
    wire_struct = F.col("_wire")
    is_regular = (
        wire_struct["unparsed"].isNull()
        & all_not_null("_wire.device_id", "_wire.variable_id", "_wire.string_val")
        & F.substring("_wire.event_time", 5, 1).eqNullSafe("-")
        & ~F.abs("_wire.double_val").eqNullSafe(math.inf)
    )
    parsed = with_columns_evaluated_once(
        df, _wire=F.from_json(json_col, WIRE_SCHEMA, options)
    )
    parsed = parsed.withColumn("_regular", is_regular)
    irregular_json = F.when(~F.col("_regular"), as_column(json_col))
    parsed = with_columns_evaluated_once(
        parsed, entries=entries(irregular_json), shapes=entry_shapes(irregular_json)
    )

    is_object = F.col("_regular") | F.isnotnull("entries")
    has_number = (
        F.col("_regular")
        | last_entry_is_number("entries", "shapes", "double_val")
        | last_entry("entries", "double_val").isin(*NON_FINITE_TEXTS)
    )
    fields = F.when(is_object, wire_struct)
    return parsed.withColumns(
        {
            "is_object": is_object,
            "device_id": fields["device_id"],
            "time_text": fields["event_time"],
            "variable_id": fields["variable_id"],
            "string_val": fields["string_val"],
            "double_val": F.when(has_number, wire_struct["double_val"]),
        }
    ).drop("_wire", "_regular")


def decode_readings(
    records: DataFrame, keep: Sequence[str] = tuple(LOG_POSITION_COLUMNS)
) -> DataFrame:
    """Decode one reading per record, retaining the ``keep`` columns. Unparseable fields are null."""
    parsed = with_wire_fields(records, F.col("value").cast("string"))
    return with_columns_evaluated_once(
        parsed, event_time=parse_time("time_text")
    ).select(*keep, *READING_COLUMNS)


def decode_variables(records: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Decode readings for ``variables``, prefiltering to avoid parsing payloads that can't match."""
    payload = F.col("value").cast("string")
    candidates = records.filter(
        any_of(may_contain_text(payload, name) for name in variables)
    )
    return decode_readings(candidates).filter(F.col("variable_id").isin(*variables))
