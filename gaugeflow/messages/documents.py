"""Search documents: readings as unchanged JSON, validated, routed to a daily index and typed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.columns import ColumnOrName, with_columns_evaluated_once
from gaugeflow.functions.json_text import last_entry_is_number, payload_text
from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.functions.times import MILLISECOND, floor_time, parse_time
from gaugeflow.messages.wire import reading_to_json, with_wire_fields

# Default prefix for daily index names. Deployments can override it.
INDEX_PREFIX = "iot-data"

# The keys that a document must have. An explicit null counts as present.
REQUIRED_KEYS = ("device_id", "event_time", "variable_id")

# Search term indexed for an explicit null in string_val.
NULL_TERM = "null"

# Maximum milliseconds from the epoch before a timestamp overflows.
MAX_EPOCH_MILLIS = 2**63 // 1000

SEARCH_FIELDS = ["device_id", "event_time", "variable_id", "string_term", "double_val"]
STORED_FIELDS = [*SEARCH_FIELDS, "string_val"]


def daily_index_name(prefix: str, time_text: ColumnOrName) -> Column:
    """Build ``<prefix>-YYYY_MM_DD`` from a valid timestamp string, ignoring its UTC offset."""
    return F.concat(
        F.lit(f"{prefix}-"), F.translate(F.substring(time_text, 1, 10), "-", "_")
    )


def has_search_fields(documents: DataFrame) -> bool:
    return set(SEARCH_FIELDS) <= set(documents.columns)


def with_search_fields(documents: DataFrame) -> DataFrame:
    """Add the typed search fields parsed from ``document``, unless the columns already exist.

    Ids are untokenized keywords. ``event_time`` is parsed from a timestamp string or epoch
    milliseconds and truncated to milliseconds. ``double_val`` is finite or null. ``string_term``
    is ``string_val``, or ``NULL_TERM`` if the document has an explicit null.
    """
    if has_search_fields(documents):
        return documents
    return _parse_search_fields(documents).select(*documents.columns, *STORED_FIELDS)


def route_records(records: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Validate the records of the readings log and route the valid ones to a daily index.

    Adds ``reason``, the first of 'malformed', 'missing_field' and 'bad_time' that applies. A record
    with a null reason is a valid document, with ``doc_id``, ``index_name`` and its search fields.
    """
    documents = records.withColumns(
        {"doc_id": F.col("log_offset"), "document": payload_text("value")}
    )
    missing_keys = F.array_except(F.lit(list(REQUIRED_KEYS)), F.map_keys("entries"))
    reject_reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.size(missing_keys) > 0, "missing_field")
        .when(F.col("written_time").isNull(), "bad_time")
    )
    index_name = F.when(F.col("reason").isNull(), daily_index_name(prefix, "time_text"))
    return with_columns_evaluated_once(
        _parse_search_fields(documents), reason=reject_reason
    ).select(
        *documents.columns,
        "reason",
        "time_text",
        index_name.alias("index_name"),
        *STORED_FIELDS,
    )


def readings_to_documents(
    readings: DataFrame, prefix: str = INDEX_PREFIX, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert readings to the documents that the indexer would produce, without ``doc_id``."""
    parsed = _parse_search_fields(
        readings.select(*keep, reading_to_json().alias("document"))
    )
    index_name = daily_index_name(prefix, "time_text").alias("index_name")
    return parsed.select(*keep, index_name, "document", *STORED_FIELDS)


def _parse_search_fields(documents: DataFrame) -> DataFrame:
    parsed = with_wire_fields(documents, "document")
    is_number = last_entry_is_number("entries", "shapes", "event_time")
    millis = F.when(is_number, F.col("time_text").try_cast("bigint"))
    in_range = millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    epoch_time = F.when(in_range, F.timestamp_millis(millis))
    explicit_null = F.when(F.map_contains_key("entries", "string_val"), NULL_TERM)
    with_times = with_columns_evaluated_once(
        parsed, written_time=parse_time("time_text"), epoch_time=epoch_time
    )
    return with_times.withColumns(
        {
            "event_time": F.coalesce(
                floor_time("written_time", MILLISECOND), "epoch_time"
            ),
            "string_term": F.coalesce("string_val", explicit_null),
            "double_val": finite_or_null("double_val"),
        }
    )
