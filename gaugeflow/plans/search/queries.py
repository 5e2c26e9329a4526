"""Searches and exports on a fleet's daily indexes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import DAY, HOUR, Period
from gaugeflow.messages.documents import (
    SEARCH_FIELDS,
    route_records,
    with_search_fields,
)
from gaugeflow.plans.dates import get_as_of_time
from gaugeflow.plans.search import aggregations, bulk, hits
from gaugeflow.sources.deployment import open_fleet
from gaugeflow.sources.scratch import materialize, new_work_folder


def index_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's searchable fields: keywords, a date and a double."""
    typed_docs = with_search_fields(open_fleet(spark, data_dir).index_docs())
    return typed_docs.select("doc_id", "index_name", *SEARCH_FIELDS)


def index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 high CO2 readings from the last 42 hours in this month's indexes."""
    fleet = open_fleet(spark, data_dir)
    now = get_as_of_time(spark)
    return hits.search(
        fleet.index_docs(),
        index_pattern=f"{fleet.index_prefix}-{now - DAY:%Y_%m}_*",
        terms={"variable_id": "co2"},
        ranges={"double_val": (1500, 2500), "event_time": (now - 42 * HOUR, now)},
        limit=500,
    )


def index_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 log messages most relevant to stalled or overloaded fans."""
    documents = open_fleet(spark, data_dir).index_docs()
    return hits.search_text(
        documents, "log", ["fan", "stalled", "überlastet"], limit=100
    )


def index_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate three days of documents into three-hour buckets aligned to UTC+05:30."""
    local_midnight = get_as_of_time(spark) - timedelta(hours=5, minutes=30)
    period = Period(local_midnight - 3 * DAY, local_midnight)
    return aggregations.build_date_histogram(
        open_fleet(spark, data_dir).index_docs(), period, 3 * HOUR
    )


def index_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each keyword field per index."""
    return aggregations.find_top_terms(open_fleet(spark, data_dir).index_docs())


def index_unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document fields that are not defined in the index template."""
    return aggregations.find_unmapped_fields(open_fleet(spark, data_dir).index_docs())


def index_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents, at most 100 per bulk request body, and return the lines written."""
    target = bulk.bulk_table(spark, new_work_folder(spark, "bulk"))
    bulk.export_bodies(open_fleet(spark, data_dir).index_docs(), target)
    return bulk.unpack_bodies(target.read())


def bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bulk index requests for the valid records in the readings log without sending them."""
    routed = route_records(open_fleet(spark, data_dir).reading_messages())
    valid_docs = routed.filter(F.col("reason").isNull()).select(
        "doc_id", "index_name", "document"
    )
    bodies = bulk.pack_bodies(materialize(valid_docs))
    return bodies.select("batch_id", F.size("doc_ids").alias("documents"), "body")
