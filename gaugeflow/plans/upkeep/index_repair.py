"""Reconcile the daily indexes with the lake after lost or duplicated flushes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import MILLISECOND, Period, floor_time
from gaugeflow.messages.documents import INDEX_PREFIX, readings_to_documents
from gaugeflow.operators.ranking import add_group_row_numbers, repeat_rows
from gaugeflow.operators.sizing import broadcast_if_small
from gaugeflow.readings import has_key
from gaugeflow.schemas import READING_COLUMNS, READING_KEY
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import ROW_LOCATION_COLUMNS, FileListing, ParquetTable

# Columns used to match a lake row to an index document.
IDENTITY_COLUMNS = [*READING_KEY, "string_val"]


def repair_indexes(
    indexes: ParquetTable,
    readings: DataFrame,
    period: Period,
    prefix: str = INDEX_PREFIX,
) -> DataFrame:
    """Match the document count of each reading in the period to its row count in the lake.

    Returns the readings whose counts differed, with the ``action`` taken: 'add', 'trim', or 'keep'
    if the reading exists only in the index. Only indexes with surplus documents are rewritten.
    Added documents get negative IDs, which cannot collide with the index writer's offset-based IDs.
    """
    listing = indexes.contents()
    mismatches = materialize(_find_count_mismatches(readings, listing.read(), period))

    surplus = materialize(_find_surplus_documents(listing, mismatches, period))
    affected = listing.partitions_of(surplus)
    locations = broadcast_if_small(surplus.select(*ROW_LOCATION_COLUMNS))
    retained = affected.read(with_places=True).join(
        locations, ROW_LOCATION_COLUMNS, "left_anti"
    )

    count_diffs = mismatches.withColumn(
        "missing", F.col("lake_copies") - F.col("index_copies")
    )
    min_doc_id = (
        listing.read().filter(F.col("doc_id") < 0).agg(F.min("doc_id")).first()[0] or 0
    )
    missing_docs = readings_to_documents(
        count_diffs.filter(F.col("missing") > 0), prefix, keep=["missing"]
    )
    new_docs = repeat_rows(missing_docs, "missing").withColumn(
        "doc_id", (min_doc_id - 1) - F.monotonically_increasing_id()
    )

    indexes.amend(affected, retained, new_docs)
    return mismatches.drop("double_val")


def _find_surplus_documents(
    listing: FileListing, mismatches: DataFrame, period: Period
) -> DataFrame:
    """Return the row locations of documents in excess of their reading's count in the lake."""
    to_trim = mismatches.filter(F.col("action") == "trim").select(
        _identity_struct(), "lake_copies"
    )
    in_period = listing.read(with_places=True).filter(period.contains("event_time"))
    documents = in_period.select(
        "index_name", *ROW_LOCATION_COLUMNS, _identity_struct()
    )
    duplicates = materialize(documents.join(broadcast_if_small(to_trim), "reading"))
    numbered = add_group_row_numbers(
        duplicates, "reading", ROW_LOCATION_COLUMNS, "copy"
    )
    return numbered.filter(F.col("copy") > F.col("lake_copies")).select(
        "index_name", *ROW_LOCATION_COLUMNS
    )


def _identity_struct() -> Column:
    """Return the identity columns as a null-safe join key: structs compare null fields as equal."""
    return F.struct(*IDENTITY_COLUMNS).alias("reading")


def _find_count_mismatches(
    readings: DataFrame, documents: DataFrame, period: Period
) -> DataFrame:
    def normalize_and_tag(df: DataFrame, in_lake: bool) -> DataFrame:
        return (
            df.filter(has_key() & period.contains("event_time"))
            .withColumn("event_time", floor_time("event_time", MILLISECOND))
            .select(*READING_COLUMNS, F.lit(in_lake).alias("in_lake"))
        )

    lake_count = F.col("lake_copies")
    index_count = F.col("index_copies")
    action = (
        F.when(lake_count > index_count, "add")
        .when(lake_count == 0, "keep")
        .otherwise("trim")
    )
    return (
        normalize_and_tag(readings, True)
        .unionByName(normalize_and_tag(documents, False))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.count_if("in_lake").alias("lake_copies"),
            F.count_if(~F.col("in_lake")).alias("index_copies"),
            F.max(F.when(F.col("in_lake"), F.col("double_val"))).alias("double_val"),
        )
        .filter(lake_count != index_count)
        .withColumn("action", action)
    )
