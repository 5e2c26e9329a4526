"""Aggregations for search dashboards: date histograms, facets and field lists."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import with_columns_evaluated_once
from gaugeflow.functions.json_text import entries, entry_shapes, json_type
from gaugeflow.functions.times import EPOCH, Period, floor_time, shift_time
from gaugeflow.messages.documents import with_search_fields
from gaugeflow.operators.ranking import top_per_group
from gaugeflow.schemas import READING_COLUMNS

# Maps each keyword field to the typed column that holds its searchable term.
KEYWORD_FIELDS = {
    "device_id": "device_id",
    "variable_id": "variable_id",
    "string_val": "string_term",
}


def build_date_histogram(
    documents: DataFrame, period: Period, interval: timedelta
) -> DataFrame:
    """Compute the count, mean and running count per variable and bucket, including empty buckets.

    Buckets are aligned to the start of the period. Pass its bounds in the viewer's time zone to
    align them with local days.
    """
    offset = period.start - EPOCH
    bucket_start = shift_time(
        floor_time(shift_time("event_time", -offset), interval), offset
    )
    populated_buckets = (
        with_search_fields(documents)
        .filter(F.col("variable_id").isNotNull() & period.contains("event_time"))
        .groupBy("variable_id", bucket_start.alias("bucket_start"))
        .agg(
            F.struct(
                F.count("*").alias("docs"), F.avg("double_val").alias("mean")
            ).alias("stats")
        )
        .groupBy("variable_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket_start", "stats"))).alias(
                "filled"
            )
        )
    )
    stats = F.try_element_at("filled", "bucket_start")
    running_window = Window.partitionBy("variable_id").orderBy("bucket_start")
    return (
        populated_buckets.withColumn("bucket_start", F.explode(period.steps(interval)))
        .select(
            "variable_id",
            "bucket_start",
            F.coalesce(stats["docs"], F.lit(0)).alias("doc_count"),
            stats["mean"].alias("mean_value"),
        )
        .withColumn("running_count", F.sum("doc_count").over(running_window))
    )


def find_top_terms(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent terms per index and keyword field, and count the other documents."""
    facet_key = ["index_name", "field_name"]
    terms = F.map_from_arrays(
        F.lit(list(KEYWORD_FIELDS)), F.array(*KEYWORD_FIELDS.values())
    )
    counts = (
        with_search_fields(documents)
        .select("index_name", F.explode(terms).alias("field_name", "term"))
        .dropna()
        .groupBy(*facet_key, "term")
        .agg(F.count("*").alias("doc_count"))
    )
    totals = counts.groupBy(*facet_key).agg(F.sum("doc_count").alias("total"))
    top_terms = top_per_group(
        counts, facet_key, [F.desc("doc_count"), "term"], top_n, "term_rank"
    )
    other_docs = F.col("total") - F.sum("doc_count").over(
        Window.partitionBy(*facet_key)
    )
    return top_terms.join(totals, facet_key).select(
        *facet_key, "term_rank", "term", "doc_count", other_docs.alias("other_docs")
    )


def find_unmapped_fields(documents: DataFrame) -> DataFrame:
    """Count fields outside the five-column reading schema, per index and JSON type.

    A search cluster infers an unmapped field's type from its first value and may reject entire
    documents on a type conflict. Only documents with unmapped fields are parsed again for types.
    """
    with_keys = with_columns_evaluated_once(
        documents, keys=F.map_keys(entries("document"))
    )
    with_extra_fields = with_keys.filter(
        F.size(F.array_except("keys", F.lit(READING_COLUMNS))) > 0
    )
    fields = F.inline(F.arrays_zip("keys", entry_shapes("document"))).alias(
        "field_name", "shape"
    )
    return (
        with_extra_fields.select("index_name", fields)
        .filter(~F.col("field_name").isin(READING_COLUMNS))
        .groupBy("index_name", "field_name", json_type("shape").alias("json_type"))
        .agg(F.count("*").alias("occurrences"))
    )
