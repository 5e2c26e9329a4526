"""Detect benchmark contamination in training documents by phrase search over a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.batches import document_key
from gaugeflow.llm.positional_index import PositionalIndex, extract_terms
from gaugeflow.llm.screening import KeyLookup
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.sources.scratch import materialize, temporary_folder

CONTAMINATION_THRESHOLD_PERCENT = 13  # Default n-gram size in words, not a percentage.
CONTAMINATED_PERCENT = 5


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = CONTAMINATION_THRESHOLD_PERCENT,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of the documents and run ``measure_index_contamination`` on it."""
    with temporary_folder(documents.sparkSession, "postings") as temp_dir:
        index = PositionalIndex.build(documents, f"{temp_dir}/index")
        return materialize(
            measure_index_contamination(
                index, benchmark, ngram_size, threshold_percent, slop
            )
        )


def measure_index_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = CONTAMINATION_THRESHOLD_PERCENT,
    threshold_percent: int = CONTAMINATED_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark items (``item_id``, ``text``).

    Items are split into n-grams of ``ngram_size`` words; shorter items are used whole. A word is a
    hit if it falls within an n-gram match, which may contain up to ``slop`` extra words. Each row
    has ``doc`` (with ``doc_id``), ``n_words``, ``n_hit``, the ``spans`` of hit word positions, the
    sorted ``item_ids`` as strings, and a ``contaminated`` flag. The flag is set when there is at
    least one hit and hits make up at least ``threshold_percent`` of the words.

    Null and empty texts have no words in either table. Duplicate rows get identical results, and
    rows with a null or shared ID are evaluated on their own text. Items with a null ID produce hits
    but are omitted from ``item_ids``; shared item IDs are listed once. Texts are indexed without
    truncation. An empty corpus produces no rows, an empty benchmark produces no hits, and extra
    columns are ignored.
    """
    ngrams = materialize(_build_benchmark_windows(benchmark, ngram_size))
    unique_ngrams = ngrams.select("terms").distinct()
    phrases = materialize(
        unique_ngrams.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = materialize(index.search(phrases, slop))

    phrase_items = ngrams.join(phrases, "terms").select("phrase_id", "item_id")
    item_matches = join_lookup(matches, phrase_items, ["phrase_id"], spread_by="number")
    items = item_matches.groupBy("number").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    joined = index.documents().join(
        _compute_coverage(matches).join(items, "number"), "number", "left"
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = CONTAMINATION_THRESHOLD_PERCENT,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``measure_index_contamination``, preserving all columns.

    Null and empty texts are kept, and duplicates are kept or dropped together. Empty input produces
    no rows.
    """
    report = measure_contamination(documents, benchmark, ngram_size, threshold_percent)
    contaminated_keys = report.filter("contaminated").select(F.col("doc").alias("key"))
    return KeyLookup(contaminated_keys, document_key()).unmatched(documents)


def _build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms("text").alias("words")
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    exploded = items.select("*", F.explode(start_positions).alias("first"))
    ngrams = exploded.select(
        "item_id", F.slice("words", "first", ngram_size).alias("terms")
    )
    return ngrams.filter(F.size("terms") > 0).distinct()


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into ``spans`` and count the words they cover."""
    window = Window.partitionBy("number").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    with_span_id = matches.withColumn("opens", is_new_span).withColumn(
        "span", F.sum("opens").over(window)
    )
    span_bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    spans = with_span_id.groupBy("number", "span").agg(*span_bounds)
    return spans.groupBy("number").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
