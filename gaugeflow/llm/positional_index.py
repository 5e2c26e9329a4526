"""A positional inverted index in Parquet, with phrase and proximity search. Uses no Python UDFs.

The index is partitioned by document and each file is clustered by term, so building it needs no
shuffle and a frequent term's postings are spread across all files. A search starts with each
phrase's rarest terms and shuffles the other terms' postings only for the candidate documents.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.batches import document_key
from gaugeflow.llm.screening import KeyLookup
from gaugeflow.operators.sizing import broadcast_if_small, join_lookup
from gaugeflow.sources.scratch import materialize

POSTING_SCHEMA = "term string, number bigint, position int, doc struct<doc_id: bigint, text_hash: bigint>"

# Listing separators individually lets the regex use a lookup table, which is faster than range checks.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

# Files are sorted by term hash bucket because Spark can radix sort a single integer key.
SLOTS = 2**24

# Sentinel term appended to every text. Its posting stores the word count and the document key.
END_OF_TEXT = ""

# Number of rarest terms per phrase whose full posting lists are intersected.
LEADING_TERMS = 2


def extract_terms(text_col: str) -> Column:
    """Tokenize a column into normalized terms: runs of ASCII letters, digits and non-ASCII characters."""
    return F.transform(_extract_raw_words(text_col), _normalize_term)


def _extract_raw_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
    )


def _normalize_term(word: Column) -> Column:
    """Lowercase only A to Z, using the faster ``lower`` for pure ASCII, where it is equivalent."""
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


class PositionalIndex:
    """An index stored in a directory. ``documents`` maps each indexed row's ``number`` to its key."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = spark.read.schema(POSTING_SCHEMA).parquet(path)

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every row into a new directory. Null texts are treated as empty."""
        terms = F.posexplode(F.array_append(_extract_raw_words("text"), END_OF_TEXT))
        row_id = F.monotonically_increasing_id().alias("number")
        rows = documents.select(row_id, document_key().alias("doc"), "text")
        words = rows.select("number", "doc", terms.alias("position", "word"))
        doc_key = F.when(F.col("word") == END_OF_TEXT, F.col("doc")).alias("doc")
        postings = words.select(
            _normalize_term(F.col("word")).alias("term"), "number", "position", doc_key
        )
        bucketed = postings.withColumn("slot", F.pmod(F.hash("term"), F.lit(SLOTS)))
        sorted_postings = bucketed.sortWithinPartitions("slot").drop("slot")
        sorted_postings.write.parquet(path, compression="zstd")
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``number``, ``doc`` (the ``document_key``) and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter(F.col("term") == END_OF_TEXT)
        return sentinels.select(
            "number", "doc", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``number`` and the ``start`` and ``end`` word positions of each match.

        ``phrases`` has a unique ``phrase_id`` and ``terms`` from ``extract_terms``. The terms must
        occur in order, with at most ``slop`` intervening words in total. Only the shortest match
        for each start position is returned; ``end`` is exclusive. An empty phrase matches nothing.
        """
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = materialize(
            phrases.select("phrase_id", F.size("terms").alias("length"), exploded_terms)
        )
        shifts = F.explode(F.sequence(F.lit(0), F.lit(slop))).alias("shift")
        candidate_starts = materialize(
            self._intersect(self._rarest(terms).select("*", shifts))
        )
        return self._confirm(candidate_starts, terms.select("*", shifts))

    def _rarest(self, terms: DataFrame) -> DataFrame:
        """Return each phrase's rarest terms with their ``rank``, skipping phrases with unindexed terms."""
        vocabulary = broadcast_if_small(materialize(terms.select("term").distinct()))
        frequencies = (
            self.postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked = join_lookup(
            terms, frequencies, ["term"], "phrase_id", "left"
        ).withColumns(
            {
                "rank": F.row_number().over(frequency_window),
                "fewest": F.first("count").over(frequency_window),
            }
        )
        is_rarest = (F.col("rank") <= LEADING_TERMS) & F.col("fewest").isNotNull()
        return ranked.filter(is_rarest).drop("count", "fewest")

    def _intersect(self, rarest_terms: DataFrame) -> DataFrame:
        """Find candidate starts by intersecting the rarest terms' offset-adjusted posting lists."""
        term_postings = join_lookup(
            self.postings, rarest_terms, ["term"], spread_by="number"
        )
        start = (F.col("position") - F.col("offset") - F.col("shift")).alias("start")
        num_matched_terms = F.bit_count(F.bit_or(F.expr("shiftleft(1, rank)"))).alias(
            "agreeing"
        )
        match_counts = term_postings.groupBy(
            "phrase_id", "length", "number", start
        ).agg(num_matched_terms)
        all_matched = F.col("agreeing") == F.least("length", F.lit(LEADING_TERMS))
        return match_counts.filter(all_matched & (F.col("start") >= 0)).select(
            "phrase_id", "number", "start"
        )

    def _confirm(self, candidate_starts: DataFrame, terms: DataFrame) -> DataFrame:
        """Verify each candidate start by matching all phrase terms in order with the smallest shift."""
        expected_terms = join_lookup(
            candidate_starts, terms, ["phrase_id"], spread_by="number"
        )
        probes = expected_terms.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("shift")
        )
        candidate_lookup = KeyLookup(
            candidate_starts.select(F.col("number").alias("key")), F.col("number")
        )
        candidate_postings = candidate_lookup.suspects(self.postings).select(
            "number", "position", "term"
        )
        matched_terms = probes.join(
            candidate_postings, ["number", "position", "term"], "left_semi"
        )

        steps = F.sort_array(F.collect_list(F.struct("offset", "shift"))).alias("steps")
        steps_by_start = matched_terms.groupBy(
            "phrase_id", "number", "start", "length"
        ).agg(steps)

        def extend_match(acc: Column, step: Column) -> Column:
            is_next_term = (step.offset == acc.offset + 1) & (step.shift >= acc.shift)
            return F.when(is_next_term, step).otherwise(acc)

        first_step = F.col("steps")[0]
        anchored = steps_by_start.filter(
            (first_step.offset == 0) & (first_step.shift == 0)
        )
        prefix_matches = anchored.withColumn(
            "last", F.aggregate("steps", first_step, extend_match)
        )
        end = F.col("start") + F.col("length") + F.col("last.shift")
        full_matches = prefix_matches.filter(
            F.col("last.offset") == F.col("length") - 1
        )
        return full_matches.select("phrase_id", "number", "start", end.alias("end"))
