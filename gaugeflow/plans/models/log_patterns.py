"""Mine log patterns from devices' free-text values and flag the new or rare ones.

Each line of text is reduced to a pattern. Numbers and hexadecimal ids are masked with a regex, and
the other variable parts are inferred from the data. A *slot* is a position at which otherwise
identical lines have many distinct tokens:

- If many of a slot's tokens are infrequent, they are parameters like user names and become wildcards.
- Common tokens in slots are interchangeable, like the component and the event in ``fan stalled``.
  Recurring lines keep them. In other lines they also become wildcards, so that an unusual
  combination of known tokens doesn't raise a false alarm.

Patterns that remain new or rare therefore contain tokens or phrasing unusual for the fleet.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import timestamp_literal
from gaugeflow.operators.sizing import join_lookup
from gaugeflow.sources.scratch import materialize

NUMBER_PLACEHOLDER = "<n>"
WILDCARD = "<*>"
NUMBER_OR_ID_PATTERN = (
    r"\b0x[0-9a-f]+\b|\b(?=[a-f]*\d)[0-9a-f]{8,}(?:-[0-9a-f]{4,})*+\b|\d+(?:[.:]\d+)*+"
)

# Matches whitespace-separated words, or text in a script written without spaces. Excludes numbers,
# nested JSON and single keywords.
FREE_TEXT_PATTERN = (
    r'^(?!\{"|\[[-\d"\[{][^ ]*\]\z)\s*'
    r"(?:\S+\s+\S|\S*?[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{4})"
)

# A variable with at least this share of free text is a log, so its single keywords count as lines.
LOG_SHARE = 0.3

# Trailing punctuation is tokenized separately, so that it doesn't create variants of the same word.
PUNCTUATION_PATTERN = r"[,;:.!?](?= |\z)"

LINE_KEY = ["variable_id", "line"]
SLOT_KEY = ["context", "place"]


def discover_patterns(
    readings: DataFrame,
    new_since: datetime,
    rare_share: float = 0.0001,
    recurring_share: float = 0.002,
    min_variants: int = 5,
    min_token_support: int = 10,
) -> DataFrame:
    """Return one row per variable and ``pattern``, with counts, an example and flags for operators.

    A pattern ``is_new`` if it wasn't seen before ``new_since``. It ``is_rare`` if it occurred once,
    or makes up at most ``rare_share`` of the variable's lines. ``variants`` counts the distinct
    lines that map to it, and ``new_variants`` counts the new ones among them.

    A line is recurring if it makes up at least ``recurring_share`` of the variable's lines. A slot
    has at least ``min_variants`` distinct tokens, and a token is common if it occurs in at least
    ``min_token_support`` distinct lines.
    """
    device_line_stats = materialize(
        _extract_masked_lines(readings)
        .groupBy(*LINE_KEY, "device_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
    totals = device_line_stats.groupBy("variable_id").agg(
        F.sum("occurrences").alias("lines")
    )
    share = F.col("occurrences") / F.col("lines")
    is_new = F.coalesce(
        F.col("first_seen") >= timestamp_literal(new_since), F.lit(False)
    )
    distinct_lines = device_line_stats.groupBy(*LINE_KEY).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
    )
    flagged_lines = join_lookup(distinct_lines, totals, ["variable_id"], "line").select(
        *LINE_KEY, is_new.alias("is_new"), (share >= recurring_share).alias("recurs")
    )
    templates = _with_pattern(flagged_lines, min_variants, min_token_support)
    patterns = (
        join_lookup(device_line_stats, templates, LINE_KEY, "device_id")
        .groupBy("variable_id", "pattern")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("line").alias("variants"),
            F.count_distinct(F.when(F.col("is_new"), F.col("line"))).alias(
                "new_variants"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
    return join_lookup(patterns, totals, ["variable_id"], "pattern").select(
        *patterns.columns,
        share.alias("share"),
        is_new.alias("is_new"),
        ((F.col("occurrences") == 1) | (share <= rare_share)).alias("is_rare"),
    )


def _extract_masked_lines(readings: DataFrame) -> DataFrame:
    """Extract masked lines from all values of log variables and from free text in other variables."""
    is_text = F.col("double_val").isNull() & F.col("string_val").rlike(
        FREE_TEXT_PATTERN
    )
    values = readings.dropna(subset=["variable_id", "string_val"])
    text_shares = values.groupBy("variable_id").agg(
        F.avg(is_text.cast("int")).alias("text_share")
    )
    log_variables = text_shares.filter(F.col("text_share") >= LOG_SHARE)
    masked = F.regexp_replace(
        F.lower("example"), NUMBER_OR_ID_PATTERN, NUMBER_PLACEHOLDER
    )
    return (
        join_lookup(values, log_variables, ["variable_id"], "event_time", "left")
        .filter(F.col("text_share").isNotNull() | is_text)
        .withColumn("example", F.explode(F.split("string_val", r"\R")))
        .withColumn("line", F.trim(F.regexp_replace(masked, r"\s+", " ")))
        .filter(F.col("line") != "")
    )


def _with_pattern(
    lines: DataFrame, min_variants: int, min_token_support: int
) -> DataFrame:
    """Add the ``pattern`` of each distinct line.

    A position's context is the line without the token at that position. XORing the token's hash out
    of the line's hash gives the context hash in constant time, regardless of line length.
    """
    tokens = F.split(F.regexp_replace("line", PUNCTUATION_PATTERN, " $0"), " ")
    token_hashes = F.transform(
        tokens, lambda token, position: F.xxhash64(token, position)
    )
    line_hash = F.aggregate(
        token_hashes, F.xxhash64("variable_id"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed_lines = lines.withColumn("line_hash", line_hash)
    token_positions = hashed_lines.select(
        "line_hash", "is_new", "recurs", F.posexplode(tokens).alias("place", "word")
    ).withColumn("context", F.col("line_hash").bitwiseXOR(F.xxhash64("word", "place")))

    wildcards = (
        _find_wildcard_positions(token_positions, min_variants, min_token_support)
        .groupBy("line_hash")
        .agg(F.collect_list("place").alias("wildcards"))
    )
    pattern_tokens = F.transform(
        tokens,
        lambda token, position: F.when(
            F.array_contains("wildcards", position), WILDCARD
        ).otherwise(token),
    )
    pattern = F.regexp_replace(
        F.array_join(pattern_tokens, " "), f" ({PUNCTUATION_PATTERN})", "$1"
    )
    with_wildcards = hashed_lines.join(wildcards, "line_hash", "left")
    return with_wildcards.select(*lines.columns, pattern.alias("pattern"))


def _find_wildcard_positions(
    token_positions: DataFrame, min_variants: int, min_token_support: int
) -> DataFrame:
    """Find the positions of parameters, and of interchangeable tokens in non-recurring lines."""
    vocabulary = token_positions.groupBy("word").agg(
        (F.count_distinct("line_hash") < min_token_support).alias("is_seldom"),
        F.bool_and("is_new").alias("is_new_word"),
    )
    flagged_tokens = materialize(
        join_lookup(token_positions, vocabulary, ["word"], "line_hash")
    )
    slots = (
        flagged_tokens.groupBy(*SLOT_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.count_if("is_seldom").alias("seldom_variants"),
        )
        .filter(F.col("variants") >= min_variants)
    )
    slot_tokens = join_lookup(flagged_tokens, slots, SLOT_KEY, "line_hash")
    parameters = slot_tokens.filter(
        F.col("is_seldom") & (F.col("seldom_variants") >= min_variants)
    )
    known_tokens = (
        slot_tokens.filter(~F.col("is_seldom") & ~F.col("is_new_word"))
        .select("word")
        .distinct()
    )
    interchangeable = join_lookup(
        flagged_tokens.filter(~F.col("recurs")), known_tokens, ["word"], "line_hash"
    )
    return parameters.select("line_hash", "place").union(
        interchangeable.select("line_hash", "place")
    )
