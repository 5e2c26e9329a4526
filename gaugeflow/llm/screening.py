"""Join a corpus to a lookup table, using a Bloom filter to avoid shuffling unmatched rows.

The lookup keys are hashed into a blocked Bloom filter: a table of at most ``FILTER_WORDS`` 64-bit
words, which can be broadcast regardless of the number of keys. Only rows that pass the filter enter
the exact join. Above roughly ten million keys the false positive rate climbs, which slows the join
but does not affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**20
BITS_PER_KEY = 3


class KeyLookup:
    """A lookup table with a ``key`` column, joined to input rows on the given key expression.

    The table is read more than once, so it should be materialized.
    """

    def __init__(self, table: DataFrame, key: Column) -> None:
        self.table, self.key = table, key

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return self._screen(df).filter("suspect").select("row.*")

    def matched(self, df: DataFrame) -> DataFrame:
        """Inner join: return matching rows as a ``row`` struct with the lookup columns."""
        return (
            self._screen(df).filter("suspect").drop("suspect").join(self.table, "key")
        )

    def attached(self, df: DataFrame) -> DataFrame:
        """Left join: return every row as a ``row`` struct with the lookup columns or nulls."""
        flagged = self._screen(df)
        joined = flagged.filter("suspect").join(self.table, "key", "left")
        non_candidates = flagged.filter("NOT suspect")
        return joined.unionByName(non_candidates, allowMissingColumns=True).drop(
            "suspect"
        )

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Anti join: return the rows with no match in the lookup table, unchanged."""
        flagged = self._screen(df)
        false_positives = flagged.filter("suspect").join(self.table, "key", "left_anti")
        return (
            flagged.filter("NOT suspect").unionByName(false_positives).select("row.*")
        )

    def _screen(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64("key")
        word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
        bit_positions = (
            F.shiftrightunsigned(key_hash, 58 - 6 * n) % 64 for n in range(BITS_PER_KEY)
        )
        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

        bloom_filter = self.table.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        keyed = df.select(self.key.alias("key"), F.struct("*").alias("row"))
        probed = keyed.withColumn("word", word_index).join(
            F.broadcast(bloom_filter), "word", "left"
        )
        is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) == mask
        return probed.select("key", "row", is_candidate.alias("suspect"))
