"""Anti joins that exclude keys from a large table without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.lookups import BROADCAST_ROWS, BROADCAST_SETTING
from hearthstat.sources.scratch import stage

# The Bloom filter is a table of 64-bit words, and each key sets a few bits in one of them.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MOST_WORDS = 2**20


@dataclass(frozen=True)
class KeyBloomFilter:
    """A bounded-size Bloom filter that splits a DataFrame in two without a shuffle.

    It has no false negatives, and its few false positives are the same for every DataFrame.
    """

    keys: Sequence[str]
    words: int
    table: DataFrame

    @classmethod
    def of(
        cls, keys_df: DataFrame, keys: Sequence[str], key_count: int
    ) -> KeyBloomFilter:
        """Eagerly build the filter from ``keys_df``, which has ``key_count`` rows."""
        num_words = min(_MOST_WORDS, 1 << (key_count // _KEYS_PER_WORD).bit_length())
        by_word = _with_bloom_bits(keys_df, keys, num_words).groupBy("_word")
        return cls(keys, num_words, stage(by_word.agg(F.bit_or("_bits").alias("_set"))))

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._select(df, matching=True)

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._select(df, matching=False)

    def _select(self, df: DataFrame, matching: bool) -> DataFrame:
        hashed = _with_bloom_bits(df, self.keys, self.words)
        probed = hashed.join(F.broadcast(self.table), "_word", "left")
        matches = F.col("_set").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
        return probed.where(matches if matching else ~matches).drop(
            "_word", "_bits", "_set"
        )


def anti_join_keys(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str], reread: bool = False
) -> DataFrame:
    """Anti join ``df`` with ``exclusions``, a stored table whose ``keys`` have the same types.

    A small exclusion table is broadcast. For a large one, a bounded-size Bloom filter is
    broadcast instead, and only its possible matches are shuffled and joined. A saturated filter
    shuffles more rows, but the result is still exact. Set ``reread`` to stage the output of that
    join when the result will be read several times.
    """
    keys = list(keys)
    exclusions = exclusions.select(*keys)
    key_count = exclusions.count()
    if key_count <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(exclusions), keys, "anti")

    bloom = KeyBloomFilter.of(exclusions, keys, key_count)
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    joined = bloom.matched(df).join(
        exclusions.withColumn("_listed", F.lit(True)), keys, "left"
    )
    false_positives = joined.where(F.col("_listed").isNull()).drop("_listed")
    return (stage(false_positives) if reread else false_positives).unionByName(
        bloom.cleared(df)
    )


def _with_bloom_bits(df: DataFrame, keys: Sequence[str], num_words: int) -> DataFrame:
    """Add each key's ``_word`` index and ``_bits`` mask. ``num_words`` must be a power of two."""
    offsets = (
        F.shiftright("_hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    bloom_cols = {
        "_word": F.shiftright("_hash", 32).bitwiseAND(num_words - 1),
        "_bits": reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
    }
    return (
        df.withColumn("_hash", F.xxhash64(*keys)).withColumns(bloom_cols).drop("_hash")
    )
