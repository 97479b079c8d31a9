"""Pre-filter a table without shuffling it, using a key set that is too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.storage.workspace import materialize

_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter stored as a broadcast table of at most ``size`` 64-bit words.

    There are no false negatives, and rows with the same key always get the same result. The false positive rate
    is about 0.1% at two keys per word, and 6% at ten.
    """

    def __init__(self, keys_df: DataFrame, key: Sequence[str], size: int):
        # Cast to the key types, because equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(keys_df.schema[name].dataType) for name in key)
        )
        bit_positions = (
            F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
            for i in range(_BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", F.expr("1L"), position.cast("int"))
            for position in bit_positions
        )
        self._word = F.pmod(key_hash, F.lit(size))
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(F.broadcast(self._words), self._is_set(), "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return df.join(F.broadcast(self._words), self._is_set(), "left_anti")

    def _is_set(self) -> Column:
        return (self._word == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(self._bits) == 0
        )
