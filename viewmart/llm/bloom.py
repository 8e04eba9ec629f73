"""A blocked Bloom filter, built and probed with DataFrame operations.

Each value maps to one cache-line-sized block and sets one bit in each of its words. See Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    expr,
    lit,
    pmod,
    xxhash64,
)

from viewmart.storage.scratch import materialize

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


class BlockedBloomFilter:
    """A Bloom filter over a column's values, capped at ``max_blocks`` blocks of 64 bytes.

    Exceeding its capacity raises the false positive rate, but never causes a false negative.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        bits_per_value: int = 16,
        max_blocks: int = 1 << 20,
    ):
        self._n_blocks = min(
            max(math.ceil(rows.count() * bits_per_value / _BLOCK_BITS), 1), max_blocks
        )
        words = (bit_or(mask).alias(word) for word, mask in self._bits(column).items())
        self._blocks = materialize(
            rows.groupBy(self._block(column).alias("_block")).agg(*words)
        )

    def probe(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true if the ``column`` value may be in the filter."""
        missing_bits = lit(0).cast("bigint")
        for word, mask in self._bits(column).items():
            missing_bits = missing_bits.bitwiseOR(mask.bitwiseAND(bitwise_not(word)))
        return (
            rows.withColumn("_block", self._block(column))
            .join(broadcast(self._blocks), "_block", "left")
            .select(*rows.columns, missing_bits.eqNullSafe(0).alias(output_col))
        )

    def _block(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self._n_blocks))

    @staticmethod
    def _bits(column: str) -> dict[str, Column]:
        """Return a single-bit mask for each word, selected by six bits of a second hash."""
        return {
            word: expr(
                f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * index}) & 63))"
            )
            for index, word in enumerate(_WORD_COLUMNS)
        }
