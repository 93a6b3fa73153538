"""A blocked Bloom filter built and probed in Spark SQL (Putze, Sanders and Singler 2007).

Each key hashes to one 64-byte block (a cache line) and sets one bit in each of its eight words.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.columns import let
from reelmine.plans.scratch import materialize, row_count
from reelmine.settings import IntSetting

#: Maximum filter size in bytes. Beyond it, additional keys only raise the false positive rate.
BLOOM_BYTES = IntSetting("spark.reelmine.bloomBytes", 32 << 20)

#: A membership test that may return false positives but never false negatives.
Probe = Callable[[Column], Column]

_WORDS, _BLOCK_BYTES = 8, 64
# Gives a false positive rate of about 0.1%.
_BYTES_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as a table with a single ``bits`` value.

    The value is sent to every task, so its size is capped.
    """

    table: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a filter from the strings in the ``key`` column."""
        n_bytes = min(_BYTES_PER_KEY * row_count(keys), BLOOM_BYTES.of(keys))
        n_blocks = max(1, math.ceil(n_bytes / _BLOCK_BYTES))
        word_exprs = (
            f"lpad(hex(bit_or(shiftleft(1L, int(shiftright(picks, {6 * word}) & 63)))), 16, '0')"
            for word in range(_WORDS)
        )
        populated_blocks = (
            keys.select(*_hash_to_block_bits(F.col("key"), n_blocks))
            .groupBy("block")
            .agg(F.expr(f"unhex(concat({', '.join(word_exprs)})) AS bits"))
        )
        blocks = (
            keys.sparkSession.range(n_blocks)
            .toDF("block")
            .join(populated_blocks, "block", "left")
        )
        concat_expr = f"listagg(nvl(bits, X'{'00' * _BLOCK_BYTES}')) WITHIN GROUP (ORDER BY block)"
        return cls(materialize(blocks.selectExpr(f"{concat_expr} AS bits")), n_blocks)

    def with_column(
        self, df: DataFrame, name: str, build_expr: Callable[[Probe], Column]
    ) -> DataFrame:
        """Add a column that can probe the filter any number of times, even in array functions.

        The bits come from a scalar subquery because Spark would repeatedly stringify and hash a
        literal during planning. Higher-order array functions cannot reference a subquery, so it is
        first added as a column. Spark inlines that column rather than copying it per row, provided
        no other expression is collapsed into its projection. The ``inline`` generator acts as an
        optimizer barrier to guarantee this.
        """
        barrier_df = df.select(F.inline(F.array(F.struct("*"))))
        result_col = let(
            F.col(name), lambda bits: build_expr(partial(self._may_hold, bits))
        )
        return barrier_df.withColumn(name, self.table.scalar()).withColumn(
            name, result_col
        )

    def _may_hold(self, bits: Column, key: Column) -> Column:
        def is_bit_set(hashes: Column, word: Column) -> Column:
            bit = (
                F.call_function("shiftright", hashes.picks, 6 * word)
                .bitwiseAND(63)
                .cast("int")
            )
            byte_position = (
                hashes.block * _BLOCK_BYTES + 8 * word + 8 - F.shiftright(bit, 3)
            )
            byte = F.conv(F.hex(F.substring(bits, byte_position, 1)), 16, 10)
            return F.getbit(byte.cast("int"), bit.bitwiseAND(7)) == 1

        word_indices = F.lit(list(range(_WORDS)))
        return let(
            F.struct(*_hash_to_block_bits(key, self.n_blocks)),
            lambda hashes: F.forall(
                word_indices, lambda word: is_bit_set(hashes, word)
            ),
        )


def _hash_to_block_bits(key: Column, n_blocks: int) -> list[Column]:
    """Hash a key to its ``block`` index and ``picks``, which holds a 6-bit offset for each word."""
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
    return [block.alias("block"), F.xxhash64(key, F.lit("picks")).alias("picks")]
