"""Blocked Bloom filters as small tables, built and probed with DataFrame functions alone.

A filter is a table of 64-bit blocks. The hash of a value picks one block and a
few bits in it, so a probe is one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES_PER_BLOCK = 4
BITS_PER_VALUE = 4
MOST_BLOCKS = 1 << 20


def block_count(values: int) -> int:
    """Blocks for so many values. The limit keeps a filter under 16 MB; a fuller one only lets more through."""
    return min(MOST_BLOCKS, max(1, values // VALUES_PER_BLOCK))


def bloom_place(value: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a value and the bits it sets there."""
    bits, one = F.xxhash64(value, F.lit("bits")), F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.pmod(F.shiftrightunsigned(bits, 6 * i), F.lit(64)).cast("int"))
             for i in range(BITS_PER_VALUE)]
    return F.pmod(F.xxhash64(value), F.lit(blocks)), reduce(lambda a, b: a.bitwiseOR(b), masks)


def bloom_blocks(values: DataFrame, column: str, blocks: int) -> DataFrame:
    """Filter of a column: (_block, _bits), empty blocks left out."""
    block, bits = bloom_place(F.col(column), blocks)
    return values.select(block.alias("_block"), bits.alias("_own")).groupBy("_block").agg(F.bit_or("_own").alias("_bits"))


def probably_in(rows: DataFrame, column: str, values: DataFrame, value: str) -> DataFrame:
    """Rows whose ``column`` may occur among ``values``; none that does is lost, a few others may remain."""
    blocks = block_count(values.count())
    block, own = bloom_place(F.col(column), blocks)
    return (rows.withColumn("_block", block).withColumn("_own", own)
            .join(F.broadcast(bloom_blocks(values, value, blocks)), "_block")
            .where(F.col("_bits").bitwiseAND(F.col("_own")) == F.col("_own")).drop("_block", "_bits", "_own"))
