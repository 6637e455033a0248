"""Blocked Bloom filters as small tables, built and probed with column functions.

A key sets one bit in each of the four words of a single block, so a probe
needs one row.  The number of blocks is stated or taken from the number of
keys up to a limit, which bounds the size of the table that is broadcast.  More
keys than it was meant for only let more rows pass; whoever probes it confirms
what passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4
BLOCKS = 1 << 15  # 32 bytes each
MOST_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 16  # about one in 400 other keys passes


def blocks_for(n_keys: int) -> int:
    """Blocks that ``n_keys`` need, at most MOST_BLOCKS."""
    return min(MOST_BLOCKS, max(1, -(-n_keys // KEYS_PER_BLOCK)))


def _bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a 64-bit key, and its bit in each word."""
    place = F.xxhash64(key, F.lit("bit"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, 6 * k).bitwiseAND(63).cast("int")) for k in range(WORDS)]
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)), bits


def build_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """Filter over column ``key`` (long) of ``keys``: at most one row for each block."""
    block, bits = _bits(F.col(key), blocks)
    return keys.select(block.alias("block"), *(bit.alias(f"w{k}") for k, bit in enumerate(bits))).groupBy("block").agg(
        *(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)))


def probe(table: DataFrame, key: Column, keys: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """Add ``flag``: False where ``key`` isn't among the keys of filter ``keys`` (of ``blocks``), True where it may be."""
    block, bits = _bits(key, blocks)
    inside = F.lit(True)
    for k, bit in enumerate(bits):
        inside = inside & (F.col(f"_filter.w{k}").bitwiseAND(bit) != 0)
    probed = table.withColumn("_block", block)
    joined = probed.join(F.broadcast(keys).alias("_filter"), F.col("_block") == F.col("_filter.block"), "left")
    return joined.select(*(probed[name] for name in table.columns), F.coalesce(inside, F.lit(False)).alias(flag))


#: Tells documents apart even where ids repeat.
DOCUMENT = ("doc_id", "text_id")


def document_key() -> list[Column]:
    """The columns of DOCUMENT, made from doc_id and text."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id")]


def join_few(docs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of ``facts`` (one row for a DOCUMENT) to ``docs``, NULL for all others.

    Documents that surely have no such row aren't shuffled.
    """
    facts = facts.select(*DOCUMENT, column)
    keys = build_filter(facts.select(F.xxhash64(*DOCUMENT).alias("key")), "key")
    probed = probe(docs, F.xxhash64(*DOCUMENT), keys, "maybe")
    other = facts.select(F.col("doc_id").alias("d"), F.col("text_id").alias("t"), column)
    found = probed.where("maybe").join(other, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_id") == F.col("t")), "left")
    rest = probed.where("not maybe").withColumn(column, F.lit(None).cast(facts.schema[column].dataType))
    return found.drop("d", "t", "maybe").unionByName(rest.drop("maybe"))
