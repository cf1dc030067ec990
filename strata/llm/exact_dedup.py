"""Exact deduplication by two-pass Bloom filtering.

The first pass counts how often each filter bit is hit and keeps the bits hit
more than once. The second pass tests every row against them: a row with a bit
that nobody else hit has a text of its own and passes straight through, and
only the remaining rows are shuffled and compared by their SHA-256.

Texts are equal when they agree after deleting all white space. Of equal texts
the longest original stays, then the smallest ``doc_id`` (NULL after all
others); of rows that agree in both, one stays. NULL counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import SPACE_CLASS, free_name, nulls_last, settled

#: Bits of one filter block, the size of Spark's bitmap aggregates.
BLOCK_BITS = 32768
#: Bits that each text sets within its block.
BITS_PER_TEXT = 3


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", "")


def filter_blocks(rows: int, bits_per_row: int = 16, max_blocks: int = 32768) -> int:
    """Blocks for so many rows. ``max_blocks`` bounds the filter to 128 MB: a fuller
    filter lets more rows through to the comparison, which stays exact."""
    return max(1, min(max_blocks, -(-rows * bits_per_row // BLOCK_BITS)))


def _block(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int")


def _bits(digest: Column) -> Column:
    """Positions within the block, independent of the choice of block."""
    return F.array_distinct(
        F.array(*[F.pmod(F.xxhash64(digest, F.lit(n)), F.lit(BLOCK_BITS)) for n in range(BITS_PER_TEXT)])
    )


def repeated_bits(digests: DataFrame, column: str, blocks: int) -> DataFrame:
    """First pass: for each block a bitmap of the bits that more than one row hits.

    At most ``blocks`` rows of 4 KB.
    """
    hits = digests.select(_block(F.col(column), blocks).alias("block"), F.explode(_bits(F.col(column))).alias("bit"))
    again = hits.groupBy("block", "bit").count().where("count > 1")
    return again.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << n) for n in range(8)]), (bit % 8).cast("int") + 1)) != 0


def maybe_repeated(frame: DataFrame, column: str, flag: str) -> DataFrame:
    """Second pass: adds ``flag``, true where another row may share the digest.

    Every truly repeated digest is flagged. No row is shuffled for it: the filter
    is broadcast, with the size bound of ``filter_blocks``.
    """
    blocks = filter_blocks(frame.count())
    bitmaps = repeated_bits(frame, column, blocks)
    block, bitmap = free_name(frame, "filter_block"), free_name(frame, "filter_bitmap")
    renamed = bitmaps.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap))
    tested = frame.withColumn(block, _block(F.col(column), blocks)).join(F.broadcast(renamed), block, "left")
    hit = F.forall(_bits(F.col(column)), lambda bit: _is_set(F.col(bitmap), bit))
    return tested.withColumn(flag, F.coalesce(hit, F.lit(False))).drop(block, bitmap)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = settled(
        documents.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("length"),
            F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    tested = maybe_repeated(digests, "text_sha256", "maybe")
    alone = tested.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    rest = tested.where("maybe")
    order = F.struct(-F.col("length"), nulls_last(F.col("doc_id")), F.col("row"), F.col("doc_id").alias("keep_id"))
    groups = settled(rest.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    groups = groups.select(
        F.col("text_sha256").alias("sha"), F.col("first.keep_id"), F.col("first.row").alias("keep_row"), "group_size"
    )
    compared = rest.join(groups, F.col("text_sha256") == F.col("sha")).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(compared)


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Groups are reduced before the shuffle, so a text that a third of all rows
    share costs one row per task.
    """
    sha, flag = free_name(documents, "text_sha256"), free_name(documents, "maybe_repeated")
    tested = maybe_repeated(documents.withColumn(sha, F.sha2(normalised(F.col("text")), 256)), sha, flag)
    alone = tested.where(~F.col(flag)).drop(sha, flag)
    order = F.struct(
        -F.coalesce(F.char_length("text"), F.lit(0)), nulls_last(F.col("doc_id")), F.xxhash64("text")
    )
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns])
    first = tested.where(F.col(flag)).groupBy(sha).agg(F.min_by(row, order).alias("first"))
    return alone.unionByName(first.select("first.*"))
