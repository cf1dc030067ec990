"""Sets of items that stand together in many baskets, grown level by level with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _one_larger(held: DataFrame, size: int) -> DataFrame:
    """``basket, items``: each basket's sets of ``size`` items that two of its held sets make up."""
    parts = held.select("basket", F.slice("items", 1, size - 2).alias("shared"), F.element_at("items", -1).alias("last"))
    joined = parts.join(parts.withColumnRenamed("last", "next"), ["basket", "shared"]).where("last < next")
    return joined.select("basket", F.concat("shared", F.array("last", "next")).alias("items"))


def _found_in(held: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``basket, items``: which of the sets of ``size`` items the baskets have, by two held sets each."""
    wanted = sets.select("items", F.slice("items", 1, size - 1).alias("one"), F.array_remove("items", F.col("items")[size - 2]).alias("two"))
    by_one = wanted.join(held.withColumnRenamed("items", "one"), "one")
    return by_one.join(held.withColumnRenamed("items", "two"), ["basket", "two"]).select("basket", "items")


def frequent_sets(lines: DataFrame, least: int) -> DataFrame:
    """``items, n``: every set of items, in ascending order, that at least ``least`` baskets hold.

    ``lines`` has distinct pairs ``basket, item``. The widest baskets, at most half of
    ``least``, are not taken apart: a frequent set also stands in other baskets, and is
    only looked up in the wide ones. So a basket with the whole catalogue costs no more
    than its items.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    found = lines.groupBy(F.array("item").alias("items")).agg(F.count("*").alias("n")).where(F.col("n") >= least).checkpoint()
    # Frequent sets are few: their number is bounded by the sets in all baskets over ``least``.
    held = lines.select("basket", F.array("item").alias("items")).join(F.broadcast(found), "items", "left_semi")
    held = held.withColumn("width", F.count("*").over(Window.partitionBy("basket"))).checkpoint()
    n_wide, narrow_width = 0, 0
    for width, rows in sorted(held.groupBy("width").count().collect(), reverse=True):
        if n_wide + rows // width > least // 2:
            narrow_width = width
            break
        n_wide += rows // width
    narrow, wide = held.where(F.col("width") <= narrow_width), held.where(F.col("width") > narrow_width)
    size = 1
    while True:
        size += 1
        larger = _one_larger(narrow, size)
        likely = larger.groupBy("items").agg(F.count("*").alias("n")).where(F.col("n") >= least - n_wide).checkpoint()
        in_wide = _found_in(wide, likely, size).checkpoint()
        counts = likely.unionByName(in_wide.groupBy("items").agg(F.count("*").alias("n")))
        frequent = counts.groupBy("items").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()
        if frequent.isEmpty():
            return found
        found = found.unionByName(frequent)
        narrow, wide = (frame.join(F.broadcast(frequent), "items", "left_semi").checkpoint() for frame in (larger, in_wide))
