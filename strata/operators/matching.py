"""Closest matches of texts by edit distance, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.session import ensure_checkpoint_dir


def deletion_variants(texts: DataFrame, column: str, variant: str, deletions: int) -> DataFrame:
    """Each text, beside itself and all that is left of it after up to so many deletions.

    Two texts within that edit distance have a variant in common. Characters are left out
    from left to right, and of equal neighbours only the first, so few variants repeat.
    """
    out = texts.select(column, F.col(column).alias(variant), F.lit(1).alias("_from"))
    text, at = F.col(variant), F.col("_at")
    for _ in range(deletions):
        # The place behind the last character leaves the text as it is.
        places = out.select("*", F.explode(F.sequence("_from", F.char_length(text) + 1)).alias("_at"))
        places = places.where((at == 1) | (at > F.char_length(text)) | (F.substring(text, at, F.lit(1)) != F.substring(text, at - 1, F.lit(1))))
        left = F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))
        out = places.select(column, left.alias(variant), at.alias("_from"))
    return out.drop("_from")


def closest(wanted: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """``wanted, known, distance``: for each wanted text the known ones at its smallest edit distance.

    Both tables have one column of distinct texts without NULLs. Texts without a known one
    within ``max_distance`` have no row. Distances are tried in turn: only texts without
    a closer match go on to the next, which has many more variants to join on. Small tables
    of texts have huge ones of variants, so the texts are dealt over all tasks before. As
    texts are distinct, only so many share a variant, and none needs salting.
    """
    spark = wanted.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left, known = wanted.toDF("wanted"), known.toDF("known").repartition(tasks, "known").checkpoint()
    found = None
    for distance in range(max_distance + 1):
        asked = deletion_variants(left.repartition(tasks, "wanted"), "wanted", "variant", distance).checkpoint()
        offered = deletion_variants(known, "known", "offer", distance)
        met = lookup_join(offered, asked, "offer", "variant", asked.count(), how="inner", hot={}, few_per_key=True)
        met = met.select("wanted", "known").distinct()
        matches = met.where(F.levenshtein("wanted", "known") == distance).withColumn("distance", F.lit(distance)).checkpoint()
        found = matches if found is None else found.unionByName(matches)
        left = left.join(matches.select("wanted").distinct(), "wanted", "left_anti")
    return found
