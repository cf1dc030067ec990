"""Importance resampling towards a target text collection.

Runs of one or two words are hashed into buckets. A bucket's gain says how much more
common it is in the target than in the corpus, and a document's weight is the mean
gain of its runs. Adding Gumbel noise to the weights and keeping the highest scores
draws documents without replacement, in proportion to their importance.

Gains form an array with one entry for each bucket, which every task looks its words
up in. Scores are ranked by a distributed radix sort.

Words are runs of letters, digits and anything beyond ASCII; A-Z count as a-z. NULL
and empty texts have no words and weight 0. NULL ids are drawn after all others of
their score; rows that repeat an id and its text are drawn one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.radix_sort import LOWEST, ranked

BUCKETS = 10_000
#: Bytes of a text that are split into words at a time.
SECTION_BYTES = 1 << 20
#: Lower-cases A-Z and turns every other ASCII character that is in no word into a space.
LETTERS = bytes(
    ord(chr(code).lower()) if code < 128 and chr(code).isalnum() else code if code >= 128 else 32 for code in range(256)
)


def run_buckets(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all runs of one or two words, by section of the text."""
    letters, start, last = (text or b"").translate(LETTERS), 0, None
    while start < len(letters):
        stop = letters.find(b" ", start + SECTION_BYTES)
        words = letters[start : stop if stop >= 0 else len(letters)].split()
        start = stop if stop >= 0 else len(letters)
        if words:
            single = [crc32(word) for word in words]
            before, after = (single, words[1:]) if last is None else ([last, *single], words)
            double = [crc32(word, crc32(b" ", one)) for one, word in zip(before, after)]
            last = single[-1]
            yield len(words), np.array(single + double, np.int64) % buckets


def bucket_counts(texts: DataFrame, column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. One number a bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, section in run_buckets(text, buckets):
                    found += np.bincount(section, minlength=buckets)
        hit = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": hit, "runs": found[hit]})

    counted = texts.select(F.col(column).cast("binary").alias("text")).mapInPandas(count, "bucket long, runs long")
    total = np.zeros(buckets, np.int64)
    for bucket, runs in counted.groupBy("bucket").agg(F.sum("runs")).collect():
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    corpus_size, target_size = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weighed(text: Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` (their runs) and ``weight``, the mean gain rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = runs = gain = 0
            for n, section in run_buckets(value, len(gains)):
                words, runs, gain = words + n, runs + len(section), gain + int(gains[section].sum())
            rows.append((words, runs, gain // runs if runs else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text.cast("binary"))


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on seed and key only, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000) * F.log(-F.log(uniform)))


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``.

    ``rank`` counts the drawn documents from 1, highest score first, ties to the smaller
    ``doc_id``; it is NULL for the others. Of the documents with ``least_words`` words
    or more, ``percent`` percent are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = documents.select("doc_id", weighed(F.col("text"), gains).alias("w")).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(~LOWEST)).alias("id"),
        F.col("doc_id").isNull().cast("long").alias("no_id"),
        "w.*",
        (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score"),
    )
    # Short documents sort behind all others, so that one ranking covers every row.
    scored = scored.withColumn("short", (F.col("n_words") < least_words).cast("long")).drop("n_words")
    placed = ranked(scored, [("short", False), ("score", True), ("no_id", False), ("id", False)])
    drawn = placed.where("short = 0").count() * percent // 100
    return placed.select(
        F.when(F.col("no_id") == 0, F.col("id")).alias("doc_id"),
        "n_features",
        "weight",
        "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"),
    )
