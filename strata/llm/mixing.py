"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end in a fixed pseudorandom order and
cut into blocks. Every output shard draws how many blocks it takes from each
source: a multinomial draw, conditioned on the sources' totals so that the whole
mix meets its targets. A slot that takes the k-th block of a source finds it by
a pseudorandom permutation of the block numbers, a new one for each pass over
the source, and the blocks are joined to the slots by number.

Texts are cut between words only and keep their white space, except before the
first word. A NULL text has no words; a NULL source is a source of its own. The
mix depends on the rows alone, not on how they are partitioned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD_PATTERN, settled, word_count

#: Parts a source is laid out in, so that no task orders a whole source. It bounds
#: the table of part sizes to this many rows a source.
PARTS = 4096
#: Output slots in one shard, and shards drawn together in one task.
SHARD_SLOTS = 1024
SHARDS_PER_DRAW = 16
WORD = re.compile(WORD_PATTERN)
#: Odd multipliers that spread the bits of a number: 2**64 by the golden ratio, and a mixer's.
GOLDEN = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Share:
    """One source: its size and target in words, and its blocks in stock and in the mix."""

    source: str | None
    size: int
    target: float
    blocks: int
    taken: int


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares ``total`` by weight; what a source would get above ``most`` times its
    size goes to the others by weight, until none is above."""
    found, open_ones = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ones:
        weight = sum(weights[n] for n in open_ones)
        full = {n for n in open_ones if total * weights[n] / weight > most * sizes[n]}
        for n in full or open_ones:
            found[n] = float(most * sizes[n]) if full else total * weights[n] / weight
        total -= sum(found[n] for n in full)
        open_ones = open_ones - full if full else set()
    return found


def sized(documents: DataFrame, carried: Sequence[str]) -> DataFrame:
    """``source, size, order, document``: size in words, place in the pseudorandom order,
    and the carried columns."""
    return documents.select(
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("order"),
        F.struct(*[F.col(f"`{name}`") for name in carried]).alias("document"),
    )


def shares(sizes: DataFrame, weights: Sequence[float], block_words: int, most: float = 3) -> list[Share]:
    """Targets of all sources, ordered by code point with NULL last; ``weights`` repeat.

    One row per source reaches the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(totals, key=lambda row: (row["source"] is None, row["source"] or ""))
    size = [row["size"] for row in rows]
    target = targets(size, [weights[n % len(weights)] for n in range(len(rows))], float(sum(size)), most)
    found = []
    for row, words, wanted in zip(rows, size, target):
        blocks = -(-words // block_words)
        found.append(Share(row["source"], words, wanted, blocks, round(wanted * blocks / words) if words else 0))
    return found or [Share(None, 0, 0.0, 0, 0)]


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, at the given numbers.

    A Feistel network permutes the next even power of two; numbers that leave
    the range go through it again until they are back.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def shuffled(value: np.ndarray) -> np.ndarray:
        left, right = value >> np.uint64(half), value & low
        for turn in range(4):
            mixed = (right + np.uint64((key * 8 + turn + 1) * GOLDEN % 2**64)) * MIXER
            left, right = right, left ^ ((mixed >> np.uint64(29)) & low)
        return (left << np.uint64(half)) | right

    found = shuffled(numbers.astype(np.uint64))
    while (outside := found >= size).any():
        found[outside] = shuffled(found[outside])
    return found.astype(np.int64)


def slots(spark: SparkSession, plan: list[Share], seed: int) -> DataFrame:
    """The mix: ``shard, slot`` and the block that stands there, as ``source_no, block``."""
    taken, stock = [share.taken for share in plan], [share.blocks for share in plan]
    draws = max(1, -(-sum(taken) // (SHARD_SLOTS * SHARDS_PER_DRAW)))

    def blocks_of(source_no: int, numbers: np.ndarray) -> np.ndarray:
        """Blocks that a source gives at these places in its sequence."""
        turns, found = numbers // stock[source_no], np.empty_like(numbers)
        for turn in np.unique(turns).tolist():
            here = turns == turn
            key = (seed * len(plan) + source_no) * 64 + turn
            found[here] = permuted(numbers[here] % stock[source_no], stock[source_no], key)
        return found

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for draw_no in (int(number) for batch in batches for number in batch["id"]):
            # Each draw has its even part of every source's sequence.
            first = np.array([count * draw_no // draws for count in taken], np.int64)
            left = np.array([count * (draw_no + 1) // draws for count in taken], np.int64) - first
            random, total = np.random.default_rng([seed, draw_no]), int(left.sum())
            for n in range(SHARDS_PER_DRAW):
                places = total * (n + 1) // SHARDS_PER_DRAW - total * n // SHARDS_PER_DRAW
                counts = random.multivariate_hypergeometric(left, places, method="marginals")
                chosen = np.repeat(np.arange(len(plan)), counts)
                block = [blocks_of(i, first[i] + np.arange(counts[i])) for i in np.flatnonzero(counts).tolist()]
                yield pd.DataFrame(
                    {
                        "shard": draw_no * SHARDS_PER_DRAW + n,
                        "slot": random.permutation(places),
                        "source_no": chosen,
                        "block": np.concatenate([np.empty(0, np.int64), *block]),
                    }
                )
                first, left = first + counts, left - counts

    numbers = spark.range(0, draws, 1, min(draws, 1024))
    return numbers.mapInPandas(draw, "shard long, slot long, source_no int, block long")


def source_number(source: Column, plan: list[Share]) -> Column:
    """Position of a source in the plan, where NULL stands last."""
    known = [x for n, share in enumerate(plan) if share.source is not None for x in (F.lit(share.source), F.lit(n))]
    last = F.lit(len(plan) - 1)
    return F.coalesce(F.element_at(F.create_map(*known), source), last) if known else last


def laid_out(rows: DataFrame, sizes: DataFrame, plan: list[Share]) -> DataFrame:
    """``source_no, start, size, document``: each document with words, and where it
    starts in its source, both in words. Both frames are ``sized``; ``sizes`` is the
    cheap one to read again."""

    def placed(frame: DataFrame) -> DataFrame:
        part = F.pmod("order", F.lit(PARTS)).cast("int").alias("part")
        return frame.where("size > 0").select("*", source_number(F.col("source"), plan).alias("source_no"), part)

    parts = placed(sizes).groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_no", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed(rows).withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return ordered.join(parts, ["source_no", "part"]).select(
        "source_no", (F.col("before") + F.col("within")).alias("start"), "size", "document"
    )


def _cut(text: Column, start: Column, block_words: int) -> Column:
    """The text in pieces that end where the source's blocks end."""

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series, starts: pd.Series) -> pd.Series:
        found = []
        for value, begin in zip(texts, starts):
            words = [match.start() for match in WORD.finditer(value)]
            cuts = [0, *words[block_words - begin % block_words :: block_words], len(value)]
            found.append([value[a:b] for a, b in zip(cuts, cuts[1:])])
        return pd.Series(found)

    return pieces(text, start)


def placed_pieces(rows: DataFrame, sizes: DataFrame, plan: list[Share], block_words: int, seed: int) -> DataFrame:
    """Every piece of a document that lies in one block, once for each slot that takes
    the block: ``shard, slot`` (NULL where none does), ``source_no, start, size,
    document`` (without its text) and the piece's ``text``."""
    laid = laid_out(rows, sizes, plan)
    cut = _cut(F.col("document.text"), F.col("start"), block_words)
    laid = laid.select("*", F.posexplode(cut).alias("n", "text"))
    laid = laid.withColumn("block", F.floor(F.col("start") / block_words) + F.col("n")).drop("n")
    laid = laid.withColumn("document", F.col("document").dropFields("text"))
    # The mix grows with the sources: it must not be broadcast on an estimate.
    mix = slots(rows.sparkSession, plan, seed).hint("merge")
    return laid.join(mix, ["source_no", "block"], "left")


def words_taken(
    documents: DataFrame, weights: Sequence[float], block_words: int = 256, most: float = 3, seed: int = 0
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, in words.

    ``taken`` counts the words of the document's texts in the mix, repeats included;
    ``source_size`` and ``target`` are its source's.
    """
    sizes = settled(sized(documents, ["doc_id"]))
    plan = shares(sizes, weights, block_words, most)
    pieces = placed_pieces(sized(documents, ["doc_id", "text"]), sizes, plan, block_words, seed)
    taken = F.sum(F.when(F.col("shard").isNotNull(), word_count(F.col("text"))).otherwise(0)).alias("taken")
    mixed = pieces.groupBy("source_no", "start", "size", "document").agg(taken)
    empty = sizes.where("size = 0").select(
        source_number(F.col("source"), plan).alias("source_no"), "size", "document.doc_id", F.lit(0).cast("long").alias("taken")
    )
    every = mixed.select("source_no", "size", "document.doc_id", "taken").unionByName(empty)
    of_source = F.element_at(
        F.array(*[F.struct(F.lit(s.size).cast("long").alias("size"), F.lit(s.target).alias("target")) for s in plan]),
        F.col("source_no") + 1,
    )
    return every.select("doc_id", "size", of_source["size"].alias("source_size"), of_source["target"].alias("target"), "taken")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float], block_words: int = 256, most: float = 3, seed: int = 0
) -> DataFrame:
    """The mix, with the columns of ``documents``: one row for each stretch of a document
    in a block that the mix takes, repeated as often as it is taken. ``n_chars``, if
    there, is the stretch's length."""
    sizes = settled(sized(documents, ["doc_id"]))
    plan = shares(sizes, weights, block_words, most)
    rows = sized(documents, documents.columns)
    pieces = placed_pieces(rows, sizes, plan, block_words, seed).where("shard IS NOT NULL")
    own = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return pieces.select(*[own.get(name, F.col(f"document.`{name}`")).alias(name) for name in documents.columns])
