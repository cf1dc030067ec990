"""Near-duplicate detection by MinHash with tensored bands.

A document is the set of its word shingles. Instead of hashing anew for every table,
a few small collections of minhashes are made, and each pair of collections gives the
key of one table: 12 collections of 2 minhashes make 66 tables with keys of 4. Two
documents at the similarity of 0.85 meet in no table in 7 of a million cases.

Documents with equal sets count as one from the start. Sets that share a key are first
compared by small bitmaps, which can only rule out pairs that are too far apart, and
those left are confirmed on the full sets. A first round confirms just enough pairs to
connect each group of sets that share a key. Sets that may still be linked across what
it connected then meet by key once more, this time with their full sets. So a large
group of near copies never costs all of its pairs.

Words are runs of anything but space and control characters 9 to 13; A-Z count as
a-z. A text with fewer words than a shingle is one shingle. NULL and texts without
words have an empty set and are linked with nothing, not even with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from strata.llm.common import settled
from strata.llm.components import components
from strata.operators.joins import lookup_join

COLLECTIONS = 12
COLLECTION_HASHES = 2
#: 64-bit words of the bitmap that a set is first compared by.
BITMAP_WORDS = 16
#: Shingles whose minhashes are computed at a time.
HASHED_SHINGLES = 1 << 14
#: Sets that are compared in one group; larger groups are dealt out in tiles.
GROUP_LIMIT = 2048
#: Bytes that one task compares at a time, in whole groups.
BIN_BYTES = 1 << 20

_random = np.random.default_rng(85)
MULTIPLIER = _random.integers(0, 2**64, dtype=np.uint64) | np.uint64(1)
FACTORS = _random.integers(0, 2**64, COLLECTIONS * COLLECTION_HASHES, np.uint64) | np.uint64(1)


def shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)
    length = min(shingle_words, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for place in range(length):
        runs = (runs + hashes[place : place + len(runs)]) * MULTIPLIER
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def collections(hashes: np.ndarray) -> np.ndarray:
    """One number for each small collection of minhashes of a set."""
    # The hashes are random numbers already, so each odd factor puts them in an order of its own.
    least = np.full(len(FACTORS), ~np.uint64(0))
    for at in range(0, len(hashes), HASHED_SHINGLES):
        least = np.minimum(least, (hashes[at : at + HASHED_SHINGLES, None] * FACTORS).min(axis=0))
    joined = least.reshape(COLLECTIONS, COLLECTION_HASHES)
    return np.bitwise_xor.reduce(joined * FACTORS[:COLLECTION_HASHES], axis=1)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bit for each shingle, by its hash."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[hashes >> np.uint64(64 - (len(bits) - 1).bit_length())] = 1
    return np.packbits(bits).view(np.uint64)


def _set_id(hashes: np.ndarray) -> str:
    return blake2b(hashes.tobytes(), digest_size=16).hexdigest()


def sketched(text: Column, shingle_words: int) -> Column:
    """A struct of ``n_shingles``, ``set_id`` (equal for equal sets) and ``collections``."""

    @F.pandas_udf("n_shingles long, set_id string, collections array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            hashes = shingles(value, shingle_words)
            rows.append((len(hashes), _set_id(hashes), collections(hashes).view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "collections"])

    return sketch(text.cast("binary"))


def full_sets(text: Column, shingle_words: int) -> Column:
    """A struct of ``set_id``, ``size``, ``bitmap`` and ``shingles``, both as binary."""

    @F.pandas_udf("set_id string, size long, bitmap binary, shingles binary")
    def make(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(value, shingle_words) for value in texts]
        rows = [(_set_id(one), len(one), bitmap(one).tobytes(), one.tobytes()) for one in sets]
        return pd.DataFrame(rows, columns=["set_id", "size", "bitmap", "shingles"])

    return make(text.cast("binary"))


def _keyed(sets: DataFrame) -> DataFrame:
    """``key, node`` for the tables in which a set may meet another one.

    A pair of collections can only agree where both agree, so collections that no other
    set has are left out before the pairs are formed.
    """
    values = sets.select("node", F.explode("collections").alias("value"))
    shared = settled(values.groupBy(F.col("value").alias("of")).count().where("count > 1").select("of"))
    found = lookup_join(values, shared, "value", "of", shared.count(), row_bytes=32, how="left_semi")
    several = found.groupBy("node").agg(F.collect_set("value").alias("found"))
    pairs = F.transform("found", lambda one: F.transform(F.filter("found", lambda two: two > one), lambda two: F.xxhash64(one, two)))
    return settled(several.select(F.explode(F.flatten(pairs)).alias("key"), "node"))


def _groups(sets: DataFrame) -> DataFrame:
    """``key, node`` of all sets that share a key, each group of sets under one of its keys only."""
    keyed = _keyed(sets)
    sums = F.expr("bit_xor(xxhash64(node))"), F.expr("bit_xor(xxhash64(node, 1))")
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows"), *[s.alias(f"sum{n}") for n, s in enumerate(sums)]).where("rows > 1")
    chosen = settled(shared.groupBy("rows", "sum0", "sum1").agg(F.min("key").alias("chosen")))
    members = lookup_join(keyed, chosen.select("chosen", "rows"), "key", "chosen", chosen.count(), row_bytes=64, how="inner", hot={})
    # Every two tiles of a large group meet under a key of their own.
    tiles = F.ceil(F.col("rows") / (GROUP_LIMIT // 2)).cast("int")
    own, other = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"), F.col("other")
    large = members.where(F.col("rows") > GROUP_LIMIT).withColumn("tiles", tiles)
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return members.where(F.col("rows") <= GROUP_LIMIT).select("key", "node").unionByName(
        large.select(F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("key"), "node")
    )


def possible_links(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each place in a group with the later places that have another label and that the bitmaps don't rule out.

    The labels come along; the caller may merge some before it asks for the next place.
    """
    size, labels = rows["size"].to_numpy(), rows["label"].to_numpy(copy=True)
    maps = np.frombuffer(b"".join(rows["bitmap"]), np.uint64).reshape(-1, BITMAP_WORDS)
    for one in range(len(rows) - 1):
        rest = one + 1 + np.flatnonzero(labels[one + 1 :] != labels[one])
        apart = np.bitwise_count(maps[rest] ^ maps[one]).sum(axis=1, dtype=np.int64)
        apart = np.maximum(apart, np.abs(size[rest] - size[one]))
        near = rest[(100 + percent) * apart <= (100 - percent) * (size[rest] + size[one])]
        if len(near):
            yield one, near, labels


def _merge(labels: np.ndarray, one: int, near: np.ndarray) -> None:
    labels[np.isin(labels, labels[near])] = labels[one]


def connecting_pairs(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of nodes that connect all of a group that may belong together."""
    node, found = rows["node"].to_numpy(), [np.empty((0, 2), np.int64)]
    for one, near, labels in possible_links(rows, percent):
        found.append(np.column_stack([np.full(len(near), node[one]), node[near]]))
        _merge(labels, one, near)
    return np.concatenate(found)


def undecided(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Key and node of those in a group that may be linked with one of another label."""
    open_rows = np.zeros(len(rows), bool)
    for one, near, _ in possible_links(rows, percent):
        open_rows[one] = open_rows[near] = True
    return rows.loc[open_rows, ["key", "node"]].to_numpy()


def true_links(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of nodes that are similar enough and connect the labels of a group."""
    node, found = rows["node"].to_numpy(), [np.empty((0, 2), np.int64)]
    sets = [np.frombuffer(one, np.uint64) for one in rows["shingles"]]
    for one, near, labels in possible_links(rows, percent):
        near = near[[_similar(sets[one], sets[other], percent) for other in near]]
        found.append(np.column_stack([np.full(len(near), node[one]), node[near]]))
        _merge(labels, one, near)
    return np.concatenate(found)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    place = np.searchsorted(a, b)
    common = np.count_nonzero(a[np.minimum(place, len(a) - 1)] == b)
    return 100 * common >= percent * (len(a) + len(b) - common)


def _by_group(members: DataFrame, row_bytes: int, act: Callable, columns: list[str], percent: int) -> DataFrame:
    """Distinct rows of two longs that ``act`` finds in the groups, several groups at a time."""
    bins = max(1, members.count() * row_bytes // BIN_BYTES)

    def every(rows: pd.DataFrame) -> pd.DataFrame:
        found = [act(group, percent) for _, group in rows.sort_values(["key", "node"]).groupby("key")]
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=columns)

    binned = members.withColumn("bin", F.pmod(F.xxhash64("key"), F.lit(bins)))
    schema = ", ".join(f"{name} long" for name in columns)
    return settled(binned.groupBy("bin").applyInPandas(every, schema).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, set_count: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        found = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(one, other)]
        return pd.Series(found, dtype=bool)

    joined = pairs
    for name in ("a", "b"):
        lookup = sets.select(F.col("node").alias("of"), F.col("shingles").alias(f"set_{name}"))
        joined = lookup_join(joined, lookup, name, "of", set_count, row_bytes=1 << 14)
    return settled(joined.where(similar("set_a", "set_b")).select("a", "b"))


def _linked_nodes(documents: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` of every set that is linked with another one."""
    groups = settled(_groups(sets))
    wanted = settled(groups.select("node").distinct().join(sets.select("node", "set_id", "text_key"), "node"))
    count = wanted.count()
    texts = documents.select("text", F.xxhash64("text").alias("text_key"))
    texts = lookup_join(texts, wanted.select(F.col("text_key").alias("of")).distinct(), "text_key", "of", count, row_bytes=64, how="left_semi")
    made = texts.dropDuplicates(["text_key"]).select(full_sets(F.col("text"), shingle_words).alias("s")).select("s.*")
    full = settled(made.join(wanted.select("set_id", "node"), "set_id").dropDuplicates(["node"]).drop("set_id"))

    members = settled(groups.join(full.select("node", "size", "bitmap"), "node").withColumn("label", F.col("node")))
    links = _confirmed(_by_group(members, 256, connecting_pairs, ["a", "b"], percent), full, count, percent)
    joined = settled(components(links))
    names = joined.select(F.col("node").alias("of"), "component")
    labelled = members.join(names, F.col("node") == F.col("of"), "left").withColumn("label", F.coalesce("component", "node"))
    labelled = settled(labelled.select(*members.columns))
    still_open = _by_group(labelled, 256, undecided, ["key", "node"], percent).join(labelled, ["key", "node"])
    whole = still_open.join(full.select("node", "shingles"), "node")
    more = _by_group(whole, 1 << 12, true_links, ["a", "b"], percent)
    return joined if more.isEmpty() else components(links.unionByName(more))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets share ``percent`` percent of their union.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included, and the document with that id is kept. It is NULL if there is none but
    NULL ids, and all such documents are kept.
    """
    sketches = settled(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), sketched(F.col("text"), shingle_words).alias("s")).select(
            "doc_id", "text_key", "s.*"
        )
    )
    some = F.first(F.struct("text_key", "collections")).alias("one")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), some)
    sets = settled(sets.select("set_id", "first_id", "copies", "one.*")).withColumn("node", F.monotonically_increasing_id())
    linked = settled(_linked_nodes(documents, sets, shingle_words, percent))
    named = sets.select("set_id", "first_id", "copies", "node").join(linked, "node", "left")
    named = settled(named.where("component IS NOT NULL OR copies > 1").withColumn("component", F.coalesce("component", "node")))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = settled(named.join(ids, "component").select(F.col("set_id").alias("of"), "component_id"))
    found = lookup_join(sketches.select("doc_id", "n_shingles", "set_id"), groups, "set_id", "of", groups.count())
    component = F.when(F.col("component_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
