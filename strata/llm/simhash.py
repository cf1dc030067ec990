"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocks.

A fingerprint is split into more blocks than two linked fingerprints may differ
in bits, so linked ones agree in some blocks. Fingerprints are joined on those
blocks, verified by their Hamming distance, and connected.

Words are runs of anything but space and control characters 9 to 13; A-Z count
as a-z. A text with fewer words than a shingle is one shingle; a text without
words, and NULL, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from strata.llm.common import free_name, nulls_last, settled
from strata.llm.components import components
from strata.operators.joins import broadcast_if_small

SEED = 42
BITS = 64
#: Shingles whose bits are counted at a time.
COUNTED_SHINGLES = 1 << 16
#: Fingerprints with equal blocks that one task compares; larger groups are tiled.
GROUP_LIMIT = 8192
#: Fingerprints that chance should put into a group at most, on average.
CHANCE_GROUP = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint: a bit is 1 if over half of the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), COUNTED_SHINGLES):
        spans = zip(starts[at : at + COUNTED_SHINGLES], ends[at : at + COUNTED_SHINGLES])
        hashes = b"".join([xxh64_digest(joined[start:end], SEED) for start, end in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(value, shingle_words) for value in texts], dtype="int64")

    return prints(text)


def block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of block groups, one of which any two fingerprints within
    ``max_bits`` agree in entirely, as signed integers.

    With few fingerprints, ``max_bits + 1`` blocks do. With more, narrower blocks
    that must agree several at a time keep chance meetings rare.
    """
    for blocks in range(max_bits + 1, BITS + 1):
        edges = [BITS * n // blocks for n in range(blocks + 1)]
        shared = blocks - max_bits
        if count >> min(shared * (BITS // blocks), 62) <= CHANCE_GROUP:
            break
    widths = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(widths, shared)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _spanning_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints with equal keys, without listing every pair.

    keys are sorted. Each fingerprint is compared with the one 1, 2, 3, ... places
    on, as long as the key is the same.
    """
    parent, found = np.arange(len(keys)), []

    def root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    here, step = np.flatnonzero(keys[1:] == keys[:-1]), 1
    while here.size:
        close = here[np.bitwise_count((prints[here] ^ prints[here + step]).view(np.uint64)) <= max_bits]
        close = close[parent[close] != parent[close + step]]
        for node in close.tolist():
            a, b = root(node), root(node + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((node, node + step))
        while close.size and not np.array_equal(parent, flat := parent[parent]):
            parent = flat
        step += 1
        here = here[here + step < len(keys)]
        here = here[keys[here] == keys[here + step]]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _tiled(keyed: DataFrame) -> DataFrame:
    """Deals groups over ``GROUP_LIMIT`` out in tiles, so that every two members still meet in one."""
    large = settled(keyed.groupBy(F.col("key").alias("large")).count().where(F.col("count") > GROUP_LIMIT))
    if large.isEmpty():
        return keyed
    tiles = large.select("large", F.ceil(F.col("count") / (GROUP_LIMIT // 2)).cast("int").alias("tiles"))
    joined = keyed.join(tiles, F.col("key") == F.col("large"), "left")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    split = joined.where("tiles IS NOT NULL").select("key", "print", own.alias("own"), others.alias("other"))
    return joined.where("tiles IS NULL").select("key", "print").unionByName(
        split.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "print")
    )


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    masks = block_masks(prints.count(), max_bits)
    keys = F.explode(F.array(*[F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(m))) for n, m in enumerate(masks)]))
    keyed = _tiled(prints.select(keys.alias("key"), "print"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in _with_end(batches):
            if batch is not None:
                rest = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
            keys = rest[0]
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            a, b = _spanning_links(keys[:whole], rest[1][:whole], max_bits)
            rest = [column[whole:] for column in rest]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print, component`` for every fingerprint that is close to another one."""
    linked = components(close_links(settled(prints.select("print").distinct()), max_bits))
    return linked.select(F.col("node").alias("print"), "component")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included.
    """
    prints = settled(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    grouped = first.join(_groups(prints, max_bits), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = settled(grouped.join(ids, "component").select(F.col("print").alias("named"), "component_id"))
    return prints.join(named, F.col("print") == F.col("named")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies of one with a smaller ``doc_id`` (NULL after all others).

    The choice is made on ids and hashes alone. Of rows that repeat an id and its
    text, one stays.
    """
    text_hash = F.xxhash64("text")
    rows = settled(documents.select("doc_id", text_hash.alias("hash"), fingerprint(F.col("text"), shingle_words).alias("print")))
    groups = settled(_groups(rows, max_bits))
    grouped = rows.join(groups.hint("merge"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    order = F.struct(nulls_last(F.col("doc_id")), F.col("hash"))
    first = settled(grouped.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("rows")).where("rows > 1"))
    shared = grouped.join(first.hint("merge"), "component").withColumn("stays", order == F.col("first"))
    judged = settled(shared.groupBy("doc_id", "hash", "stays").count())

    def listed(some: DataFrame) -> DataFrame:
        renamed = some.select(F.col("doc_id").alias(id_name), F.col("hash").alias(hash_name))
        return broadcast_if_small(renamed, some.count(), row_bytes=32)

    id_name, hash_name = free_name(documents, "judged_id"), free_name(documents, "judged_hash")
    same = documents["doc_id"].eqNullSafe(F.col(id_name)) & (text_hash == F.col(hash_name))
    left = documents.join(listed(judged.where("NOT stays")), same, "left_anti")
    repeated = judged.where("stays AND count > 1")
    if repeated.isEmpty():
        return left
    row = F.struct(*[F.col(f"`{column}`") for column in documents.columns]).alias("row")
    once = documents.join(listed(repeated), same).groupBy(id_name, hash_name).agg(F.first(row).alias("row"))
    return left.join(listed(repeated), same, "left_anti").unionByName(once.select("row.*"))
