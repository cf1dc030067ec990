"""Compression of vectors to short codes by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry in a codebook for its position. Codebooks start from the vectors with
the smallest ids and are moved to the mean of their parts for a few rounds.

Distances come from a trie over the distinct parts in a batch. It is walked depth
first: vectors of the distances to all entries are summed up along the way, so parts
with a common beginning share that work, and a leaf picks the nearest entry for all
parts that end there. Batches are read where they lie and only sums by entry are
merged, so vectors are never shuffled.

Components become the integers ``floor(scale * x)``, and all distances are exact.
Vectors that are NULL, empty or hold NULL or non-finite components take no part, nor
do those whose length differs from that of the usable vector with the smallest id.
Components too large for exact distances are an error. NULL ids come after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import nulls_last, settled
from strata.operators.joins import lookup_join

#: Leaves whose distances are held at a time.
OPEN_LEAVES = 1024


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str, parts: int, scale: int) -> DataFrame:
    """``id, label, vector`` with integer components, without the vectors that take no part."""
    whole = F.col(vector).cast("array<double>")
    finite = F.forall(whole, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.coalesce((F.size(whole) > 0) & (F.size(whole) % parts == 0) & finite, F.lit(False)))
    length = rows.select(F.min_by(F.size(vector), F.struct(nulls_last(F.col(key)), F.size(vector)))).first()[0] or parts
    # Sums of squared differences of such components stay below 2**62.
    limit = int((2**60 / length) ** 0.5)
    scaled = F.transform(
        whole,
        lambda x: F.when(F.abs(x * scale) < limit, F.floor(x * scale)).otherwise(
            F.raise_error(F.lit(f"components beyond {limit} / {scale} have no exact distances")).cast("long")
        ),
    )
    return rows.where(F.size(vector) == length).select(
        F.col(key).alias("id"), F.col(label).alias("label"), scaled.alias("vector")
    )


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties to the lower index) and squared distance of distinct, sorted parts."""
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    width = parts.shape[1]
    # Where each part leaves the path of the one before it.
    fork = np.concatenate([[0], (parts[1:] != parts[:-1]).argmax(axis=1)]) if len(parts) else np.empty(0, np.int64)
    open_nodes = [(0, len(parts), 0, np.zeros(len(codebook), np.int64))]
    while open_nodes:
        low, high, depth, shared = open_nodes.pop()
        starts = np.concatenate([[low], low + 1 + np.flatnonzero(fork[low + 1 : high] <= depth)]) if low < high else np.empty(0, int)
        size = np.diff(np.append(starts, high))
        for start, count in zip(starts[size > 1].tolist(), size[size > 1].tolist()):
            step = (codebook[:, depth] - parts[start, depth]) ** 2
            open_nodes.append((start, start + count, depth + 1, shared + step))
        bare = starts[size == 1]  # one part below: no more to share
        for some in np.array_split(bare, len(bare) // OPEN_LEAVES + 1):
            total = np.repeat(shared[None], len(some), axis=0)
            for place in range(depth, width):
                total += (parts[some, place, None] - codebook[:, place]) ** 2
            entry[some] = total.argmin(axis=1)
            distance[some] = total.min(axis=1)
    return entry, distance


def _assigned(vectors: pd.Series, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part position: distinct parts, their counts, entries and distances, and where each vector's part is."""
    whole = np.stack(vectors.to_list()).astype(np.int64)
    for codebook, parts in zip(codebooks, np.split(whole, len(codebooks), axis=1)):
        distinct, place, count = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
        yield distinct, count, *nearest_entries(distinct, codebook), place.reshape(-1)


def moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused ones stay."""
    positions, entries, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sums = np.zeros((positions, entries, width + 1), np.int64)
            for total, (parts, count, entry, _, _) in zip(sums, _assigned(batch["vector"], codebooks)):
                np.add.at(total, entry, np.column_stack([parts * count[:, None], count]))
            position, entry = np.nonzero(sums[:, :, -1])
            yield pd.DataFrame({"position": position, "entry": entry, "sums": list(sums[position, entry])})

    found = rows.select("vector").mapInPandas(add_up, "position long, entry long, sums array<long>")
    by_place = found.select("position", "entry", F.posexplode("sums").alias("place", "value"))
    # One number for each component of the codebooks, however many vectors there are.
    table = np.zeros((positions, entries, width + 1), object)
    for position, entry, place, value in by_place.groupBy("position", "entry", "place").agg(
        F.sum(F.col("value").cast("decimal(38,0)"))
    ).collect():
        table[position, entry, place] = int(value)
    count = table[:, :, -1:]
    return np.where(count > 0, table[:, :, :-1] // np.maximum(count, 1), codebooks).astype(np.int64)


def compressed(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per usable vector: ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` holds two hex digits for each part, ``error`` the squared distance between
    the vector and what its code stands for, and ``label_error`` the sum of the errors
    of all vectors with the same label, those without one together.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits tell up to 256 entries apart")
    rows = settled(usable_vectors(vectors, key, vector, label, parts, scale))
    first = [row["vector"] for row in rows.orderBy(nulls_last(F.col("id")), "vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = moved(rows, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    @F.pandas_udf("code string, error long")
    def encode(values: pd.Series) -> pd.DataFrame:
        if not len(values):
            return pd.DataFrame({"code": pd.Series(dtype=str), "error": pd.Series(dtype="int64")})
        found = [(entry[place], distance[place]) for _, _, entry, distance, place in _assigned(values, codebooks)]
        codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
        return pd.DataFrame({"code": [code.tobytes().hex() for code in codes], "error": sum(far for _, far in found)})

    coded = settled(rows.select(F.col("id").alias("vec_id"), "label", encode("vector").alias("c")).select("vec_id", "label", "c.*"))
    by_label = settled(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    unlabelled = by_label.where("of IS NULL").first()
    joined = lookup_join(coded, by_label.where("of IS NOT NULL"), "label", "of", by_label.count())
    return joined.select(
        "vec_id",
        "code",
        "error",
        F.coalesce("label_error", F.lit(unlabelled["label_error"] if unlabelled else None).cast("long")).alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )
