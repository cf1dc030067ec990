"""Exact top-k search by inner product with KD-trees.

The vectors are dealt out in shards, and each shard gets its own tree: median
splits along the widest side, down to leaves with tight bounding boxes. A
query visits the leaves best bound first and stops at the first leaf whose
bound lies below its k-th best score so far; a task hands that score on from
shard to shard, so later trees are mostly skipped.

Components become the integers ``floor(scale * x)``, so scores are exact. Vectors
that are NULL, empty or hold NULL or non-finite components take no part, nor do those
with a NULL id, and only vectors of equal length meet. Components so large that scores
would pass 2**53 are an error.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import settled

#: Vectors in a shard, and in a leaf at most.
SHARD_VECTORS = 4096
LEAF_VECTORS = 256
#: Queries answered together.
QUERY_BLOCK = 512
#: Shards that one task searches one after the other.
SHARDS_PER_TASK = 2
#: Query blocks whose best scores a task holds at a time.
OPEN_BLOCKS = 1000


@dataclass
class KdTree:
    """The leaves of a tree: their vectors in a row, and a bounding box and smallest id each."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_ids: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> KdTree:
        leaves, open_parts = [], [np.arange(len(ids))]
        while open_parts:
            rows = open_parts.pop()
            side = np.ptp(vectors[rows], axis=0)
            if len(rows) <= LEAF_VECTORS or not side.any():
                # Equal vectors stay together whatever their number: cut them by id.
                rows = rows[np.argsort(ids[rows])]
                leaves += [rows[n : n + LEAF_VECTORS] for n in range(0, len(rows), LEAF_VECTORS)]
                continue
            middle = len(rows) // 2
            order = np.argpartition(vectors[rows, side.argmax()], middle)
            open_parts += [rows[order[:middle]], rows[order[middle:]]]
        order = np.concatenate(leaves)
        boxes = [(vectors[leaf].min(0), vectors[leaf].max(0)) for leaf in leaves]
        starts = np.cumsum([0, *map(len, leaves)])
        low, high = (np.array(side) for side in zip(*boxes))
        return KdTree(ids[order], vectors[order], starts, low, high, np.array([ids[leaf].min() for leaf in leaves]))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each leaf's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improves each query's best scores and the ids they belong to, in place.

        Queries visit their next best leaf together, until none has one left that
        could beat or tie its last score.
        """
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(queries))
        for turn in range(len(self.starts) - 1):
            leaf = order[active, turn]
            bound, last = bounds[active, leaf], scores[active, -1]
            going = (bound > last) | (bound == last) & (self.first_ids[leaf] < found[active, -1])
            open_queries, leaf = active[going], leaf[going]
            active = active[bound >= last]
            if not len(active):
                return
            for n in np.unique(leaf):
                here = open_queries[leaf == n]
                span = slice(self.starts[n], self.starts[n + 1])
                score = queries[here] @ self.vectors[span].T
                score[query_ids[here][:, None] == self.ids[span]] = -np.inf
                _keep_best(scores, found, here, score, self.ids[span])


def _keep_best(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, new: np.ndarray, ids: np.ndarray) -> None:
    """Merges new scores into the rows' best ones; ties go to the smaller id."""
    better = np.flatnonzero((new >= scores[rows, -1:]).any(axis=1))
    rows, new = rows[better], new[better]
    k = scores.shape[1]
    all_scores = np.concatenate([scores[rows], new], axis=1)
    all_ids = np.concatenate([found[rows], np.broadcast_to(ids, new.shape)], axis=1)
    order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
    scores[rows] = np.take_along_axis(all_scores, order, 1)
    found[rows] = np.take_along_axis(all_ids, order, 1)


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, vector`` with integer components, without the vectors that take no part."""
    components = F.col(vector).cast("array<double>")
    usable = (F.size(components) > 0) & F.forall(
        components, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    # Inner products of such components are whole numbers below 2**53, which doubles hold exactly.
    limit = F.sqrt(F.lit(2.0**53) / F.size(components)) - 1
    too_large = F.raise_error(F.lit("components too large for exact scores")).cast("long")
    scaled = F.transform(components, lambda x: F.when(F.abs(x * scale) < limit, F.floor(x * scale)).otherwise(too_large))
    return vectors.where(F.coalesce(usable, F.lit(False)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), scaled.alias("vector")
    )


def _packed(rows: DataFrame, per_block: int, build: bool) -> DataFrame:
    """``length, block, packed``: vectors of one length in blocks of about equal size,
    as KD-trees or as plain arrays."""
    count = max(1, -(-rows.count() // per_block))
    dealt = rows.withColumn("length", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = group["id"].to_numpy(), np.stack(group["vector"].to_list()).astype(np.float64)
        packed = pickle.dumps(KdTree.build(ids, vectors) if build else (ids, vectors))
        return pd.DataFrame({"length": [vectors.shape[1]], "block": [group["block"].iloc[0]], "packed": [packed]})

    return dealt.groupBy("length", "block").applyInPandas(pack, "length int, block long, packed binary")


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query among all
    vectors with another id, ties to the smaller id; fewer, if there are fewer vectors."""
    trees = settled(_packed(settled(quantised(vectors, key, vector, scale)), SHARD_VECTORS, build=True))
    asked = settled(_packed(settled(quantised(queries, key, vector, scale)), QUERY_BLOCK, build=False))
    groups = max(1, -(-trees.count() // SHARDS_PER_TASK))
    trees = trees.select(
        "length", F.pmod(F.xxhash64("block", "length"), F.lit(groups)).alias("group"), F.col("packed").alias("tree")
    )
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for row in batch.itertuples():
                place = (row.length, row.block)
                if place not in best:
                    if len(best) >= OPEN_BLOCKS:
                        yield _ranked(best.pop(next(iter(best))))
                    ids, asked_vectors = pickle.loads(row.packed)
                    shape = (len(ids), k)
                    best[place] = ids, asked_vectors, np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)
                pickle.loads(row.tree).search(*best[place])
        yield from map(_ranked, best.values())

    found = asked.join(trees, ["length", "group"]).mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _ranked(state: tuple[np.ndarray, ...]) -> pd.DataFrame:
    ids, _, scores, found = state
    row, place = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"query_id": ids[row], "vec_id": found[row, place], "score": scores[row, place].astype(np.int64)})
