"""Gap-free row numbers 1..N in a global order, computed in parallel.

A window ``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves the
whole table into one task.  Instead:

1. range-partition the rows by the order and sort each partition, so partition
   ``p`` holds a contiguous run of the global order;
2. checkpoint that layout to the shared checkpoint folder, which fixes the
   partition boundaries and in-partition order for every later read (a
   re-sampled range shuffle could place rows differently), and cuts lineage;
3. count rows per partition (one number per partition reaches the driver) and
   turn the counts into running offsets;
4. number = offset of the partition + position within the partition + 1, where
   the position is read from ``monotonically_increasing_id`` (its low 33 bits
   count rows within the partition).

The offsets are a literal array indexed by partition id, so step 4 is a
narrow projection with no join and no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import SortKey
from strata.session import ensure_checkpoint_dir

_ROW_BITS = 33


@dataclass
class Numbered:
    """A numbered table and its exact row count (known after numbering)."""

    df: DataFrame
    count: int


def number_rows(
    df: DataFrame, order: Sequence[SortKey], name: str, partitions: int | None = None
) -> Numbered:
    """Prepend ``name`` (bigint): rows numbered 1..N in ``order``.

    ``order`` should be total (break ties between distinct rows); rows equal in
    every column are interchangeable, so their numbers may swap between runs
    without changing the table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [k.sort_column() for k in order]
    # Range partitioning samples its input in one job and shuffles it in the
    # next; keeping the input for the length of the checkpoint avoids computing
    # it twice.  It is released as soon as the layout is written.
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        laid_out = staged.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    finally:
        staged.unpersist()

    per_part = laid_out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = {row["p"]: row["count"] for row in per_part}
    n_slots = max([n_parts - 1, *sizes]) + 1
    offsets, running = [], 0
    for p in range(n_slots):
        offsets.append(running)
        running += sizes.get(p, 0)

    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _ROW_BITS)
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    numbered = laid_out.select((base + local + 1).alias(name), *[F.col(c) for c in df.columns])
    return Numbered(numbered, running)


def _total_order(df: DataFrame, key_cols: Sequence[str], order: Sequence[SortKey]) -> list[SortKey]:
    """Keys (ascending, NULLs last), then ``order``, then every other column: a total order."""
    used = set(key_cols) | {k.name for k in order}
    rest = [SortKey(c) for c in df.columns if c not in used]
    return [SortKey(k) for k in key_cols] + list(order) + rest


def _same_key(key_cols: Sequence[str], prefix: str):
    cond = None
    for i, k in enumerate(key_cols):
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{i}"))
        cond = c if cond is None else cond & c
    return cond


def with_neighbour(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[SortKey],
    values: dict[str, str],
    offset: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add columns holding values of the row ``offset`` places away within the same key.

    ``values`` maps a source column to the new column's name; ``offset`` 1 is
    the next row (``lead``), -1 the previous one (``lag``).  NULL keys form one
    group, as in ``PARTITION BY``.  Instead of a window per key (one task per
    key), rows are numbered in parallel and joined to their neighbour on the
    unique position, so a key holding most rows is spread over all tasks.
    """
    numbered = number_rows(df, _total_order(df, key_cols, order), "_pos", partitions).df
    other = numbered.select(
        (F.col("_pos") - offset).alias("_pos"),
        *[F.col(k).alias(f"_nk{i}") for i, k in enumerate(key_cols)],
        *[F.col(src).alias(f"_nv{j}") for j, src in enumerate(values)],
    )
    joined = numbered.join(other, "_pos", "left")
    same = _same_key(key_cols, "_nk")
    added = [F.when(same, F.col(f"_nv{j}")).alias(name) for j, name in enumerate(values.values())]
    return joined.select(*[F.col(c) for c in df.columns], *added)


def rank_by_position(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[SortKey], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1-based rank of each row within its key, in ``order``.

    rank = position - first position of the key + 1.  The first position is
    taken per (partition, key) and then per key, tables with at most one row
    per partition a key spans, and joined back on (partition, key), so no key
    is ever gathered into one task.
    """
    numbered = number_rows(df, _total_order(df, key_cols, order), "_pos", partitions).df
    rows = numbered.withColumn("_pid", F.spark_partition_id())
    local = rows.groupBy("_pid", *key_cols).agg(F.min("_pos").alias("_local_first"))
    renamed = local.select(*[F.col(k).alias(f"_gk{i}") for i, k in enumerate(key_cols)], "_local_first")
    first = renamed.groupBy(*[f"_gk{i}" for i in range(len(key_cols))]).agg(F.min("_local_first").alias("_first"))
    per_part = local.join(first, _same_key(key_cols, "_gk"), "inner").select(
        F.col("_pid").alias("_tp"), *[F.col(k).alias(f"_tk{i}") for i, k in enumerate(key_cols)], "_first"
    )
    cond = (F.col("_pid") == F.col("_tp")) & _same_key(key_cols, "_tk")
    joined = rows.join(per_part, cond, "inner")
    rank = (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(name)
    return joined.select(*[F.col(c) for c in df.columns], rank)
