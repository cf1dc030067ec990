"""Joins of the warehouse: enrichment, key lookups, orphans and NOT IN.

All joins are equi-joins.  A side is broadcast only when its exact row count
is known and small (``broadcast_if_small``, ``lookup_join``).  Otherwise the
join shuffles, and keys holding a large share of the big side are salted
across tasks (``salted_join``); adaptive execution remains on as a second line.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Bytes assumed per row of a (key, value) lookup when sizing a broadcast.
LOOKUP_ROW_BYTES = 96
# Bytes assumed per row of a lookup that holds keys alone.
KEY_ROW_BYTES = 64
# Bytes of a lookup that one task may hold in memory.
HASHED_BYTES = 128 << 20
# Least share of the rows that common keys must hold to be looked up apart from the others.
COMMON_SHARE = 0.2


def broadcast_limit_bytes(df: DataFrame) -> int:
    """The session's broadcast limit in bytes (``spark.sql.autoBroadcastJoinThreshold``)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int = LOOKUP_ROW_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its known size fits the session limit."""
    return F.broadcast(df) if fits_broadcast(df, row_count, row_bytes) else df


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join on ``left_key = right_key``, dropping the right key column.

    Unmatched rows keep NULL lookup columns; a repeated lookup key multiplies
    rows; a NULL key never matches.
    """
    renamed = lookup.withColumnRenamed(right_key, "_lookup_key")
    joined = df.join(renamed, df[left_key] == renamed["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def hot_keys(df: DataFrame, key: str, share: float) -> dict:
    """Keys holding more than ``share`` of the rows, with the share each holds.

    At most ``1 / share`` keys reach the driver.
    """
    return hot_keys_of_columns(df, [key], share)[key]


def hot_keys_of_columns(df: DataFrame, cols: Sequence[str], share: float) -> dict[str, dict]:
    """``hot_keys`` for several columns.

    One pass counts the rows of each short hash, which shuffles a few counts however
    many keys there are. Only keys whose hash holds more than ``share`` of the rows are
    then counted themselves.
    """
    n_hashes = max(1024, math.ceil(16 / share))
    short = {c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(n_hashes))) for c in cols}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), short[c].alias("h")) for c in cols]))
    counts = df.select(pairs.alias("p")).groupBy("p.c", "p.h").agg(F.count(F.lit(1)).alias("n")).collect()
    found: dict[str, dict] = {}
    for c in cols:
        held = {row["h"]: row["n"] for row in counts if row["c"] == c}
        total = sum(held.values())
        crowded = [h for h, n in held.items() if h is not None and n > share * total]
        per_key = df.where(short[c].isin(crowded)).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        hot = per_key.where((F.col("n") > share * total) & (F.col("n") > 1)).collect() if crowded else []
        found[c] = {row["v"]: row["n"] / total for row in hot}
    return found


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    hot: Mapping,
    tasks: int,
    how: str = "left",
    hashed: bool = False,
) -> DataFrame:
    """Equi-join on ``left_key = right_key`` that spreads hot keys and NULLs over tasks.

    A hot key gets buckets in proportion to its share, and its lookup rows are
    repeated once per bucket: about ``2 * tasks`` extra rows for all hot keys
    together, if the lookup has one row each. NULL keys match nothing, so they are
    spread over all tasks. Works for ``left``, ``left_semi`` and ``left_anti``: each
    row still meets exactly the lookup rows of its key. The right key column is dropped.
    With ``hashed``, each task holds its part of the lookup in memory and sorts nothing.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt, copies = F.when(F.col(left_key).isNull(), F.pmod(row_hash, F.lit(tasks))), F.lit(1)
    if hot:
        key_type = dict(df.dtypes)[left_key]
        spread = [(F.lit(key).cast(key_type), F.lit(math.ceil(2 * share * tasks))) for key, share in hot.items()]
        buckets = F.create_map(*[column for pair in spread for column in pair])
        salt = salt.when(F.element_at(buckets, F.col(left_key)).isNotNull(), F.pmod(row_hash, F.element_at(buckets, F.col(left_key))))
        copies = F.coalesce(F.element_at(buckets, F.col(right_key)), F.lit(1))
    salted = df.withColumn("_salt", salt.otherwise(F.lit(0)).cast("bigint"))
    repeated = (
        lookup.where(F.col(right_key).isNotNull())
        .withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), copies - 1).cast("array<bigint>")))
        .withColumnRenamed(right_key, "_lookup_key")
    )
    repeated = repeated.hint("shuffle_hash") if hashed else repeated
    cond = (salted[left_key] == repeated["_lookup_key"]) & (salted["_salt"] == repeated["_lookup_salt"])
    out = salted.join(repeated, cond, how).drop("_salt")
    return out if how in ("left_semi", "left_anti") else out.drop("_lookup_key", "_lookup_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    lookup_rows: int,
    row_bytes: int = LOOKUP_ROW_BYTES,
    hot_share: float | None = None,
    how: str = "left",
    hot: Mapping | None = None,
    few_per_key: bool = False,
) -> DataFrame:
    """Join a large table to a lookup of known size (``left``, ``left_semi`` or ``left_anti``).

    Broadcast when the lookup provably fits the broadcast limit; otherwise
    a shuffle join in which keys holding more than ``hot_share`` of the rows
    (default: twice a task's fair share) are salted across tasks;
    ``hot`` passes keys already found (see ``hot_keys_of_columns``). ``few_per_key``
    tells that no lookup key has many rows: the lookup is then hashed in memory, if a
    task's part of it is small, and the large table needs no sorting.
    """
    if fits_broadcast(df, lookup_rows, row_bytes):
        renamed = F.broadcast(lookup.withColumnRenamed(right_key, "_lookup_key"))
        return df.join(renamed, df[left_key] == renamed["_lookup_key"], how).drop("_lookup_key")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot is None:
        hot = hot_keys(df, left_key, hot_share if hot_share is not None else default_hot_share(df))
    hashed = few_per_key and lookup_rows * row_bytes <= tasks * HASHED_BYTES
    return salted_join(df, lookup, left_key, right_key, hot, tasks, how, hashed)


def common_keys_join(
    df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, lookup_rows: int, row_bytes: int = LOOKUP_ROW_BYTES
) -> DataFrame:
    """Left join of a large table to a lookup with few rows per key that is too large to broadcast.

    As many of the most common keys as the broadcast limit allows are looked up where
    their rows are; only rows with rarer keys are shuffled. Where keys are about equally
    common, or the whole lookup fits, this is ``lookup_join``.
    """
    room = broadcast_limit_bytes(df) // row_bytes
    if lookup_rows <= room or room <= 0:
        return lookup_join(df, lookup, left_key, right_key, lookup_rows, row_bytes=row_bytes, few_per_key=True)
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    matches = lookup.groupBy(F.col(right_key).alias("_known")).agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce("_rows", F.lit(1)).alias("_rows")
    counts = counts.join(matches, F.col("_key") == F.col("_known"), "left").select("_key", "_n", rows).checkpoint()
    # Keys with about as many rows are taken together, so a few hundred sums reach the driver.
    size = F.floor(4 * F.log2("_n"))
    by_size = counts.groupBy(size.alias("size")).agg(F.sum("_rows").alias("rows"), F.sum("_n").alias("n")).collect()
    least, held, total = None, 0, sum(row["n"] for row in by_size)
    for row in sorted(by_size, key=lambda row: -row["size"]):
        room -= row["rows"]
        if room < 0:
            break
        least, held = row["size"], held + row["n"]
    if held < COMMON_SHARE * total or least is None:
        return lookup_join(df, lookup, left_key, right_key, lookup_rows, row_bytes=row_bytes, few_per_key=True)
    common = counts.where(size >= least).select("_key")
    known = common.join(lookup, F.col("_key") == F.col(right_key), "left").drop(right_key)
    near = df.join(F.broadcast(known), F.col(left_key) == F.col("_key")).drop("_key")
    rare = df.join(F.broadcast(common), F.col(left_key) == F.col("_key"), "left_anti")
    share = default_hot_share(df)
    hot = {row["_key"]: row["_n"] / total for row in counts.where((size < least) & (F.col("_n") > share * total)).collect()}
    found = lookup_join(rare, lookup, left_key, right_key, lookup_rows, row_bytes=row_bytes, hot=hot, few_per_key=True)
    return near.unionByName(found)


def default_hot_share(df: DataFrame) -> float:
    """Twice one task's fair share of the rows: at most half as many hot keys as tasks."""
    return 2 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, rows: int, row_bytes: int = LOOKUP_ROW_BYTES) -> bool:
    """True when ``rows`` rows of ``row_bytes`` each fit the session's broadcast limit."""
    limit = broadcast_limit_bytes(df)
    return limit > 0 and rows * row_bytes <= limit


def distinct_keys(parent: DataFrame, parent_key: str, name: str = "_parent_key") -> tuple[DataFrame, int]:
    """The distinct non-NULL keys of ``parent`` and how many there are (one aggregate job)."""
    keys = parent.select(F.col(parent_key).alias(name)).where(F.col(name).isNotNull()).distinct()
    return keys, keys.count()


def enrich(master: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain left joins ``(lookup, master_col, lookup_col)`` in the given order."""
    out = master
    for lookup, master_col, lookup_col in lookups:
        out = left_lookup(out, lookup, master_col, lookup_col)
    return out


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with no parent row of equal key, NULL child keys included.

    See ``without_keys``.
    """
    return without_keys(child, child_key, *distinct_keys(parent, parent_key))


def without_keys(df: DataFrame, key: str, known: DataFrame, n_known: int) -> DataFrame:
    """Rows whose ``key`` is not among the distinct ``_parent_key`` of ``known``, or is NULL.

    An anti join, if the known keys are few enough to broadcast. Otherwise the distinct keys
    of ``df`` are compared first, so that its rows need only meet the keys that are
    unknown. Those are few as a rule, and then the rows are not shuffled.
    """
    if fits_broadcast(df, n_known, KEY_ROW_BYTES):
        return lookup_join(df, known, key, "_parent_key", n_known, row_bytes=KEY_ROW_BYTES, how="left_anti")
    ensure_checkpoint_dir(df.sparkSession)
    present = df.select(F.col(key).alias("_unknown_key")).where(F.col("_unknown_key").isNotNull()).distinct()
    # An anti join would be moved below ``distinct``, and shuffle every row.
    compared = present.join(known, F.col("_unknown_key") == F.col("_parent_key"), "left")
    unknown = compared.where(F.col("_parent_key").isNull()).select("_unknown_key", F.lit(True).alias("_is_unknown")).checkpoint()
    found = lookup_join(df, unknown, key, "_unknown_key", unknown.count(), row_bytes=KEY_ROW_BYTES, few_per_key=True)
    return found.where(F.col("_is_unknown") | F.col(key).isNull()).drop("_is_unknown")


def not_in(df: DataFrame, value: Column | str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``value`` is ``NOT IN`` the parent keys, with SQL's NULL rules.

    A NULL among the parent keys makes the predicate NULL for every row, so no
    row qualifies; an empty parent makes every row qualify, NULL values
    included; otherwise a NULL value never qualifies.  The parent is reduced to
    one row of counts (three numbers reach the driver, in one job); then
    ``without_keys`` finds the rows.
    """
    stats = parent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(parent_key).isNull()).alias("n_null"),
        F.count_distinct(F.col(parent_key)).alias("n_keys"),
    ).first()
    if stats["n_null"] > 0:
        return df.where(F.lit(False))
    if stats["n"] == 0:
        return df
    val = F.col(value) if isinstance(value, str) else value
    tagged = df.withColumn("_not_in_value", val).where(F.col("_not_in_value").isNotNull())
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return without_keys(tagged, "_not_in_value", keys, stats["n_keys"]).drop("_not_in_value")
