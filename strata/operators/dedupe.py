"""Deduplication: the first row per key.

``keep_first`` is written as an aggregate (``min`` over a struct whose order is
the requested one) rather than a window: Spark pre-aggregates it on the map
side, so a key holding a large share of all rows is reduced to one row per
input partition before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import SortKey


def keep_first(df: DataFrame, key_cols: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """One row per non-NULL key: the first in ``order``.

    Rows with a NULL key part are dropped.  ``order`` should break every tie
    between distinct rows; rows equal in all columns are interchangeable.
    """
    types = dict(df.dtypes)
    rank_fields = []
    for i, k in enumerate(order):
        for j, f in enumerate(k.struct_fields(types[k.name])):
            rank_fields.append(f.alias(f"_o{i}_{j}"))
    payload = [c for c in df.columns if c not in key_cols]
    best = F.min(F.struct(*rank_fields, F.struct(*payload).alias("_row"))).alias("_best")
    non_null = df
    for k in key_cols:
        non_null = non_null.where(F.col(k).isNotNull())
    picked = non_null.groupBy(*key_cols).agg(best)
    by_name = {c: F.col(f"_best._row.{c}") for c in payload}
    return picked.select(*[F.col(c) if c in key_cols else by_name[c].alias(c) for c in df.columns])

