"""Data-quality and profiling operators.

Each check returns the offending rows or values as a DataFrame (empty means
clean).  Row rules are also exposed as predicates (``*_rule``), so a suite can
count many rules over one table in a single ``count_if`` pass instead of one
scan per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import is_blank, is_padded
from strata.operators.history import previous_value
from strata.operators.ordering import SortKey


def _any(preds: Sequence[Column]) -> Column:
    out = None
    for p in preds:
        p = F.coalesce(p, F.lit(False))
        out = p if out is None else out | p
    return F.lit(False) if out is None else out


# ---------------------------------------------------------------- row rules


def whitespace_rule(cols: Sequence[str]) -> Column:
    """Any of ``cols`` has a leading or trailing space (NULL is not padded)."""
    return _any([is_padded(c) for c in cols])


def not_null_rule(cols: Sequence[str]) -> Column:
    return _any([F.col(c).isNull() for c in cols])


def range_rule(col: str, low=None, high=None) -> Column:
    """Outside the inclusive bounds; either bound may be omitted; NULL is not reported."""
    preds = []
    if low is not None:
        preds.append(F.col(col) < F.lit(low))
    if high is not None:
        preds.append(F.col(col) > F.lit(high))
    return _any(preds)


def order_rule(pairs: Sequence[tuple[str, str]]) -> Column:
    """An earlier value follows a later one, for any ``(earlier, later)`` pair."""
    return _any([F.col(a) > F.col(b) for a, b in pairs])


def measures_rule(amount: str, qty: str, price: str, positive: bool = True) -> Column:
    """A measure is NULL (or, with ``positive``, <= 0), or amount != qty * price."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    preds = [a.isNull(), q.isNull(), p.isNull(), a != q * p]
    if positive:
        preds += [a <= 0, q <= 0, p <= 0]
    return _any(preds)


def blank_rule(cols: Sequence[str]) -> Column:
    """Any of ``cols`` is empty after trimming; NULL is not reported."""
    return _any([is_blank(c) for c in cols])


def date_sanity_rule(
    dates: Sequence[str], today: dt.date, floor_cols: Sequence[str] = (), floor: dt.date = dt.date(1900, 1, 1)
) -> Column:
    """A date is NULL or after ``today``, or a ``floor_cols`` date is before ``floor``."""
    preds = [F.col(c).isNull() for c in dates]
    preds += [F.col(c) > F.lit(today) for c in dates]
    preds += [F.col(c) < F.lit(floor) for c in floor_cols]
    return _any(preds)


# ---------------------------------------------------------------- checks


def check_key(df: DataFrame, key_cols: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values that repeat or have a NULL part, with their row count."""
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where((F.col(count_name) > 1) | not_null_rule(key_cols))


def padded_values(df: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Distinct padded values per column, with how many rows hold each.

    One scan of ``df``: each row emits only its padded (column, value) pairs.
    """
    pairs = F.array(
        *[F.when(is_padded(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in cols]
    )
    exploded = df.select(F.explode(pairs).alias("_p")).where(F.col("_p").isNotNull())
    return exploded.groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.value").alias("value")).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def check_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact comparison)."""
    return df.select(F.col(col).alias("value")).where(~F.col("value").isin(*allowed)).distinct()


def check_overlap(
    df: DataFrame, key: str, start: str, end: str, order: Sequence[SortKey], prev_name: str = "prev_end_dt"
) -> DataFrame:
    """Versions starting on or before the preceding version's non-NULL end."""
    with_prev = previous_value(df, [key], order, end, prev_name)
    return with_prev.where(F.col(prev_name).isNotNull() & (F.col(start) <= F.col(prev_name)))


def check_fanout(joined: DataFrame, key: str, count_name: str = "count_rows") -> DataFrame:
    """Master keys that a join multiplied, with their row count."""
    return joined.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


# ---------------------------------------------------------------- profiles


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or tuples, NULL counted as a value."""
    return df.select(*cols).distinct()


def mapping_preview(df: DataFrame, cols: Sequence[str], rule: Column, name: str) -> DataFrame:
    """Distinct raw values beside the value a rule gives them."""
    return df.select(*cols, rule.alias(name)).distinct()


def stacked_values(df: DataFrame, cols: Sequence[str], as_text: bool = True) -> DataFrame:
    """(column_name, value) for every row and column: one scan, values as text."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("string") if as_text else F.col(c)).alias("value"))
            for c in cols
        ]
    )
    return df.select(F.inline(pairs))
