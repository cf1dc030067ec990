"""Versioned entities (type-2 history): validity windows and neighbour values.

Neighbours are found by position in a parallel global numbering (see
``numbering.with_neighbour``) rather than by a window per entity key, so one
entity with a very long history, or a NULL key shared by many rows, never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import with_neighbour
from strata.operators.ordering import SortKey


def validity_windows(
    df: DataFrame, key_cols: Sequence[str], start: str, order: Sequence[SortKey], end: str
) -> DataFrame:
    """Set ``end`` to the next version's start minus one day (the source end is discarded).

    NULL for the last version of a key, or when the next start is NULL.
    """
    with_next = with_neighbour(df, key_cols, order, {start: "_next_start"}, 1)
    return with_next.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def previous_value(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[SortKey], value: str, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the preceding row of the same key (NULL for the first)."""
    return with_neighbour(df, key_cols, order, {value: name}, -1)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """The open-ended version of each entity (end date NULL)."""
    return df.where(F.col(end).isNull())
