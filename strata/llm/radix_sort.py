"""Distributed sorting of slim rows by integer keys: least significant digit first.

Each pass moves all rows to their place by one digit of the key and keeps the order
of those with equal digits, so after the last digit the rows are sorted. A pass
counts digits by chunk, turns the counts into global offsets, and every chunk then
works out its rows' places on its own. Chunks hold equal numbers of rows, whatever
the keys, so no key makes a task larger than the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import settled

DIGIT_BITS = 10
#: Rows that one chunk holds after the first pass.
CHUNK_ROWS = 1 << 14
LOWEST = -(1 << 63)


def _digits(rows: DataFrame, keys: Sequence[tuple[str, bool]]) -> list[Column]:
    """The keys' digits, least significant first, without leading ones that all rows share."""
    ends = [F.struct(F.min(name).alias("low"), F.max(name).alias("high")) for name, _ in keys]
    found = []
    for (name, descending), (low, high) in reversed(list(zip(keys, rows.agg(*ends).first()))):
        if low is None:
            continue
        key = F.col(name)
        if high - low < 1 << 63:
            key, bits = (F.lit(high) - key if descending else key - F.lit(low)), (high - low).bit_length()
        else:
            key, bits = key.bitwiseXOR(F.lit(~LOWEST if descending else LOWEST)), 64
        mask = F.lit((1 << DIGIT_BITS) - 1).cast("long")
        found += [F.shiftrightunsigned(key, shift).bitwiseAND(mask) for shift in range(0, bits, DIGIT_BITS)]
    return found


def _pass(rows: DataFrame, digit: Column, payload: list[str]) -> DataFrame:
    """The rows with the ``place`` that a stable sort by ``digit`` gives them."""
    rows = rows.withColumn("digit", digit)
    counts = settled(rows.groupBy("digit", "chunk").count())
    totals = dict(counts.groupBy("digit").agg(F.sum("count")).collect())  # one for each value of a digit
    smaller = np.cumsum([0] + [totals.get(value, 0) for value in range((1 << DIGIT_BITS) - 1)])
    earlier = Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = F.element_at(F.lit(smaller), F.col("digit").cast("int") + 1) + F.coalesce(F.sum("count").over(earlier), F.lit(0))
    # An offset travels to its chunk as one more row for each digit in it.
    offsets = counts.select(*[F.lit(0).cast("long").alias(name) for name in payload], "chunk", "digit", first.alias("place"))
    both = rows.withColumn("is_row", F.lit(True)).unionByName(offsets.withColumn("is_row", F.lit(False)))

    def deal(chunk: pd.DataFrame) -> pd.DataFrame:
        offsets = chunk[~chunk["is_row"]].set_index("digit")["place"]
        chunk = chunk[chunk["is_row"]].sort_values(["digit", "place"])
        places = chunk["digit"].map(offsets) + chunk.groupby("digit").cumcount()
        return chunk.assign(place=places)[[*payload, "place"]]

    schema = ", ".join(f"`{name}` long" for name in [*payload, "place"])
    placed = both.groupBy("chunk").applyInPandas(deal, schema)
    return settled(placed.withColumn("chunk", F.expr(f"place div {CHUNK_ROWS}")))


def ranked(rows: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Adds ``place``, counted from 0, in the order of the keys.

    All columns are longs without NULLs, none of them called ``chunk``, ``digit``,
    ``is_row`` or ``place``. ``keys`` lists names and whether they
    descend, most significant first. Rows that agree in all keys follow each other in
    any order.
    """
    payload = rows.columns
    placed = settled(rows).withColumns({"chunk": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    for digit in _digits(placed, keys) or [F.lit(0).cast("long")]:
        placed = _pass(placed, digit, payload)
    return placed.drop("chunk")
