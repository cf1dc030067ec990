"""Approximate column profile: rows, NULLs and distinct values per column.

One pass per table computes the row count, exact NULL counts and a
HyperLogLog sketch estimate of distinct values for every column (DataSketches
HLL with 2^14 buckets: relative standard error about 0.8%, so a 5% error is
beyond six standard errors).  Columns whose estimate is small are then counted exactly in a second pass over just
those columns, whose distinct values are few by construction, so a small
count is never an estimate.  Only one row of statistics per table and one
number per small column reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import stacked_values

PROFILE_DDL = "table_name string, column_name string, n_rows bigint, n_nulls bigint, approx_distinct double"


def _sketch_input(name: str, data_type: str):
    """A value the sketch accepts that is equal exactly when the column values are."""
    c = F.col(name)
    if data_type == "date":
        return F.unix_date(c)
    if data_type.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    if data_type in ("int", "bigint", "string", "binary"):
        return c
    return c.cast("string")


def column_profile(
    df: DataFrame, table_name: str, lg_buckets: int = 14, exact_below: int = 1000
) -> list[tuple[str, str, int, int, float]]:
    """Profile rows ``(table, column, n_rows, n_nulls, approx_distinct)`` of one table."""
    cols = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_z{i}"))
        sketch = F.hll_sketch_agg(_sketch_input(c, types[c]), lg_buckets)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"_d{i}"))
    stats = df.agg(*aggs).first()
    estimates = {c: float(stats[f"_d{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if estimates[c] < exact_below]
    if small:
        exact = (
            stacked_values(df.select(*small), small)
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .count()
            .collect()
        )
        found = {r["column_name"]: float(r["count"]) for r in exact}
        for c in small:
            estimates[c] = found.get(c, 0.0)
    return [(table_name, c, int(stats["_n"]), int(stats[f"_z{i}"]), estimates[c]) for i, c in enumerate(cols)]


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], **kwargs) -> DataFrame:
    """The column profile of several tables as one DataFrame."""
    rows = []
    for name, df in tables.items():
        rows.extend(column_profile(df, name, **kwargs))
    return spark.createDataFrame(rows, PROFILE_DDL)
