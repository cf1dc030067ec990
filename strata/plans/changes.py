"""What loads change: customers between two full loads, and closed years by late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import sales_rules


def load_changes(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Rows added, removed or changed between two versions of a table with a unique key.

    Returns ``key, change, changed_columns``: the latter lists the differing columns in
    table order and is NULL for added and removed rows. NULL equals NULL.
    """
    columns = [name for name in later.columns if name != key]
    old = earlier.select(F.col(key).alias("old_key"), *[F.col(name).alias(f"old_{name}") for name in columns])
    both = later.join(old, F.col(key) == F.col("old_key"), "full")
    differing = [F.when(~F.col(name).eqNullSafe(F.col(f"old_{name}")), F.lit(name)) for name in columns]
    compared = both.select(
        F.coalesce(key, "old_key").alias(key),
        F.when(F.col("old_key").isNull(), "added").when(F.col(key).isNull(), "removed").otherwise("changed").alias("change"),
        F.array_compact(F.array(*differing)).alias("changed_columns"),
    )
    changed = F.col("change") == "changed"
    return compared.where(~changed | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(changed, F.col("changed_columns"))
    )


def late_order_impact(sales_loads: DataFrame) -> DataFrame:
    """How much each load changes the totals of the years that were closed when it arrived.

    Sales run along two time axes: the order's year and the load that brought the line.
    Lines are summed to one row per load and year first, so the running totals handle
    a few rows per year however many lines there are.
    """
    lines = sales_rules(sales_loads, also=["loaded_at"]).withColumn("order_year", F.year("sls_order_dt"))
    late = F.col("order_year") < F.year("loaded_at")
    by_load = lines.where("order_year IS NOT NULL").groupBy("loaded_at", "order_year").agg(
        F.count_if(late).alias("n_late_lines"),
        F.count_distinct(F.when(late, F.col("sls_ord_num"))).alias("n_late_orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"),
    )
    before = Window.partitionBy("order_year").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    total_before = F.coalesce(F.sum("sales").over(before), F.lit(0))
    return by_load.withColumn("total_before", total_before).where("n_late_lines > 0").select(
        "loaded_at",
        "order_year",
        "n_late_lines",
        "n_late_orders",
        "total_before",
        F.col("sales").alias("late_sales"),
        (F.col("total_before") + F.col("sales")).alias("total_after"),
        F.when(F.col("total_before") != 0, F.col("sales") / F.col("total_before")).alias("change_share"),
    )
