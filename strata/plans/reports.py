"""Reports over the gold star schema.

Dimension attributes come with the lookup that finds the surrogate keys
(``Star.lines``), and totals are pre-summed in every input partition before the
shuffle, so a hot customer or product costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import Numbered
from strata.plans.gold import Star
from strata.session import AsOf, as_of_value

TOP_CUSTOMERS = 100


def _total(column: str) -> Column:
    """Sum without NULLs; 0 when there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def sales_by_category_month(star: Star) -> DataFrame:
    """Sales, quantity and line count per product category and order month."""
    lines = star.lines(product=["category"], customer=None)
    return lines.groupBy("category", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def sales_by_country_year(star: Star) -> DataFrame:
    """Sales, line count and distinct orders per customer country and order year."""
    lines = star.lines(product=None, customer=["country"])
    return lines.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_number").alias("n_orders"),
    )


def top_customers_by_sales(fact: DataFrame, dim_customers: Numbered, top: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``top`` customers by total sales (ties by customer key), with their id.

    Only ``top`` rows per partition reach the final merge, and only those ``top`` rows
    are then joined to the dimension (broadcast: their count is bounded by ``top``).
    """
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_total("sales_amount").alias("total_sales"), F.countDistinct("order_number").alias("n_orders"))
    )
    ranked_order = [F.col("total_sales").desc(), F.col("customer_key").asc()]
    best = per_customer.orderBy(*ranked_order).limit(top)
    ranked = best.withColumn("sales_rank", F.row_number().over(Window.orderBy(*ranked_order)))
    ids = dim_customers.df.select(F.col("customer_key").alias("_ck"), F.col("customer_id"))
    joined = ids.join(F.broadcast(ranked), ranked["customer_key"] == ids["_ck"])
    return joined.select(
        F.col("sales_rank").cast("int").alias("sales_rank"), "customer_key", "customer_id", "total_sales", "n_orders"
    )


def customer_report(star: Star, as_of: AsOf = None) -> DataFrame:
    """Orders, products, sales and recency of every customer, those without sales included."""
    sales = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("n_orders"),
        F.countDistinct("product_key").alias("n_products"),
        _total("sales_amount").alias("total_sales"),
        _total("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = star.dim_customers.df.select("customer_key", "customer_id", "country")
    zero = F.lit(0).cast("bigint")
    counts = {name: F.coalesce(name, zero) for name in ("n_orders", "n_products", "total_sales", "total_quantity")}
    return (
        customers.join(sales, "customer_key", "left")
        .withColumns(counts)
        .withColumn("days_since_last_order", F.datediff(F.lit(as_of_value(as_of).date()), "last_order_date"))
        .withColumn("average_order_value", F.when(F.col("n_orders") > 0, F.col("total_sales") / F.col("n_orders")))
    )


def product_year_performance(star: Star) -> DataFrame:
    """Yearly sales of each product beside its previous year and its yearly average.

    The totals have one row per product and year, so a product's few years meet in
    the windows, never its sales lines.
    """
    dated = star.lines(customer=None).where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
    yearly = dated.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        _total("sales_amount").alias("total_sales")
    )
    product = Window.partitionBy("product_key")
    year_before = product.orderBy("order_year").rangeBetween(-1, -1)
    compared = yearly.withColumn("previous_year_sales", F.max("total_sales").over(year_before))
    names = star.dim_products.df.select("product_key", "product_number", "product_name")
    return compared.withColumn("average_year_sales", F.avg("total_sales").over(product)).join(names, "product_key").select(
        "product_key",
        "order_year",
        "product_number",
        "product_name",
        "total_sales",
        "previous_year_sales",
        (F.col("total_sales") - F.col("previous_year_sales")).alias("sales_change"),
        "average_year_sales",
    )


def customer_retention(star: Star) -> DataFrame:
    """How many of the customers that first ordered in a month order again in each later one."""
    orders = star.lines(customer=["customer_id"]).where(
        F.col("customer_key").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count("*").alias("n_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_customers") / F.col("cohort_size"))


def sales_reconciliation(silver_sales: DataFrame, raw_amount: str, star: Star) -> DataFrame:
    """Lines and amounts per order year in bronze, silver and gold.

    ``silver_sales`` carries the unrepaired amount in ``raw_amount``, so one pass gives
    the bronze and the silver totals under the same parsed date.
    """
    lines = silver_sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count("*").alias("bronze_lines"),
        F.count("*").alias("silver_lines"),
        _total(raw_amount).alias("bronze_amount"),
        _total("sls_sales").alias("silver_amount"),
    )
    fact = star.lines(product=None, customer=None).groupBy(F.year("order_date").alias("fact_year")).agg(
        F.count("*").alias("fact_lines"), _total("sales_amount").alias("fact_amount")
    )
    joined = lines.join(fact, F.col("order_year").eqNullSafe(F.col("fact_year")))
    return joined.select(
        "order_year", "bronze_lines", "silver_lines", "fact_lines", "bronze_amount", "silver_amount", "fact_amount"
    )
