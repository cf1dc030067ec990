"""Patterns in the sales lines: baskets, price outliers, buying spells and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.baskets import frequent_sets
from strata.operators.joins import lookup_join
from strata.plans.gold import Star
from strata.plans.silver import sales_rules

# Customers whose yearly sales one task sorts, however many there are in all.
CUSTOMERS_PER_TASK = 10_000


def products_bought_together(sales: DataFrame, min_orders: int = 3, one_in: int = 10_000) -> DataFrame:
    """Sets of two or more products that stand together in enough orders.

    Enough are ``min_orders`` orders, and one in ``one_in`` of all orders. Returns
    ``products, n_orders, share, lift``. ``lift`` compares the set's share of the orders
    with what it would be if its products were bought independently. Sets are grown
    from frequent ones only; at most ``one_in`` times the mean order size are frequent
    on their own.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    lines = lines.select(F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("item")).distinct()
    total = lines.select("basket").distinct().count()
    if total == 0:
        return sales.sparkSession.createDataFrame([], "products array<string>, n_orders bigint, share double, lift double")
    found = frequent_sets(lines, max(min_orders, -(-total // one_in)))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("n") / total).alias("single_share"))
    sets = found.where(F.size("items") > 1).select(F.col("items").alias("products"), F.col("n").alias("n_orders"))
    priced = sets.select("*", F.explode("products").alias("product")).join(F.broadcast(single), "product")
    shares = F.sort_array(F.collect_list(F.struct("product", "single_share")))
    by_chance = F.aggregate(shares, F.lit(1.0), lambda product, part: product * part["single_share"])
    return priced.groupBy("products", "n_orders").agg(by_chance.alias("by_chance")).select(
        "products",
        "n_orders",
        (F.col("n_orders") / total).alias("share"),
        (F.col("n_orders") / total / F.col("by_chance")).alias("lift"),
    )


def price_quartiles(lines: DataFrame, product: str, price: str) -> DataFrame:
    """``product, lower_quartile, upper_quartile``, exact, from the counts of each price."""
    counts = lines.groupBy(product, price).agg(F.count("*").alias("n"))
    up_to = Window.partitionBy(product).orderBy(price)
    ranked = counts.withColumn("up_to", F.sum("n").over(up_to)).withColumn("all", F.sum("n").over(Window.partitionBy(product)))
    return ranked.groupBy(product).agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("all"), F.col(price))).alias("lower_quartile"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("all"), F.col(price))).alias("upper_quartile"),
    )


def product_price_outliers(sales_loads: DataFrame, factor: int = 3) -> DataFrame:
    """Sales lines priced further from the product's middle half than ``factor`` times its width.

    Best sellers are joined to their quartiles in several tasks.
    """
    lines = sales_rules(sales_loads, also=["loaded_at"]).where(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull())
    quartiles = price_quartiles(lines, "sls_prd_key", "sls_price").withColumnRenamed("sls_prd_key", "product")
    joined = lookup_join(lines, quartiles, "sls_prd_key", "product", quartiles.count())
    low, high, price = (F.col(name).cast("bigint") for name in ("lower_quartile", "upper_quartile", "sls_price"))
    return joined.where((low - price > factor * (high - low)) | (price - high > factor * (high - low))).select(
        "loaded_at", "sls_ord_num", "sls_prd_key", "sls_quantity", "sls_price", "lower_quartile", "upper_quartile"
    )


def customer_buying_spells(silver_sales: DataFrame, gap_days: int = 90) -> DataFrame:
    """Each customer's spells of orders that are at most ``gap_days`` days apart.

    Only a customer's distinct order dates meet in a window; the lines of a customer
    who buys every day are summed up before.
    """
    customer = Window.partitionBy("sls_cust_id")
    orders = (
        silver_sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", "sls_order_dt", "sls_ord_num")
        .agg(F.count("*").alias("lines"), F.sum("sls_sales").alias("sales"))
    )
    dates = orders.select("sls_cust_id", "sls_order_dt").distinct()
    before = F.lag("sls_order_dt").over(customer.orderBy("sls_order_dt"))
    starts = dates.withColumn("begins", F.coalesce(F.datediff("sls_order_dt", before) > gap_days, F.lit(True)))
    first = F.max(F.when(F.col("begins"), F.col("sls_order_dt"))).over(customer.orderBy("sls_order_dt"))
    spells = starts.withColumn("first_order_dt", first).drop("begins")
    totals = orders.join(spells, ["sls_cust_id", "sls_order_dt"]).groupBy("sls_cust_id", "first_order_dt").agg(
        F.max("sls_order_dt").alias("last_order_dt"),
        F.count_distinct("sls_ord_num").alias("n_orders"),
        F.sum("lines").alias("n_lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
    )
    ended = F.lag("last_order_dt").over(customer.orderBy("first_order_dt"))
    return totals.withColumn("pause_days", F.datediff("first_order_dt", ended))


def mark_first_of_customer(per_customer: DataFrame, names: list[str], partitions: int) -> DataFrame:
    """Add ``first_<grouping id>`` for every combination of the three columns ``names``.

    It is 1 on one row of each customer and group of values of the combination, so its sum
    is the number of customers. Combinations that begin alike share a sort.
    """
    known = F.col("customer_id").isNotNull()
    out = per_customer.repartition(partitions, "customer_id").withColumn("first_0", known.cast("int"))
    for start in range(len(names)):
        order = names[start:] + names[:start]
        for length in range(min(start, 1), len(names)):
            kept = order[:length]
            grouping_id = sum(1 << place for place, name in enumerate(reversed(names)) if name not in kept)
            group = Window.partitionBy("customer_id", *kept).orderBy(*order[length:])
            out = out.withColumn(f"first_{grouping_id}", (known & (F.row_number().over(group) == 1)).cast("int"))
    return out


def sales_subtotals(star: Star) -> DataFrame:
    """Sales by country, category and order year, with the subtotals of every combination.

    ``by_country``, ``by_category`` and ``by_year`` tell which of them a row is split by.
    Customers are marked where each combination counts them, so that lines are summed to
    the finest groups at once and only those are repeated for the eight combinations.
    """
    dimensions = {"country": "by_country", "category": "by_category", "order_year": "by_year"}
    lines = star.lines(product=["category"], customer=["country", "customer_id"]).withColumn("order_year", F.year("order_date"))
    per_customer = lines.groupBy(*dimensions, "customer_id").agg(F.sum("sales_amount").alias("sales"), F.count("*").alias("lines"))
    marks = [f"first_{grouping_id}" for grouping_id in range(1 << len(dimensions))]
    sums = [F.sum(name).alias(name) for name in ("sales", "lines", *marks)]
    partitions = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), star.dim_customers.count // CUSTOMERS_PER_TASK)
    marked = mark_first_of_customer(per_customer, list(dimensions), partitions)
    totals = marked.groupBy(*dimensions).agg(*sums).cube(*dimensions).agg(
        *[(F.grouping(name) == 0).alias(flag) for name, flag in dimensions.items()],
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
        F.sum("lines").alias("n_lines"),
        F.element_at(F.array(*[F.sum(name) for name in marks]), (F.grouping_id() + 1).cast("int")).alias("n_customers"),
    )
    return totals.select(*dimensions.values(), *dimensions, "total_sales", "n_lines", "n_customers")
