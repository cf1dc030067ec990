"""Histories: sales with the product version of their date, and the versions of a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first
from strata.operators.joins import lookup_join
from strata.plans.silver import CUSTOMER_KEEP_ORDER, customer_rules


def sales_with_valid_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each silver sales line with the product versions valid on its order date.

    A version is valid from its start date to its end date, both included; without an
    end date it is still valid, without a start date it never was. A line without a
    valid version stays, with NULLs. A product's versions travel as one array, so a
    line meets one lookup row and a best seller's lines spread over tasks.
    """
    version = F.struct(
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )
    started = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    histories = started.groupBy(F.col("prd_key").alias("_number")).agg(F.collect_list(version).alias("_versions"))
    lines = lookup_join(sales, histories, "sls_prd_key", "_number", started.count(), row_bytes=256)
    valid = F.filter(
        "_versions",
        lambda v: (v["start_date"] <= F.col("sls_order_dt"))
        & (v["end_date"].isNull() | (v["end_date"] >= F.col("sls_order_dt"))),
    )
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.explode_outer(valid).alias("_version"),
    ).select("*", "_version.*").drop("_version")


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Every version of a customer's names, marital status and gender, with its validity dates.

    Rows without an id or a date are left out; of several rows on a date the first in the
    order of the customer cleaning counts. A version lasts until the values change. Only
    a customer's distinct dates meet in a window.
    """
    dated = crm_cust_info.where("cst_create_date IS NOT NULL")
    daily = customer_rules(keep_first(dated, ["cst_id", "cst_create_date"], CUSTOMER_KEEP_ORDER[1:]))
    values = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    in_order = Window.partitionBy("cst_id").orderBy("cst_create_date")
    version = F.struct(*values)
    starts = daily.withColumn("before", F.lag(version).over(in_order)).where(~F.col("before").eqNullSafe(version))
    next_start = F.lead("cst_create_date").over(in_order)
    return starts.select("cst_id", F.col("cst_create_date").alias("valid_from"), F.date_sub(next_start, 1).alias("valid_to"), *values)
