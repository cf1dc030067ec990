"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with gap-free surrogate keys in a global order
(``number_rows``: range partitioning plus per-partition offsets, never a
single-task window).  Numbering checkpoints each dimension, so the fact joins a
fixed, already-counted table: the dimension side is broadcast when its exact
row count is small. Otherwise best-selling products are still broadcast, and the
join shuffles the other lines, with hot keys (the house account) salted across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import prefer_source
from strata.operators.history import current_rows
from strata.operators.joins import (
    KEY_ROW_BYTES,
    LOOKUP_ROW_BYTES,
    common_keys_join,
    enrich,
    left_lookup,
    lookup_join,
)
from strata.operators.numbering import Numbered, number_rows
from strata.operators.ordering import keys
from strata.sources.schemas import GOLD_DDL, column_names

DIM_CUSTOMER_COLUMNS = column_names(GOLD_DDL["dim_customers"])
DIM_PRODUCT_COLUMNS = column_names(GOLD_DDL["dim_products"])


def customer_rows(silver: dict[str, DataFrame]) -> DataFrame:
    """Silver customers left-joined to every demographics and location row.

    Joins compare ``cid`` with the untrimmed ``cst_key`` exactly; a repeated
    ERP id multiplies the customer's rows.  Output keeps the silver names plus
    ``bdate``, ``gen`` and ``cntry``.
    """
    customers = silver["crm_cust_info"].drop("dwh_created_at")
    demographics = silver["erp_cust_az12"].select("cid", "bdate", "gen")
    locations = silver["erp_loc_a101"].select("cid", "cntry")
    return enrich(customers, [(demographics, "cst_key", "cid"), (locations, "cst_key", "cid")])


def customer_dimension_rows(silver: dict[str, DataFrame]) -> DataFrame:
    """Dimension columns before numbering; CRM gender wins over ERP gender."""
    return customer_rows(silver).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("creation_date"),
    )


def customer_dimension(silver: dict[str, DataFrame]) -> Numbered:
    """``dim_customers``: keys 1..N by customer id, then the other columns."""
    rows = customer_dimension_rows(silver)
    return number_rows(rows, keys(*DIM_CUSTOMER_COLUMNS[1:]), "customer_key")


def product_dimension_rows(silver: dict[str, DataFrame]) -> DataFrame:
    """Current product versions with their category (repeated ids multiply)."""
    products = current_rows(silver["crm_prd_info"], "prd_end_dt").drop("dwh_created_at")
    categories = silver["erp_px_cat_g1v2"].select("id", "cat", "subcat", "maintenance")
    joined = left_lookup(products, categories, "cat_id", "id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"] + [
    c for c in DIM_PRODUCT_COLUMNS[1:] if c not in ("start_date", "product_number", "product_id")
]


def product_dimension(silver: dict[str, DataFrame]) -> Numbered:
    """``dim_products``: keys 1..N by start date, product number, id, then the rest."""
    rows = product_dimension_rows(silver)
    numbered = number_rows(rows, keys(*PRODUCT_KEY_ORDER), "product_key")
    return Numbered(numbered.df.select(*DIM_PRODUCT_COLUMNS), numbered.count)


def repeated_keys(dim: Numbered, key: str) -> tuple[DataFrame, int]:
    """``_business_key``, once for each dimension row of a key with several, and how many that are."""
    several = dim.df.groupBy(F.col(key).alias("_business_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    several = several.where(F.col("_business_key").isNotNull())
    count = several.agg(F.sum("_rows")).first()[0] or 0
    return several.select("_business_key", F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_row")).drop("_row"), count


def sales_lines(
    silver_sales: DataFrame,
    dim_products: Numbered,
    dim_customers: Numbered,
    product: Sequence[str] | None = (),
    customer: Sequence[str] | None = (),
) -> DataFrame:
    """The fact's columns, and attributes of the product and customer if asked for.

    Every line is kept; a business key with several dimension rows multiplies
    the line; a NULL or unknown key gives a NULL surrogate key. The current
    product version is used whatever the order date. Attributes come with the
    lookup that finds the surrogate key, so a line is joined to a dimension once.
    With ``None`` for attributes, that surrogate key is left out too: then lines only need
    to meet the keys that multiply them. Columns that are no longer needed are dropped
    before each join, which shuffles the rest.
    """
    lines = silver_sales.drop("dwh_created_at")
    for dim, key, dim_key, surrogate, wanted, join in (
        (dim_products, "sls_prd_key", "product_number", "product_key", product, common_keys_join),
        (dim_customers, "sls_cust_id", "customer_id", "customer_key", customer, partial(lookup_join, few_per_key=True)),
    ):
        if wanted is None:
            repeated, count = repeated_keys(dim, dim_key)
            lines = lookup_join(lines, repeated, key, "_business_key", count, row_bytes=KEY_ROW_BYTES, few_per_key=True).drop(key)
            continue
        lookup = dim.df.select(F.col(dim_key).alias("_business_key"), surrogate, *wanted)
        row_bytes = LOOKUP_ROW_BYTES + 48 * len(wanted)
        lines = join(lines, lookup, key, "_business_key", dim.count, row_bytes=row_bytes).drop(key)
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        *(["product_key"] if product is not None else []),
        *(["customer_key"] if customer is not None else []),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *(product or ()),
        *(customer or ()),
    )


@dataclass
class Star:
    """The gold objects of one run: numbered dimensions, and the sales they key."""

    dim_customers: Numbered
    dim_products: Numbered
    silver_sales: DataFrame

    @property
    def fact_sales(self) -> DataFrame:
        return self.lines()

    def lines(self, product: Sequence[str] | None = (), customer: Sequence[str] | None = ()) -> DataFrame:
        """Fact rows with attributes of their product and customer; see ``sales_lines``."""
        return sales_lines(self.silver_sales, self.dim_products, self.dim_customers, product, customer)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers.df,
            "dim_products": self.dim_products.df,
            "fact_sales": self.fact_sales,
        }


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Both dimensions and the fact, all from the same silver tables."""
    return Star(customer_dimension(silver), product_dimension(silver), silver["crm_sales_details"])


def star_join(star: Star) -> DataFrame:
    """Wide sales export: fact rows with product and customer attributes."""
    product = ["product_number", "product_name", "category", "subcategory"]
    customer = ["customer_number", "country", "gender"]
    return star.lines(product, customer).drop("ship_date", "due_date")
