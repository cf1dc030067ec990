"""Incremental loads: merge or append extract batches so silver always equals
a full rebuild over everything seen so far.

* Customers: the state is the *raw* winning row per ``cst_id`` (the tie order
  compares raw values, which cleaning would destroy).  A merge takes the first
  row per id over state and batch with the same partial-aggregating ``min`` as
  the full build; that operation is associative, commutative and idempotent,
  so batch split, order and repeats do not change the result.
* Products: the state is every raw version row tagged with its batch; merging
  batch ``b`` replaces the rows of ``b`` (so a repeat changes nothing) and
  recomputes end dates, which closes earlier versions when later ones arrive.
* Sales: each cleaned batch is appended once, recorded by batch id.

Every merge is one ``Warehouse.update`` (or ``append_batch``), so a stop during
a merge leaves the tables as before or after that batch, and merges that meet are
applied one after the other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first
from strata.plans.silver import CUSTOMER_KEEP_ORDER, clean_products, customer_rules, sales_rules
from strata.session import AsOf
from strata.sources.schemas import BRONZE_DDL, column_names
from strata.sources.warehouse import Warehouse

CUSTOMER_STATE = "customer_latest_raw"
CUSTOMER_TABLE = "customers_incremental"
PRODUCT_STATE = "product_versions_raw"
PRODUCT_TABLE = "products_incremental"
SALES_TABLE = "sales_incremental"


def merge_customer_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Upsert one batch of raw customer rows into the incremental customer table."""
    raw = batch.select(*column_names(BRONZE_DDL["crm_cust_info"]))

    def merged(current: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        seen = current[CUSTOMER_STATE].unionByName(raw) if CUSTOMER_STATE in current else raw
        winners = keep_first(seen, ["cst_id"], CUSTOMER_KEEP_ORDER)
        return {CUSTOMER_STATE: winners, CUSTOMER_TABLE: customer_rules(winners)}

    wh.update("silver", merged)


def merge_product_batch(wh: Warehouse, batch: DataFrame, batch_id: str, as_of: AsOf = None) -> None:
    """Merge one batch of raw product versions; end dates of all versions are rebuilt."""
    raw = batch.select(*column_names(BRONZE_DDL["crm_prd_info"])).withColumn("batch_id", F.lit(batch_id))

    def merged(current: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        versions = raw
        if PRODUCT_STATE in current:
            versions = current[PRODUCT_STATE].where(F.col("batch_id") != F.lit(batch_id)).unionByName(raw)
        return {PRODUCT_STATE: versions, PRODUCT_TABLE: clean_products(versions.drop("batch_id"), as_of, stamp=False)}

    wh.update("silver", merged)


def append_sales_batch(wh: Warehouse, batch: DataFrame, batch_id: str) -> bool:
    """Clean one sales batch and append it once; False when it was already loaded."""
    return wh.append_batch("silver", SALES_TABLE, sales_rules(batch), batch_id)
