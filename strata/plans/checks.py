"""Checks on the silver layer (Q1..Q34) and their summary.

Every check returns its offending rows or values.  ``silver_check_summary``
counts all 34 without scanning a table once per check: the row rules of a
table are counted together in one ``count_if`` pass, the latest row of each
customer is found once for all checks, and checks that return the same rows
(Q22/Q31, Q26/Q32) are counted once.  A
failing check never stops the run; zero means clean, and Q9, Q21 and Q25 are
warnings by design (see their functions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import quality as Q
from strata.operators.joins import not_in, orphans
from strata.operators.ordering import keys
from strata.session import AsOf, as_of_value, ensure_checkpoint_dir
from strata.sources.schemas import SILVER_DDL, column_names, without_stamp

FLOOR_DATE = dt.date(1900, 1, 1)

CUSTOMER_COLUMNS = column_names(without_stamp(SILVER_DDL["crm_cust_info"]))
PRODUCT_COLUMNS = column_names(without_stamp(SILVER_DDL["crm_prd_info"]))
SALES_COLUMNS = column_names(without_stamp(SILVER_DDL["crm_sales_details"]))
DEMOGRAPHICS_COLUMNS = ["cid", "bdate", "gen"]
LOCATION_COLUMNS = ["cid", "cntry"]
CATEGORY_COLUMNS = ["id", "cat", "subcat", "maintenance"]

# Intended key of each silver table: check id, table, key columns.
KEY_CHECKS = [
    ("Q1", "crm_cust_info", ["cst_id"]),
    ("Q6", "crm_prd_info", ["prd_id"]),
    ("Q12", "crm_sales_details", ["sls_ord_num", "sls_prd_key"]),
    ("Q18", "erp_cust_az12", ["cid"]),
    ("Q23", "erp_loc_a101", ["cid"]),
    ("Q27", "erp_px_cat_g1v2", ["id"]),
]

# Text columns inspected for padding: check id, table, columns.
PADDING_CHECKS = [
    ("Q2", "crm_cust_info", ["cst_firstname", "cst_lastname", "cst_key"]),
    ("Q7", "crm_prd_info", ["prd_nm", "prd_key"]),
    ("Q13", "crm_sales_details", ["sls_ord_num"]),
    ("Q19", "erp_cust_az12", ["cid"]),
    ("Q24", "erp_loc_a101", ["cntry"]),
    ("Q28", "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
]

# Decoded columns and their allowed labels: check id, table, column, labels.
DOMAIN_CHECKS = [
    ("Q3", "crm_cust_info", "cst_gndr", C.GENDER_LABELS),
    ("Q4", "crm_cust_info", "cst_marital_status", C.MARITAL_LABELS),
    ("Q8", "crm_prd_info", "prd_line", C.PRODUCT_LINE_LABELS),
    ("Q20", "erp_cust_az12", "gen", C.GENDER_LABELS),
    ("Q25", "erp_loc_a101", "cntry", C.COUNTRY_LABELS),
]

TABLE_LABELS = {
    "crm_cust_info": "customers",
    "crm_prd_info": "products",
    "crm_sales_details": "sales",
    "erp_cust_az12": "demographics",
    "erp_loc_a101": "locations",
    "erp_px_cat_g1v2": "categories",
}


# ---------------------------------------------------------------- row rules


def customer_date_rule(as_of: AsOf = None) -> Column:
    """Q5: creation date NULL, before 1900-01-01 or after the load date."""
    return Q.date_sanity_rule(["cst_create_date"], as_of_value(as_of).date(), ["cst_create_date"], FLOOR_DATE)


def product_date_rule(as_of: AsOf = None) -> Column:
    """Q9 (warning): start or end NULL, start after end, start before 1900 or after today.

    A NULL end marks the current version, so every current version is reported.
    """
    today = as_of_value(as_of).date()
    start, end = F.col("prd_start_dt"), F.col("prd_end_dt")
    return Q.not_null_rule(["prd_start_dt", "prd_end_dt"]) | F.coalesce(
        (start > end) | (start < F.lit(FLOOR_DATE)) | (start > F.lit(today)), F.lit(False)
    )


def sales_date_rule(as_of: AsOf = None) -> Column:
    """Q14: a date NULL or after today; order after ship or due, or before 1900."""
    today = as_of_value(as_of).date()
    dates = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    return Q.date_sanity_rule(dates, today, ["sls_order_dt"], FLOOR_DATE) | Q.order_rule(
        [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")]
    )


def sales_measure_rule() -> Column:
    """Q15: a measure NULL or <= 0, or amount != quantity * price."""
    return Q.measures_rule("sls_sales", "sls_quantity", "sls_price", positive=True)


def birthdate_rule(as_of: AsOf = None) -> Column:
    """Q21 (warning): birth date NULL, before 1900 or after the load date.

    Cleaning nulls future birth dates, so those rows are reported as NULL.
    """
    return Q.date_sanity_rule(["bdate"], as_of_value(as_of).date(), ["bdate"], FLOOR_DATE)


def category_blank_rule() -> Column:
    """Q29: group, subcategory or maintenance empty after trimming."""
    return Q.blank_rule(["cat", "subcat", "maintenance"])


# ---------------------------------------------------------------- checks


def key_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """Q1, Q6, Q12, Q18, Q23, Q27: keys that repeat or are NULL, with counts."""
    parts = []
    for check_id, table, key_cols in KEY_CHECKS:
        found = Q.check_key(silver[table], key_cols)
        key_2 = F.col(key_cols[1]).cast("string") if len(key_cols) > 1 else F.lit(None).cast("string")
        parts.append(
            found.select(
                F.lit(check_id).alias("check_id"),
                F.col(key_cols[0]).cast("string").alias("key_1"),
                key_2.alias("key_2"),
                F.col("duplicate_count").cast("bigint").alias("duplicate_count"),
            )
        )
    return _union(parts)


def padding_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """Q2, Q7, Q13, Q19, Q24, Q28: padded values per column, with row counts."""
    parts = []
    for check_id, table, cols in PADDING_CHECKS:
        found = Q.padded_values(silver[table], cols)
        parts.append(found.select(F.lit(check_id).alias("check_id"), "column_name", "value", "n_rows"))
    return _union(parts)


def domain_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """Q3, Q4, Q8, Q20, Q25: distinct decoded values outside their label sets.

    Q25 is a warning: cleaning passes unknown countries through unchanged.
    """
    parts = []
    for check_id, table, col, allowed in DOMAIN_CHECKS:
        found = Q.check_domain(silver[table], col, allowed)
        parts.append(found.select(F.lit(check_id).alias("check_id"), "value"))
    return _union(parts)


def customer_date_check(silver: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    return silver["crm_cust_info"].where(customer_date_rule(as_of)).select(*CUSTOMER_COLUMNS)


def product_date_check(silver: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    return silver["crm_prd_info"].where(product_date_rule(as_of)).select(*PRODUCT_COLUMNS)


# Neighbour order within a product number; the trailing columns only make the
# order total when one number is used under two category prefixes.
OVERLAP_ORDER = keys("prd_start_dt", "prd_id", "prd_end_dt", "cat_id")


def product_history_overlap(silver: dict[str, DataFrame]) -> DataFrame:
    """Q10: versions starting on or before the preceding version's end.

    Neighbours only, per shortened product number; an open-ended predecessor
    (NULL end) is not an overlap.
    """
    found = Q.check_overlap(silver["crm_prd_info"], "prd_key", "prd_start_dt", "prd_end_dt", OVERLAP_ORDER)
    return found.select("prd_key", "prd_start_dt", "prd_end_dt", "prev_end_dt")


def product_category_orphans(silver: dict[str, DataFrame]) -> DataFrame:
    """Q11 (NULL or NOT IN the category ids) and Q30 (no equal category id)."""
    products = silver["crm_prd_info"].select("cat_id")
    categories = silver["erp_px_cat_g1v2"]
    q11 = products.where(F.col("cat_id").isNull()).unionByName(not_in(products, "cat_id", categories, "id"))
    q30 = orphans(products, "cat_id", categories, "id")
    return _union(
        [
            q11.select(F.lit("Q11").alias("check_id"), "cat_id").distinct(),
            q30.select(F.lit("Q30").alias("check_id"), "cat_id").distinct(),
        ]
    )


def sales_date_check(silver: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    return silver["crm_sales_details"].where(sales_date_rule(as_of)).select(*SALES_COLUMNS)


def sales_measure_check(silver: dict[str, DataFrame]) -> DataFrame:
    return silver["crm_sales_details"].where(sales_measure_rule()).select(*SALES_COLUMNS)


def sales_orphan_products(silver: dict[str, DataFrame]) -> DataFrame:
    """Q16: sales lines whose product number matches no product version."""
    return orphans(silver["crm_sales_details"], "sls_prd_key", silver["crm_prd_info"], "prd_key").select(
        *SALES_COLUMNS
    )


def sales_orphan_customers(silver: dict[str, DataFrame]) -> DataFrame:
    """Q17: sales lines whose customer id matches no customer."""
    return orphans(silver["crm_sales_details"], "sls_cust_id", silver["crm_cust_info"], "cst_id").select(
        *SALES_COLUMNS
    )


def demographics_birthdate_check(silver: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    return silver["erp_cust_az12"].where(birthdate_rule(as_of)).select(*DEMOGRAPHICS_COLUMNS)


def demographics_orphans(silver: dict[str, DataFrame]) -> DataFrame:
    """Q22 (and Q31): demographics whose id matches no customer key exactly."""
    return orphans(silver["erp_cust_az12"], "cid", silver["crm_cust_info"], "cst_key").select(*DEMOGRAPHICS_COLUMNS)


def location_orphans(silver: dict[str, DataFrame]) -> DataFrame:
    """Q26 (and Q32): locations whose id matches no customer key exactly."""
    return orphans(silver["erp_loc_a101"], "cid", silver["crm_cust_info"], "cst_key").select(*LOCATION_COLUMNS)


def category_blank_check(silver: dict[str, DataFrame]) -> DataFrame:
    return silver["erp_px_cat_g1v2"].where(category_blank_rule()).select(*CATEGORY_COLUMNS)


def orphan_counts(silver: dict[str, DataFrame]) -> DataFrame:
    """Q33 and Q34 in one row: sales lines missing a product, missing a customer.

    Lines are counted per key before the keys are compared, so lines are not shuffled.
    (An anti join would be moved below the count.)
    """
    missing = []
    names = ["sales_missing_products", "sales_missing_customers"]
    parents = [("sls_prd_key", "crm_prd_info", "prd_key"), ("sls_cust_id", "crm_cust_info", "cst_id")]
    for name, (key, parent, parent_key) in zip(names, parents):
        lines = silver["crm_sales_details"].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = silver[parent].select(F.col(parent_key).alias("_known")).distinct()
        unknown = lines.join(known, F.col(key) == F.col("_known"), "left").where(F.col("_known").isNull())
        missing.append(unknown.select(*[(F.col("n") if name == other else F.lit(0).cast("bigint")).alias(other) for other in names]))
    return _union(missing).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- summary


def _count(df: DataFrame, check_id: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(check_id).alias("check_id"), F.lit(TABLE_LABELS[table]).alias("table_name"), "n_rows"
    )


def _row_rule_counts(
    df: DataFrame, table: str, rules: list[tuple[str, Column]], counts: list[tuple[str, Column]] = ()
) -> DataFrame:
    """Count several checks over one table in a single pass, one row per check.

    ``rules`` are row predicates (rows where one is TRUE are counted);
    ``counts`` are aggregate columns that already are a check's count.
    """
    aggs = [F.count_if(rule).cast("bigint").alias(check_id) for check_id, rule in rules]
    aggs += [agg.cast("bigint").alias(check_id) for check_id, agg in counts]
    ids = [check_id for check_id, _ in [*rules, *counts]]
    stack = ", ".join(f"'{check_id}', `{check_id}`" for check_id in ids)
    return df.agg(*aggs).select(
        F.expr(f"stack({len(ids)}, {stack}) AS (check_id, n_rows)"),
    ).select("check_id", F.lit(TABLE_LABELS[table]).alias("table_name"), "n_rows")


def _distinct_outside(col: str, allowed) -> Column:
    """Number of distinct non-NULL values of ``col`` outside ``allowed`` (a domain check's row count)."""
    return F.count_distinct(F.when(~F.col(col).isin(*allowed), F.col(col)))


def silver_check_summary(silver: dict[str, DataFrame], as_of: AsOf = None) -> DataFrame:
    """(check_id, table_name, n_rows) for Q1..Q34."""
    ensure_checkpoint_dir(silver["crm_cust_info"].sparkSession)
    silver = {**silver, "crm_cust_info": silver["crm_cust_info"].checkpoint()}
    padding = {check_id: (table, cols) for check_id, table, cols in PADDING_CHECKS}
    row_rules = {
        "crm_cust_info": [("Q2", Q.whitespace_rule(padding["Q2"][1])), ("Q5", customer_date_rule(as_of))],
        "crm_prd_info": [("Q7", Q.whitespace_rule(padding["Q7"][1])), ("Q9", product_date_rule(as_of))],
        "crm_sales_details": [
            ("Q13", Q.whitespace_rule(padding["Q13"][1])),
            ("Q14", sales_date_rule(as_of)),
            ("Q15", sales_measure_rule()),
        ],
        "erp_cust_az12": [("Q19", Q.whitespace_rule(padding["Q19"][1])), ("Q21", birthdate_rule(as_of))],
        "erp_loc_a101": [("Q24", Q.whitespace_rule(padding["Q24"][1]))],
        "erp_px_cat_g1v2": [("Q28", Q.whitespace_rule(padding["Q28"][1])), ("Q29", category_blank_rule())],
    }
    domain_counts: dict[str, list[tuple[str, Column]]] = {}
    for check_id, table, col, allowed in DOMAIN_CHECKS:
        domain_counts.setdefault(table, []).append((check_id, _distinct_outside(col, allowed)))
    parts = [_row_rule_counts(silver[t], t, rules, domain_counts.get(t, [])) for t, rules in row_rules.items()]
    for check_id, table, key_cols in KEY_CHECKS:
        parts.append(_count(Q.check_key(silver[table], key_cols), check_id, table))
    parts.append(_count(product_history_overlap(silver), "Q10", "crm_prd_info"))
    cat_orphans = product_category_orphans(silver)
    for check_id in ("Q11", "Q30"):
        parts.append(_count(cat_orphans.where(F.col("check_id") == check_id), check_id, "crm_prd_info"))
    # Q33 and Q34 report both numbers of orphans as one row each.
    counts = "'Q16', sales_missing_products, 'Q17', sales_missing_customers, 'Q33', 1L, 'Q34', 1L"
    parts.append(
        orphan_counts(silver)
        .select(F.expr(f"stack(4, {counts}) AS (check_id, n_rows)"))
        .select("check_id", F.lit(TABLE_LABELS["crm_sales_details"]).alias("table_name"), "n_rows")
    )
    for check_ids, orphaned, table in (
        (("Q22", "Q31"), demographics_orphans(silver), "erp_cust_az12"),
        (("Q26", "Q32"), location_orphans(silver), "erp_loc_a101"),
    ):
        counted = _count(orphaned, "", table).drop("check_id")
        both = F.explode(F.array(*[F.lit(check_id) for check_id in check_ids])).alias("check_id")
        parts.append(counted.select(both, "table_name", "n_rows"))
    return _union(parts)
