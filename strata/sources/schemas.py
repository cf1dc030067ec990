"""Declared schemas of the bronze, silver and gold tables.

The source systems declare no key or constraint, so every column is nullable.
Strings are limited to 50 characters in the stored tables (``VARCHAR_LIMIT``).
"""

from __future__ import annotations

from pyspark.sql import types as T

VARCHAR_LIMIT = 50

# Bronze: the six extracts exactly as the source systems send them.
BRONZE_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

BRONZE_TABLES = tuple(BRONZE_DDL)

# Raw text lines of later extract files, one row per line as it arrived.
EXTRACT_LINES_DDL = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
#: Sales lines of monthly loads, with the time at which their load arrived.
SALES_LOADS_DDL = "loaded_at timestamp_ntz, " + BRONZE_DDL["crm_sales_details"]

# Silver: cleaned tables, named like their bronze sources, stamped with the load time.
SILVER_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_created_at timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
    "prd_line string, prd_start_dt date, prd_end_dt date, dwh_created_at timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "dwh_created_at timestamp_ntz",
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_created_at timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_created_at timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_created_at timestamp_ntz",
}

# Gold: the star schema.
GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, birthdate date, "
    "creation_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, cost int, "
    "product_line string, start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "ship_date date, due_date date, sales_amount int, quantity int, price int",
}


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def columns(ddl: str) -> list[tuple[str, str]]:
    """``name type, ...`` as ``[(name, type), ...]``."""
    out = []
    for part in ddl.split(","):
        name, type_name = part.split()
        out.append((name, type_name))
    return out


def struct(ddl: str) -> T.StructType:
    """A nullable ``StructType`` for a ``name type, ...`` column list (usable without a session)."""
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t], True) for n, t in columns(ddl)])


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in columns(ddl)]


def without_stamp(ddl: str) -> str:
    """The silver column list minus the audit column."""
    return ", ".join(f"{n} {t}" for n, t in columns(ddl) if n != "dwh_created_at")
