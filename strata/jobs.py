"""Runnable jobs: each reads the bronze extracts from a folder of Parquet tables
(``<tables_dir>/<name>.parquet``), runs one piece of the warehouse and returns
its result as a DataFrame.

Jobs that the warehouse publishes (silver tables, gold objects, summaries,
quarantine) write through the shared warehouse (``Warehouse.shared``) and
return what they read back.  ``as_of`` is the load time; it defaults to the
extract cut-off so repeated runs give identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import not_in
from strata.operators.profile import profile_tables
from strata.plans import checks as K
from strata.plans import gold as G
from strata.plans import gold_checks as V
from strata.plans import profiling as B
from strata.plans import refresh as R
from strata.plans import changes, history, identifiers, reports, sales_patterns
from strata.plans.silver import SILVER_BUILDERS, build_silver, clean_products, clean_sales, sales_rules
from strata.session import EXTRACT_CUTOFF, AsOf
from strata.sources import extracts as X
from strata.sources.csv_files import conform
from strata.sources.schemas import SILVER_DDL
from strata.sources.tables import read_bronze, read_bronze_table, read_extract_lines, read_sales_loads
from strata.sources.warehouse import Warehouse


def _silver(spark: SparkSession, tables_dir: str, as_of: AsOf) -> dict[str, DataFrame]:
    return build_silver(read_bronze(spark, tables_dir), as_of)


def _publish_silver(spark: SparkSession, tables_dir: str, table: str, as_of: AsOf) -> DataFrame:
    built = SILVER_BUILDERS[table](read_bronze_table(spark, tables_dir, table), as_of)
    wh = Warehouse.shared(spark)
    wh.commit("silver", {table: conform(built, SILVER_DDL[table])})
    return wh.table("silver", table)


def _star(spark: SparkSession, tables_dir: str, as_of: AsOf) -> G.Star:
    return G.build_star(_silver(spark, tables_dir, as_of))


def _publish_gold(spark: SparkSession, tables_dir: str, table: str, as_of: AsOf) -> DataFrame:
    """Publish the whole star, so that no fact stays behind with another run's keys."""
    wh = Warehouse.shared(spark)
    wh.commit("gold", _star(spark, tables_dir, as_of).tables())
    return wh.table("gold", table)


# ------------------------------------------------------------------ silver


def silver_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM customers: latest row per id, trimmed names, decoded codes."""
    return _publish_silver(spark, tables_dir, "crm_cust_info", as_of)


def silver_products(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM product versions with category id and rebuilt validity windows."""
    return _publish_silver(spark, tables_dir, "crm_prd_info", as_of)


def silver_sales(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM sales lines: parsed dates, repaired amount and price."""
    return _publish_silver(spark, tables_dir, "crm_sales_details", as_of)


def silver_demographics(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned ERP demographics: NAS prefix stripped, future births nulled, gender decoded."""
    return _publish_silver(spark, tables_dir, "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned ERP locations: hyphen-free ids, standardised country aliases."""
    return _publish_silver(spark, tables_dir, "erp_loc_a101", as_of)


def silver_categories(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """ERP product categories copied into silver with the load stamp."""
    return _publish_silver(spark, tables_dir, "erp_px_cat_g1v2", as_of)


def load_silver(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """All six silver tables in one all-or-nothing commit; row count per table."""
    return R.load_silver(Warehouse.shared(spark), read_bronze(spark, tables_dir), as_of)


# ------------------------------------------------------------------ gold


def dim_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Customer dimension with gap-free surrogate keys, published to gold."""
    return _publish_gold(spark, tables_dir, "dim_customers", as_of)


def dim_products(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Product dimension (current versions) with gap-free surrogate keys, published to gold."""
    return _publish_gold(spark, tables_dir, "dim_products", as_of)


def fact_sales(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Sales fact, published together with both dimensions of the same run."""
    return _publish_gold(spark, tables_dir, "fact_sales", as_of)


def build_gold(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Publish the star schema from one silver build; row count per gold object."""
    return R.publish_gold(Warehouse.shared(spark), _silver(spark, tables_dir, as_of))


def sales_star_join(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Wide sales export: fact rows with product and customer attributes."""
    return G.star_join(_star(spark, tables_dir, as_of))


# ------------------------------------------------------------------ silver checks


def key_checks(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Intended keys of the six silver tables that repeat or are NULL, with their counts."""
    return K.key_checks(_silver(spark, tables_dir, as_of))


def padding_checks(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Padded values in the silver text columns the checks inspect, with row counts."""
    return K.padding_checks(_silver(spark, tables_dir, as_of))


def domain_checks(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Decoded silver codes outside their allowed labels."""
    return K.domain_checks(_silver(spark, tables_dir, as_of))


def category_blank_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver categories with a blank group, subcategory or maintenance flag."""
    return K.category_blank_check(_silver(spark, tables_dir, as_of))


def customer_date_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver customers with a missing, pre-1900 or future creation date."""
    return K.customer_date_check(_silver(spark, tables_dir, as_of), as_of)


def product_date_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver product versions with an implausible validity range (a warning)."""
    return K.product_date_check(_silver(spark, tables_dir, as_of), as_of)


def product_history_overlap(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Product versions starting on or before the previous version's end."""
    return K.product_history_overlap(_silver(spark, tables_dir, as_of))


def product_category_orphans(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Product category ids that are NULL or unknown, in NOT IN and anti-join form."""
    return K.product_category_orphans(_silver(spark, tables_dir, as_of))


def sales_date_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver sales lines with missing, misordered or out-of-range dates."""
    return K.sales_date_check(_silver(spark, tables_dir, as_of), as_of)


def sales_measure_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver sales lines whose measures are missing, non-positive or inconsistent."""
    return K.sales_measure_check(_silver(spark, tables_dir, as_of))


def sales_orphan_products(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver sales lines whose product number matches no product version."""
    return K.sales_orphan_products(_silver(spark, tables_dir, as_of))


def sales_orphan_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver sales lines whose customer id matches no customer."""
    return K.sales_orphan_customers(_silver(spark, tables_dir, as_of))


def demographics_birthdate_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver demographics with a missing or implausible birth date (a warning)."""
    return K.demographics_birthdate_check(_silver(spark, tables_dir, as_of), as_of)


def demographics_orphans(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver demographics whose id matches no customer key."""
    return K.demographics_orphans(_silver(spark, tables_dir, as_of))


def location_orphans(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Silver locations whose id matches no customer key."""
    return K.location_orphans(_silver(spark, tables_dir, as_of))


def orphan_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Sales lines without a product and without a customer, counted in one row."""
    return K.orphan_counts(_silver(spark, tables_dir, as_of))


def silver_checks_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """All 34 silver checks counted, stored as the silver check summary table."""
    return R.run_silver_checks(Warehouse.shared(spark), _silver(spark, tables_dir, as_of), as_of)


# ------------------------------------------------------------------ gold checks


def customer_fanout_check(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Customer ids that the ERP enrichment joins multiply."""
    return V.customer_fanout_check(_silver(spark, tables_dir, as_of))


def gender_resolution_preview(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Distinct CRM, ERP and resolved gender combinations."""
    return V.gender_resolution_preview(_silver(spark, tables_dir, as_of))


def fact_missing_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Fact rows with no customer, with their product."""
    return V.fact_missing_customers(_star(spark, tables_dir, as_of))


def gold_checks_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Row counts of the three gold-model checks."""
    silver = _silver(spark, tables_dir, as_of)
    return V.gold_check_summary(silver, G.build_star(silver))


# ------------------------------------------------------------------ reports


def sales_by_category_month(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Sales, quantity and lines per product category and order month."""
    return reports.sales_by_category_month(_star(spark, tables_dir, as_of))


def sales_by_country_year(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Sales, lines and distinct orders per customer country and order year."""
    return reports.sales_by_country_year(_star(spark, tables_dir, as_of))


def top_customers_by_sales(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """The 100 customers with the highest total sales."""
    star = _star(spark, tables_dir, as_of)
    return reports.top_customers_by_sales(star.fact_sales, star.dim_customers)


def customer_report(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Orders, products, sales, average order value and recency for every customer."""
    return reports.customer_report(_star(spark, tables_dir, as_of), as_of)


def product_year_performance(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Yearly sales of each product against its previous year and its own average."""
    return reports.product_year_performance(_star(spark, tables_dir, as_of))


def customer_retention(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Customers of each first-order month that order again in later months."""
    return reports.customer_retention(_star(spark, tables_dir, as_of))


def sales_reconciliation(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Control totals per order year across bronze, silver and gold."""
    bronze = read_bronze(spark, tables_dir)
    raw = bronze["crm_sales_details"].withColumn("raw_amount", F.col("sls_sales"))
    cleaned = sales_rules(raw, also=["raw_amount"])
    return reports.sales_reconciliation(cleaned, "raw_amount", G.build_star(build_silver(bronze, as_of)))


# ------------------------------------------------------------------ sales patterns


def sales_subtotals(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Sales by country, category and year, with every subtotal and the grand total."""
    return sales_patterns.sales_subtotals(_star(spark, tables_dir, as_of))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products in at least 3 orders and one in 10,000, with their lift."""
    return sales_patterns.products_bought_together(read_bronze_table(spark, tables_dir, "crm_sales_details"))


def product_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded sales lines whose price is far from what the product usually costs."""
    return sales_patterns.product_price_outliers(read_sales_loads(spark, tables_dir))


def customer_buying_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spells of orders at most 90 days apart, and the pauses between them."""
    sales = clean_sales(read_bronze_table(spark, tables_dir, "crm_sales_details"), stamp=False)
    return sales_patterns.customer_buying_spells(sales, gap_days=90)


def late_order_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each sales load changes the totals of years that were already closed."""
    return changes.late_order_impact(read_sales_loads(spark, tables_dir))


# ------------------------------------------------------------------ identifiers


def orphan_id_matches(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Known ids within two edits of every id that matches no customer or product."""
    return identifiers.orphan_id_matches(_silver(spark, tables_dir, as_of))


def key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of columns that identify nearly all rows of each raw table."""
    return identifiers.key_discovery(read_bronze(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with its validity dates, published to silver."""
    wh = Warehouse.shared(spark)
    wh.commit("silver", {"customer_history": history.customer_history(read_bronze_table(spark, tables_dir, "crm_cust_info"))})
    return wh.table("silver", "customer_history")


# ------------------------------------------------------------------ product history


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions whose number is NOT IN the raw sales lines, by SQL's NULL rules."""
    bronze = read_bronze(spark, tables_dir)
    products = clean_products(bronze["crm_prd_info"], stamp=False)
    return not_in(products, "prd_key", bronze["crm_sales_details"], "sls_prd_key")


def product_history_current_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with the product versions that were valid on their order date."""
    bronze = read_bronze(spark, tables_dir)
    return history.sales_with_valid_version(
        clean_sales(bronze["crm_sales_details"], stamp=False), clean_products(bronze["crm_prd_info"], stamp=False)
    )


# ------------------------------------------------------------------ bronze profiling


def bronze_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer and product ids that repeat or are NULL."""
    return B.bronze_key_profile(read_bronze(spark, tables_dir))


def bronze_padding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw padded names, order numbers and category attributes."""
    return B.bronze_padding_profile(read_bronze(spark, tables_dir))


def bronze_profile_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Row counts of the 35 profiling probes over bronze."""
    bronze = read_bronze(spark, tables_dir)
    return B.bronze_profile_summary(bronze, build_silver(bronze, as_of), as_of)


def customer_version_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw customer row ranked within its id; rank 1 is the row cleaning keeps."""
    return B.customer_version_ranks(read_bronze(spark, tables_dir))


def product_cost_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    return B.product_cost_check(read_bronze(spark, tables_dir))


def product_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with a missing start or end, or start after end."""
    return B.product_date_profile(read_bronze(spark, tables_dir))


def product_end_date_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw end dates beside the end dates rebuilt from the next version."""
    return B.product_end_date_preview(read_bronze(spark, tables_dir))


def sales_not_in_silver(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Raw sales lines whose product or customer is NOT IN the silver keys."""
    bronze = read_bronze(spark, tables_dir)
    return B.sales_not_in_silver(bronze, build_silver(bronze, as_of))


def raw_order_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw integer order dates that are non-positive, not 8 characters or out of range."""
    return B.raw_order_date_profile(read_bronze(spark, tables_dir))


def raw_date_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines whose order date exceeds the ship or due date."""
    return B.raw_date_order_check(read_bronze(spark, tables_dir))


def measure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw measure triples that are incomplete or inconsistent, sorted."""
    return B.measure_profile(read_bronze(spark, tables_dir))


def sales_repair_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and repaired amount and price for lines whose amount needs repair."""
    return B.sales_repair_preview(read_bronze(spark, tables_dir))


def demographics_not_in_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Raw demographics whose NAS-stripped id is NOT IN the customer keys."""
    bronze = read_bronze(spark, tables_dir)
    return B.demographics_not_in_customers(bronze, build_silver(bronze, as_of))


def locations_not_in_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Hyphen-free location ids NOT IN the customer keys."""
    bronze = read_bronze(spark, tables_dir)
    return B.locations_not_in_customers(bronze, build_silver(bronze, as_of))


def birthdate_range(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Earliest and latest raw birth date, and how many lie after the load time."""
    return B.birthdate_range(read_bronze(spark, tables_dir), as_of)


def distinct_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw values of the coded and descriptive columns."""
    return B.distinct_code_profile(read_bronze(spark, tables_dir))


def gender_mapping_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw ERP gender spelling beside its label."""
    return B.gender_mapping_preview(read_bronze(spark, tables_dir))


def country_mapping_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw country spelling beside its cleaned value."""
    return B.country_mapping_preview(read_bronze(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every bronze column."""
    return profile_tables(spark, read_bronze(spark, tables_dir))


# ------------------------------------------------------------------ extract files


def load_customer_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer rows from the fully valid customer extract files."""
    return X.load_extract(read_extract_lines(spark, tables_dir), X.CUSTOMER_EXTRACT)


def load_location_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed location rows from the fully valid location extract files."""
    return X.load_extract(read_extract_lines(spark, tables_dir), X.LOCATION_EXTRACT)


def extract_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: kind, arrival, data and invalid line counts, and whether it loads."""
    return X.extract_file_status(read_extract_lines(spark, tables_dir))


def customer_extract_refresh(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """The customer dimension after a full load and the extract files that landed since."""
    wh = Warehouse.shared(spark)
    R.load_bronze_tables(wh, read_bronze(spark, tables_dir))
    return R.customer_extract_refresh(wh, read_extract_lines(spark, tables_dir), as_of)


def extract_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid extract lines, stored in the bronze quarantine table."""
    wh = Warehouse.shared(spark)
    wh.commit("bronze", {"extract_rejects": X.extract_rejects(read_extract_lines(spark, tables_dir))})
    return wh.table("bronze", "extract_rejects")


# ------------------------------------------------------------------ full run


def warehouse_refresh(spark: SparkSession, tables_dir: str, as_of: AsOf = EXTRACT_CUTOFF) -> DataFrame:
    """Bronze, silver, gold and the silver checks in one rerunnable run."""
    return R.warehouse_refresh(spark, Warehouse.shared(spark), read_bronze(spark, tables_dir), as_of)


def create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver emptied to their typed tables; one row per column, read back."""
    return R.create_empty_tables(Warehouse.shared(spark))
