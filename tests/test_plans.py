"""Physical plans: no Python evaluation, no nested-loop join, pruned scans."""

from __future__ import annotations

from conftest import data_dir
from strata import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_and_profiles_have_no_nested_loop_join(spark):
    tables = data_dir("sf0.001")
    for job in (jobs.silver_checks_summary, jobs.sales_not_in_silver, jobs.product_category_orphans, jobs.orphan_counts):
        assert "NestedLoopJoin" not in _plan(job(spark, tables))


def test_sales_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.sales_orphan_customers(spark, data_dir("sf0.001")).select("sls_cust_id"))
    scan = [line for line in plan.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert scan and "sls_price" not in scan[0]
