"""Silver, gold, checks and reports on a few invented rows, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import checks, gold, reports
from strata.plans.history import sales_with_valid_version
from strata.sources.schemas import BRONZE_DDL, struct

D = dt.date
AS_OF = dt.datetime(2025, 1, 1)
ROWS = {
    "crm_cust_info": [
        (1, "CU1", " Ann", "Lee ", "s", "F", D(2023, 1, 1)),
        (1, "CU1", "Anna", "Lee", "M", " f ", D(2024, 1, 1)),  # later: stays
        (2, "CU2 ", "Bob", "Ray", "x", "U", D(2024, 2, 1)),  # padded key: meets no ERP row
        (3, "CU3", "Cy", None, None, None, D(2026, 1, 1)),  # created after the load
        (None, "CU4", "Nobody", "", "M", "M", D(2024, 1, 1)),  # dropped
    ],
    "erp_cust_az12": [
        ("NASCU1", D(1990, 5, 5), "M"),
        ("CU2", D(1991, 1, 1), "Male"),
        ("CU3", D(2030, 1, 1), " female "),  # birth date in the future
        ("CU3", D(1980, 1, 1), "F"),  # a second row doubles customer 3
    ],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-3", " usa "), ("CU-9", "")],
    "erp_px_cat_g1v2": [("AA_01", "Tents", "Domes", "Yes"), ("BB_02", " ", "Maps", None)],
    "crm_prd_info": [
        (10, "AA-01-T1", "Tent", None, "r ", D(2020, 1, 1), None),
        (11, "AA-01-T1", "Tent II", 80, "M", D(2022, 1, 1), D(2020, 1, 1)),
        (12, "CC-03-K9", "Kite", 5, "?", None, None),  # unknown category, no start
        (13, "BB-02-M1", "Map", -2, None, D(2021, 6, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "T1", 1, 20210105, 20210110, 20210115, 100, 1, 100),
        ("SO1", "T1", 1, 20210105, 20210110, 20210115, 100, 1, 100),  # sent twice: both stay
        ("SO2", "T1", 3, 20220301, 20220302, 20220303, -7, 2, 50),  # amount repaired to 100
        ("SO3", "M1", None, 0, 20220302, 20220303, 30, 3, None),  # no date, no customer, price repaired
        ("SO4", " T1", 2, 20221231, 20220101, 20220303, 10, 1, 10),  # padded product; ordered after shipping
        ("SO5", None, 99, 20230101, 20230102, 20230103, 5, 1, 5),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark):
    return {name: spark.createDataFrame(rows, struct(BRONZE_DDL[name])) for name, rows in ROWS.items()}


def rows(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


def test_retention(spark):
    """Customer 5 has two keys and counts once; months without an order have no row."""
    lines = [(1, 7, D(2020, 1, 31)), (2, 5, D(2020, 1, 1)), (3, 5, D(2020, 3, 2)), (3, 5, D(2020, 3, 9)), (4, 6, D(2020, 3, 1)), (1, 7, None)]

    class Sales:
        def lines(self, customer):
            return spark.createDataFrame(lines, "customer_key long, customer_id long, order_date date")

    assert rows(reports.customer_retention(Sales())) == [
        (D(2020, 1, 1), 0, 2, 2, 1.0),
        (D(2020, 1, 1), 2, 1, 2, 0.5),
        (D(2020, 3, 1), 0, 1, 1, 1.0),
    ]
