"""Sales patterns, id matching, key discovery and customer changes against plain versions and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from strata import jobs
from strata.operators.matching import closest, deletion_variants
from strata.plans import changes, history, sales_patterns
from strata.sources.schemas import BRONZE_DDL, SALES_LOADS_DDL, struct
from strata.sources.tables import read_bronze_table

D, T = dt.date, dt.datetime


def listed(frame) -> list[tuple]:
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.collect()), key=repr)


# ------------------------------------------------------------------ sales patterns


def test_products_bought_together_equal_all_subsets(spark):
    sales = read_bronze_table(spark, data_dir("sf0.001"), "crm_sales_details")
    baskets = defaultdict(set)
    for order, product in sales.select("sls_ord_num", "sls_prd_key").collect():
        if order is not None and product is not None:
            baskets[order].add(product)
    counts = Counter(part for basket in baskets.values() for size in range(1, len(basket) + 1) for part in combinations(sorted(basket), size))
    total, least = len(baskets), max(3, -(-len(baskets) // 10_000))
    expected = {part: n for part, n in counts.items() if len(part) > 1 and n >= least}
    found = sales_patterns.products_bought_together(sales).collect()
    assert {tuple(row["products"]): row["n_orders"] for row in found} == expected and len(found) == len(expected) > 0
    for row in found[:50]:
        by_chance = 1.0
        for product in row["products"]:
            by_chance *= counts[(product,)] / total
        assert row["share"] == row["n_orders"] / total and row["lift"] == pytest.approx(row["share"] / by_chance)


def test_an_order_of_a_thousand_products(spark):
    """Made-up orders: one holds every product, three others each pair of neighbours."""
    pairs = [(f"P{n:04}", f"P{n + 1:04}") for n in range(0, 1000, 2)]
    rows = [("all", product) for pair in pairs for product in pair]
    rows += [(f"{pair[0]}-{copy}", product) for pair in pairs for copy in range(3 if pair[0] < "P0500" else 2) for product in pair]
    found = sales_patterns.products_bought_together(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")).collect()
    assert {tuple(row["products"]): row["n_orders"] for row in found} == {pair: 4 if pair[0] < "P0500" else 3 for pair in pairs}


def test_no_orders_no_baskets(spark):
    assert sales_patterns.products_bought_together(spark.createDataFrame([], struct(BRONZE_DDL["crm_sales_details"]))).isEmpty()


def sales(spark, rows: list[tuple]):
    """Made-up silver lines: order, customer, date, amount."""
    return spark.createDataFrame(rows, "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int")


def test_buying_spells_by_hand(spark):
    rows = [
        ("A", 1, D(2024, 1, 1), 10), ("A", 1, D(2024, 1, 1), 10), ("B", 1, D(2024, 3, 31), None),  # 90 days on: same spell
        ("B", 1, D(2024, 6, 30), 5), (None, 1, D(2024, 7, 1), 1),  # 91 days on: a new one
        ("C", 2, D(2024, 1, 1), None), ("D", None, D(2024, 1, 1), 7), ("E", 2, None, 7),
    ]
    assert listed(sales_patterns.customer_buying_spells(sales(spark, rows))) == [
        (1, D(2024, 1, 1), D(2024, 3, 31), 2, 3, 20, None),
        (1, D(2024, 6, 30), D(2024, 7, 1), 1, 2, 6, 91),
        (2, D(2024, 1, 1), D(2024, 1, 1), 1, 1, 0, None),
    ]


def test_subtotals_add_up(spark):
    found = jobs.sales_subtotals(spark, data_dir("sf0.001")).collect()
    star = jobs.sales_star_join(spark, data_dir("sf0.001"))
    grand = star.agg(F.sum("sales_amount"), F.count("*")).first()
    levels = defaultdict(lambda: [0, 0])
    for row in found:
        levels[row[:3]][0] += row["total_sales"]
        levels[row[:3]][1] += row["n_lines"]
    assert len(levels) == 8 and all(tuple(total) == tuple(grand) for total in levels.values())
    by_country = {row["country"]: (row["total_sales"], row["n_lines"]) for row in found if row[:3] == (True, False, False)}
    expected = star.groupBy("country").agg(F.coalesce(F.sum("sales_amount"), F.lit(0)), F.count("*")).collect()
    assert by_country == {row[0]: (row[1], row[2]) for row in expected}


def test_customers_are_counted_once_in_every_combination(spark):
    rows = [
        (country, category, year, customer)
        for customer in (1, 2, 3, None)
        for country in ("DE", None)
        for category in ("Tents", "Boots", None)
        for year in (2023, 2024)
        if ((customer or 4) + len(country or "") + len(category or "") + year) % 3
    ]
    names = ["country", "category", "order_year"]
    table = spark.createDataFrame(rows, "country string, category string, order_year int, customer_id long")
    marked = sales_patterns.mark_first_of_customer(table, names, 3).collect()
    assert len(marked) == len(rows)
    for grouping_id in range(8):
        kept = [name for place, name in enumerate(names) if not grouping_id >> (2 - place) & 1]
        customers, firsts = defaultdict(set), Counter()
        for row in marked:
            group = tuple(row[name] for name in kept)
            customers[group] |= {row["customer_id"]} - {None}
            firsts[group] += row[f"first_{grouping_id}"]
        assert firsts == {group: len(ids) for group, ids in customers.items()}


# ------------------------------------------------------------------ loads


def test_late_orders_by_hand(spark):
    first, second = T(2023, 12, 31, 22), T(2024, 1, 31, 22)
    rows = [  # made-up lines: load, order, order date, amount
        (first, "A", 20231105, 100), (first, "B", 20221105, 40), (first, "B", 20221106, 1),
        (second, "C", 20231230, 50), (second, "C", 20231230, 50), (second, None, 20231230, 5), (second, "D", 20240101, 9), (second, "E", 0, 9),
    ]
    loads = spark.createDataFrame([(at, o, "P", 1, day, 0, 0, n, 1, n) for at, o, day, n in rows], struct(SALES_LOADS_DDL))
    assert listed(changes.late_order_impact(loads)) == [
        (first, 2022, 2, 1, 0, 41, 41, None),
        (second, 2023, 3, 1, 100, 105, 205, 1.05),
    ]


def test_load_changes_and_their_laws(spark):
    schema = "id long, name string, city string"
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, None, None)], schema)
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, None, "z"), (5, "e", "y")], schema)
    expected = [(2, "changed", ("name", "city")), (3, "removed", None), (4, "changed", ("city",)), (5, "added", None)]
    assert listed(changes.load_changes(old, new, "id")) == expected
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert listed(changes.load_changes(new, old, "id")) == [(key, swapped[change], names) for key, change, names in expected]
    assert changes.load_changes(old, old, "id").isEmpty()


# ------------------------------------------------------------------ identifiers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_equals_all_pairs(spark):
    known = ["", "A", "AB", "CU001", "CU010", "CU011", "CU0111", "BB-9", "ABCDEFGH"]
    wanted = ["", "B", "CU00", "CU100", "CU011", "UC011", "ZZZZZ", "ABCEFGHI", "BCDEFGH"]
    expected = []
    for text in wanted:
        least = min(edits(text, other) for other in known)
        expected += [(text, other, least) for other in known if least <= 2 and edits(text, other) == least]
    found = closest(*(spark.createDataFrame([(text,) for text in texts], "id string") for texts in (wanted, known)))
    assert listed(found) == sorted(expected, key=repr)


def test_deletion_variants_do_not_repeat(spark):
    texts = spark.createDataFrame([("AABB",), ("",)], "id string")
    found = [tuple(row) for row in deletion_variants(texts, "id", "variant", 2).collect()]
    assert sorted(found) == [("", ""), *(("AABB", left) for left in ("AA", "AAB", "AABB", "AB", "ABB", "BB"))]


def test_every_orphan_id_appears(spark):
    found = jobs.orphan_id_matches(spark, data_dir("odd"))
    ids = {source: {row[0] for row in found.where(F.col("source") == source).select("orphan_id").collect()} for source in ("demographics", "locations", "products")}
    checks = {"demographics": (jobs.demographics_orphans, "cid"), "locations": (jobs.location_orphans, "cid"), "products": (jobs.sales_orphan_products, "sls_prd_key")}
    for source, (job, column) in checks.items():
        assert ids[source] == {row[0] for row in job(spark, data_dir("odd")).select(column).collect()} - {None}
    assert found.where("distance = 0").count() > 0 and found.where("(distance IS NULL) <> (candidate_id IS NULL)").isEmpty()


def test_customer_history_by_hand(spark):
    rows = [  # made-up registrations
        (1, "K", "Ann ", "Lee", "s", "F", D(2020, 1, 1)), (1, "K", "Ann", "Lee", "S", "f", D(2021, 1, 1)),  # the same after cleaning
        (1, "K", "Ann", "Ray", "M", "F", D(2022, 1, 1)), (1, "K", "Ann", "Lee", "S", "F", D(2023, 1, 1)),
        (1, "K", "Zoe", "Lee", "S", "F", D(2023, 1, 1)), (1, "K", "Eve", "Lee", "S", "F", None),
        (2, "K", None, None, None, None, D(2020, 1, 1)), (None, "K", "Bo", "Li", "S", "F", D(2020, 1, 1)),
    ]
    table = spark.createDataFrame(rows, struct(BRONZE_DDL["crm_cust_info"]))
    assert listed(history.customer_history(table)) == [
        (1, D(2020, 1, 1), D(2021, 12, 31), "Ann", "Lee", "Single", "Female"),
        (1, D(2022, 1, 1), D(2022, 12, 31), "Ann", "Ray", "Married", "Female"),
        (1, D(2023, 1, 1), None, "Ann", "Lee", "Single", "Female"),
        (2, D(2020, 1, 1), None, None, None, "n/a", "n/a"),
    ]
