"""Deduplication, history, numbering and join operators on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first
from strata.operators.history import validity_windows
from strata.operators.joins import not_in, orphans
from strata.operators.numbering import number_rows, rank_by_position, with_neighbour
from strata.operators.ordering import asc, desc_nulls_first, keys

D = dt.date


def test_keep_first_prefers_undated_and_drops_null_keys(spark):
    rows = [(1, "a", D(2020, 1, 1)), (1, "b", D(2021, 1, 1)), (1, "c", None), (None, "d", D(2022, 1, 1)), (2, "e", D(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id bigint, v string, d date")
    out = keep_first(df, ["id"], [desc_nulls_first("d"), asc("v")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "c", None), (2, "e", D(2020, 1, 1))]
    ranked = rank_by_position(df.where("id is not null"), ["id"], [desc_nulls_first("d"), asc("v")], "rn")
    assert [r["v"] for r in ranked.where("id = 1").orderBy("rn").collect()] == ["c", "b", "a"]


def test_validity_windows(spark):
    rows = [("K", D(2019, 3, 1), 1), ("K", D(2020, 3, 1), 2), ("L", D(2020, 1, 1), 3), ("L", None, 4)]
    df = spark.createDataFrame(rows, "k string, s date, id bigint")
    out = validity_windows(df, ["k"], "s", [asc("s"), asc("id")], "e")
    got = {r["id"]: r["e"] for r in out.collect()}
    assert got == {1: D(2020, 2, 29), 2: None, 3: None, 4: None}


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_numbering_matches_a_global_row_number(spark, partitions):
    rows = [(i % 37 if i % 11 else None, f"s{i % 13}" if i % 7 else None) for i in range(500)]
    rows += rows[:40]  # exact repeats
    df = spark.createDataFrame(rows, "a int, b string")
    order = keys("a", "b")
    numbered = number_rows(df, order, "n", partitions=partitions)
    got = sorted((r["n"], r["a"], r["b"]) for r in numbered.df.collect())
    w = Window.orderBy(*[k.sort_column() for k in order])
    expected = sorted(tuple(r) for r in df.select(F.row_number().over(w).alias("n"), "a", "b").collect())
    assert numbered.count == len(rows)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == [e[1:] for e in expected]


def test_numbering_is_stable_across_reads(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    numbered = number_rows(df, keys("a", "b"), "n", partitions=6)
    first = sorted(tuple(r) for r in numbered.df.collect())
    again = sorted(tuple(r) for r in numbered.df.collect())
    assert first == again


def test_orphans_keep_null_children(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted((r[0] is None, r[0]) for r in orphans(child, "k", parent, "k").collect()) == [(False, 2), (True, None)]


def test_not_in_follows_sql_null_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    plain = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert not_in(child, "k", with_null, "k").count() == 0
    assert [r[0] for r in not_in(child, "k", plain, "k").collect()] == [2]
    assert not_in(child, "k", empty, "k").count() == 3


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_position_neighbours_and_ranks_match_windows(spark, partitions):
    # One hot key holding most rows, a NULL key group, and exact repeats.
    rows = [(0 if i % 3 else (None if i % 7 == 0 else i % 5), i % 17, f"v{i % 4}") for i in range(400)]
    rows += rows[:25]
    df = spark.createDataFrame(rows, "k int, s int, v string")
    order = [asc("s"), asc("v")]
    w = Window.partitionBy("k").orderBy(*[o.sort_column() for o in order])
    cases = [
        (with_neighbour(df, ["k"], order, {"s": "x"}, 1, partitions), F.lead("s").over(w)),
        (with_neighbour(df, ["k"], order, {"v": "x"}, -1, partitions), F.lag("v").over(w)),
        (rank_by_position(df, ["k"], order, "x", partitions), F.row_number().over(w).cast("bigint")),
    ]
    for got, window_value in cases:
        expected = df.select("k", "s", "v", window_value.alias("x"))
        got = got.select("k", "s", "v", "x")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_salted_lookup_equals_plain_left_join(spark):
    from strata.operators.joins import left_lookup, lookup_join

    # One key holding most rows, unknown and NULL keys, and a repeated lookup key.
    facts = spark.createDataFrame(
        [(7 if i % 4 else i % 13, i) for i in range(600)] + [(None, -1), (99, -2)], "k int, v int"
    )
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(13)] + [(7, "d7-second")], "k int, d string")
    plain = left_lookup(facts, dim.withColumnRenamed("k", "dk"), "k", "dk")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup_join(facts, dim.withColumnRenamed("k", "dk"), "k", "dk", 14)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        rows = salted.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_overlap_check_compares_neighbours_only(spark):
    from strata.operators import quality as Q

    rows = [
        ("A", D(2020, 1, 1), D(2020, 6, 1), 1),
        ("A", D(2020, 6, 1), D(2020, 12, 31), 2),  # starts on the previous end: reported
        ("B", D(2020, 1, 1), None, 3),
        ("B", D(2020, 3, 1), None, 4),  # previous end NULL: not reported
        ("C", D(2021, 1, 1), D(2021, 2, 1), 5),
        ("C", D(2021, 2, 2), None, 6),
    ]
    df = spark.createDataFrame(rows, "k string, s date, e date, id bigint")
    found = Q.check_overlap(df, "k", "s", "e", [asc("s"), asc("id")])
    assert [(r["k"], r["id"], r["prev_end_dt"]) for r in found.collect()] == [("A", 2, D(2020, 6, 1))]


def test_domain_and_blank_checks_ignore_nulls(spark):
    from strata.operators import quality as Q

    df = spark.createDataFrame([("Male",), ("x",), (None,), ("  ",), ("",)], "g string")
    assert sorted(r["value"] for r in Q.check_domain(df, "g", ["Male", "Female", "n/a"]).collect()) == ["", "  ", "x"]
    assert df.where(Q.blank_rule(["g"])).count() == 2
    keys = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    assert sorted((r["k"] is None, r["k"], r["duplicate_count"]) for r in Q.check_key(keys, ["k"]).collect()) == [
        (False, 1, 2),
        (True, None, 1),
    ]


def test_operators_accept_empty_inputs(spark):
    from strata.operators.joins import lookup_join, not_in, orphans

    empty = spark.createDataFrame([], "k int, s int")
    assert number_rows(empty, keys("k", "s"), "n").count == 0
    assert with_neighbour(empty, ["k"], [asc("s")], {"s": "nxt"}, 1).count() == 0
    assert rank_by_position(empty, ["k"], [asc("s")], "rn").count() == 0
    some = spark.createDataFrame([(1, 2), (None, 3)], "k int, s int")
    assert lookup_join(some, empty.withColumnRenamed("k", "dk"), "k", "dk", 0).count() == 2
    assert orphans(some, "k", empty, "k").count() == 2
    assert not_in(empty, "k", some, "k").count() == 0


def test_hot_keys_found_in_one_pass_match_per_column(spark):
    from strata.operators.joins import hot_keys, hot_keys_of_columns
    from strata.sources.tables import read_bronze_table
    from conftest import data_dir

    sales = read_bronze_table(spark, data_dir("sf0.01"), "crm_sales_details")
    both = hot_keys_of_columns(sales, ["sls_prd_key", "sls_cust_id"], 0.05)
    for col in ("sls_prd_key", "sls_cust_id"):
        assert sorted(both[col]) == sorted(hot_keys(sales, col, 0.05))
    assert both["sls_cust_id"]  # the house account holds about a tenth of the lines


def test_hot_keys_repeat_few_lookup_rows(spark):
    """All hot keys together add about two lookup rows per task, and NULL keys none."""
    from strata.operators.joins import hot_keys, salted_join

    facts = spark.range(4000).selectExpr("CASE WHEN id % 4 = 0 THEN NULL WHEN id % 4 = 1 THEN id ELSE 0 END AS k")
    lookup = spark.range(50).selectExpr("id AS dk", "id AS d")
    for tasks in (8, 64):
        hot = hot_keys(facts, "k", 2 / tasks)
        joined = salted_join(facts, lookup, "k", "dk", hot, tasks)
        assert hot and joined.count() == 4000
        copies = sum(math.ceil(2 * share * tasks) for share in hot.values())
        assert copies <= 2 * tasks + len(hot)


def test_hot_keys_keep_their_type_and_share(spark):
    from strata.operators.joins import hot_keys_of_columns

    rows = spark.range(8000).selectExpr(
        "CASE WHEN id % 4 = 0 THEN DATE'2024-02-29' ELSE date_add(DATE'1990-01-01', CAST(id AS int)) END AS day",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 8 = 1 THEN 'a' ELSE CAST(id AS string) END AS name",
    )
    assert hot_keys_of_columns(rows, ["day", "name"], 0.1) == {"day": {dt.date(2024, 2, 29): 0.25}, "name": {"a": 0.125}}


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_tables_are_not_sorted_for_a_lookup(spark, how):
    from strata.operators.joins import lookup_join

    facts = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 1 ELSE id END AS k", "id AS n")
    lookup = spark.range(1500).selectExpr("id AS dk", "id * 2 AS d")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(facts, lookup, "k", "dk", 1500, how=how, few_per_key=True)
        found = sorted(map(tuple, joined.collect()), key=repr)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plain = facts.join(lookup, facts["k"] == lookup["dk"], how).drop("dk")
    assert found == sorted(map(tuple, plain.collect()), key=repr)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_common_keys_are_looked_up_apart(spark):
    """Keys 0 and 1 hold most rows, key 1 has no match, key 2 has two; only the rarer ones fit no broadcast."""
    from strata.operators.joins import common_keys_join

    keys = [0] * 60 + [1] * 50 + list(range(2, 60)) + [None] * 3
    df = spark.createDataFrame(list(enumerate(keys)), "line long, k long")
    pairs = [(key, f"v{key}") for key in range(80) if key != 1] + [(0, "again"), (2, "again"), (None, "none")]
    lookup = spark.createDataFrame(pairs, "id long, v string")
    expected = [(line, key, v) for line, key in enumerate(keys) for v in [v for other, v in pairs if key is not None and other == key] or [None]]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for room in (4, 20, 1000, 0):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(room * 96))
            joined = common_keys_join(df, lookup, "k", "id", len(pairs))
            assert sorted(map(tuple, joined.collect()), key=str) == sorted(expected, key=str)
            assert ("Union" in joined._jdf.queryExecution().toString()) == (room in (4, 20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_unknown_keys_are_found_before_their_rows(spark):
    from strata.operators.joins import distinct_keys, without_keys

    df = spark.createDataFrame([(n, n % 50 if n % 7 else None) for n in range(200)], "line long, k long")
    known, count = distinct_keys(spark.range(3, 400), "id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for room in (0, 10, 1000):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(room * 64))
            found = {row.line for row in without_keys(df, "k", known, count).collect()}
            assert found == {n for n in range(200) if n % 7 == 0 or n % 50 < 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
