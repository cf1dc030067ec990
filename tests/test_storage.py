"""Warehouse commits, CSV loading and raw extract-line parsing."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.sources import extracts as X
from strata.sources.csv_files import load_csv
from strata.sources.schemas import BRONZE_DDL
from strata.sources.warehouse import Warehouse
from conftest import data_dir


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse.isolated(spark, "storage_test")


def test_commit_is_all_or_nothing(spark):
    wh = fresh_warehouse(spark)
    wh.commit("silver", {"a": spark.range(3), "b": spark.range(5)})
    failing = spark.range(4).select(F.raise_error(F.lit("made-up failure")).cast("bigint").alias("id"))
    with pytest.raises(Exception):
        wh.commit("silver", {"a": spark.range(10), "b": failing})
    assert (wh.table("silver", "a").count(), wh.table("silver", "b").count()) == (3, 5)
    wh.commit("silver", {"a": spark.range(7)})
    assert (wh.table("silver", "a").count(), wh.table("silver", "b").count()) == (7, 5)


def test_append_batch_loads_each_batch_once(spark):
    wh = fresh_warehouse(spark)
    assert wh.append_batch("silver", "t", spark.range(3), "b1")
    assert not wh.append_batch("silver", "t", spark.range(3), "b1")
    assert wh.append_batch("silver", "t", spark.range(2), "b2")
    assert wh.table("silver", "t").count() == 5


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_load_keeps_nulls_empties_and_padding(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up product rows: empty field, quoted empty string, padded code, CRLF, no final newline.
    text = 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n' \
           '1,AB-CD-X,"Tent, 2p",,R ,2020-01-01,\r\n' \
           '2,AB-CD-Y,"",12 ,"",2021-02-03,2020-01-01'
    path = _write(f"{folder}/prd/part.csv", text)
    rows = sorted(tuple(r) for r in load_csv(spark, path, BRONZE_DDL["crm_prd_info"]).collect())
    assert rows == [
        (1, "AB-CD-X", "Tent, 2p", None, "R ", dt.date(2020, 1, 1), None),
        (2, "AB-CD-Y", "", 12, "", dt.date(2021, 2, 3), dt.date(2020, 1, 1)),
    ]


@pytest.mark.parametrize(
    "bad_line",
    ["3,K,N,x1,R,2020-01-01,", "3,K,N,1,R,2020-02-30,", "3,K,N,1,R", "3,K," + "n" * 51 + ",1,R,2020-01-01,"],
    ids=["text-in-integer", "impossible-date", "short-row", "too-long"],
)
def test_csv_load_fails_on_malformed_rows(spark, bad_line):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = _write(f"{folder}/prd/part.csv", "h1,h2,h3,h4,h5,h6,h7\n1,K,N,1,R,2020-01-01,\n" + bad_line + "\n")
    with pytest.raises(Exception):
        load_csv(spark, path, BRONZE_DDL["crm_prd_info"]).collect()


def _lines(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, dt.datetime(2025, 1, 2, 3, 4, 5)))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp_ntz")


HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def test_extract_lines_validation(spark):
    # Made-up extract files: one clean (CRLF, quoting, padded id, blank last line), one with a bad line.
    files = {
        "source_crm/cust_info_000001.csv": [
            HEADER + "\r",
            ' 7 ,CU7,"Ann, Jr","O""Neil",s ,"",2024-01-14\r',
            ",CU8,Bo,Li,,M,\r",
            "",
        ],
        "source_crm/cust_info_000002.csv": [HEADER, "9,CU9,Cy,Do,M,F,2024-02-30", "10,CU10,Ed,Fu,M,F,2024-02-01"],
        "source_erp/loc_a101_000001.csv": ["CID,CNTRY", "CU-7, Germany ", 'CU-8,""'],
        "source_erp/loc_a101_000002.csv": ["CID,CNTRY", "CU-9"],
    }
    lines = _lines(spark, files)
    customers = sorted(tuple(r) for r in X.load_extract(lines, X.CUSTOMER_EXTRACT).collect())
    assert customers == [
        ("source_crm/cust_info_000001.csv", 2, 7, "CU7", "Ann, Jr", 'O"Neil', "s ", "", dt.date(2024, 1, 14)),
        ("source_crm/cust_info_000001.csv", 3, None, "CU8", "Bo", "Li", None, "M", None),
    ]
    locations = sorted(tuple(r) for r in X.load_extract(lines, X.LOCATION_EXTRACT).collect())
    assert locations == [("source_erp/loc_a101_000001.csv", 2, "CU-7", " Germany "), ("source_erp/loc_a101_000001.csv", 3, "CU-8", "")]
    rejects = sorted((r["file_name"], r["line_no"]) for r in X.extract_rejects(lines).collect())
    assert rejects == [("source_crm/cust_info_000002.csv", 2), ("source_erp/loc_a101_000002.csv", 2)]


def test_warehouses_do_not_share_namespaces(spark):
    first, second = fresh_warehouse(spark), fresh_warehouse(spark)
    assert first.append_batch("bronze", "t", spark.range(3), "b1")
    assert second.append_batch("bronze", "t", spark.range(2), "b1")
    assert (first.table("bronze", "t").count(), second.table("bronze", "t").count()) == (3, 2)
    elsewhere = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"), prefix=first.prefix)
    with pytest.raises(ValueError):
        elsewhere.create_layers()


def test_extract_file_status_agrees_with_loads_and_rejects(spark):
    from strata.sources.tables import read_extract_lines

    lines = read_extract_lines(spark, data_dir("sf0.1"))
    status = {r["file_name"]: r for r in X.extract_file_status(lines).collect()}
    rejects = X.extract_rejects(lines).groupBy("file_name").count().collect()
    assert {r["file_name"]: r["count"] for r in rejects} == {
        f: r["n_invalid_lines"] for f, r in status.items() if r["n_invalid_lines"]
    }
    for kind in X.EXTRACT_KINDS:
        loaded = X.load_extract(lines, kind).groupBy("file_name").count().collect()
        expected = {f: r["n_data_lines"] for f, r in status.items() if r["loaded"] and r["kind"] == kind.name}
        assert {r["file_name"]: r["count"] for r in loaded} == expected
    assert any(r["loaded"] for r in status.values()) and not all(r["loaded"] for r in status.values())


SECOND_PROCESS = """
import sys
from pyspark.sql import SparkSession
from strata.sources.warehouse import Warehouse
root, scratch, prefix = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.warehouse.dir", scratch).getOrCreate()
)
wh = Warehouse(spark, root, prefix=prefix)
assert not wh.append_batch("silver", "lines", spark.range(9), "b/1 _x")
assert wh.append_batch("silver", "lines", spark.range(4), "b2")
wh.commit("silver", {"other": spark.range(1)})
print("FOUND", spark.table(f"{prefix}silver.numbers").count(), spark.table(f"{prefix}silver.lines").count())
"""


def test_second_process_sees_tables_and_batches(spark, tmp_path):
    wh = fresh_warehouse(spark)
    wh.commit("silver", {"numbers": spark.range(5)})
    assert wh.append_batch("silver", "lines", spark.range(3), "b/1 _x")
    script = tmp_path / "second.py"
    script.write_text(SECOND_PROCESS)
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run(
        [sys.executable, str(script), wh.root, str(tmp_path / "catalog"), wh.prefix], env=environment, capture_output=True, text=True
    )
    assert "FOUND 5 7" in done.stdout, done.stderr[-2000:]
    assert wh.table("silver", "lines").count() == 7 and wh.table("silver", "other").count() == 1
    assert wh.loaded_batches("silver", "lines") == {"b/1 _x", "b2"}


def test_concurrent_commits_both_survive(spark):
    wh = fresh_warehouse(spark)
    wh.create_layers()
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: wh.commit("gold", {f"t{n}": spark.range(n)}), range(1, 7)))
    assert [wh.table("gold", f"t{n}").count() for n in range(1, 7)] == [1, 2, 3, 4, 5, 6]
    assert [spark.table(f"{wh.ns('gold')}.t{n}").count() for n in range(1, 7)] == [1, 2, 3, 4, 5, 6]


def test_readers_never_miss_a_table_while_it_is_published(spark):
    wh = fresh_warehouse(spark)
    wh.commit("gold", {"t": spark.range(3)})
    with ThreadPoolExecutor(1) as pool:
        commits = pool.submit(lambda: [wh.commit("gold", {"t": spark.range(3)}) for _ in range(12)])
        reads = 0
        while not commits.done():
            assert spark.table(f"{wh.ns('gold')}.t").count() == 3
            reads += 1
    assert len(commits.result()) == 12 and reads > 0


def test_merges_that_meet_keep_all_rows(spark):
    wh = fresh_warehouse(spark)
    wh.create_layers()

    def add(n: int) -> None:
        new = spark.range(n, n + 1)
        wh.update("silver", lambda current: {"t": current["t"].unionByName(new) if "t" in current else new})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(8)))
    assert sorted(row["id"] for row in wh.table("silver", "t").collect()) == list(range(8))


def test_published_table_reads_current_run_only(spark):
    wh = fresh_warehouse(spark)
    wh.commit("gold", {"t": spark.range(3)})
    run = wh.commit("gold", {"t": spark.range(5)})
    view = spark.table(f"{wh.ns('gold')}.t")
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert f"= {run})" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert view.count() == 5


def test_typed_tables_exist_before_the_first_load(spark):
    wh = fresh_warehouse(spark)
    wh.create_layers()
    assert spark.table(f"{wh.ns('silver')}.crm_prd_info").columns[-1] == "dwh_created_at"
    assert spark.table(f"{wh.ns('bronze')}.erp_loc_a101").count() == 0


def test_publishing_a_dimension_never_leaves_an_old_fact(spark):
    jobs.build_gold(spark, data_dir("sf0.001")).collect()
    jobs.dim_customers(spark, data_dir("odd")).collect()
    wh = Warehouse.shared(spark)
    tables = wh.tables("gold", ["fact_sales", "dim_customers"])
    expected = jobs.fact_sales(spark, data_dir("odd"))
    assert tables["fact_sales"].exceptAll(expected).isEmpty() and expected.exceptAll(tables["fact_sales"]).isEmpty()
