"""Incremental merges equal a full rebuild, whatever the split, order or repeats."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from strata.plans import incremental as I
from strata.sources.tables import read_bronze_table
from strata.sources.warehouse import Warehouse
from strata.streaming import ingest


def _batches(df, n):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _wh(spark):
    return Warehouse.isolated(spark, "incremental_test")


def test_failed_merge_leaves_table_as_before(spark):
    raw = read_bronze_table(spark, data_dir("sf0.001"), "crm_cust_info")
    wh = _wh(spark)
    first, second = _batches(raw, 2)
    I.merge_customer_batch(wh, first)
    before = wh.table("silver", I.CUSTOMER_TABLE).collect()
    # A made-up failure inside the second batch stops the merge midway.
    broken = second.withColumn("cst_key", F.raise_error(F.lit("made-up failure")).cast("string"))
    try:
        I.merge_customer_batch(wh, broken)
    except Exception:
        pass
    after = wh.table("silver", I.CUSTOMER_TABLE).collect()
    assert sorted(map(tuple, after), key=repr) == sorted(map(tuple, before), key=repr)


def test_extract_stream_equals_batch_parse_and_survives_restart(spark):
    from strata.sources.extracts import extract_rejects, load_all_extracts
    from strata.sources.tables import read_extract_lines

    lines = read_extract_lines(spark, data_dir("sf0.1"))
    folder = tempfile.mkdtemp(prefix="extract-stream-", dir="/tmp")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    wh = _wh(spark)
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for early in (True, False):
        wave = lines.where((F.col("received_at") <= F.lit(cut)) == early)
        wave.repartition(3, "file_name").write.mode("append").parquet(landing)
        ingest.start_extract_stream(spark, wh, landing, checkpoint, files_per_batch=1).awaitTermination()
    ingest.start_extract_stream(spark, wh, landing, checkpoint).awaitTermination()
    loaded = ingest.ingested_extract_rows(wh)
    rejects = wh.table("bronze", ingest.EXTRACT_REJECTS_TABLE)
    assert loaded.count() > 0 and rejects.count() > 0
    assert _same(loaded, load_all_extracts(lines))
    assert _same(rejects, extract_rejects(lines))


def test_file_split_over_batches_and_two_streams(spark):
    """A made-up file whose second half holds an invalid line contributes nothing, and a
    second stream into the same warehouse loses none of its rows."""
    header = "CID,CNTRY"
    halves = {
        "one": [[("source_erp/loc_a101_000001.csv", 1, header), ("source_erp/loc_a101_000001.csv", 2, "CU-1,DE")],
                [("source_erp/loc_a101_000001.csv", 3, "too,many,fields")]],
        "two": [[("source_erp/loc_a101_000002.csv", 1, header), ("source_erp/loc_a101_000002.csv", 2, "CU-2,DE")]],
    }
    wh = _wh(spark)
    for stream, parts in halves.items():
        folder = tempfile.mkdtemp(prefix="split-", dir="/tmp")
        for lines in parts:
            rows = [(*line, dt.datetime(2025, 1, 2)) for line in lines]
            frame = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp_ntz")
            frame.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
            ingest.start_extract_stream(spark, wh, f"{folder}/landing", f"{folder}/checkpoint").awaitTermination()
    assert [row["cid"] for row in ingest.ingested_extract_rows(wh).collect()] == ["CU-2"]
