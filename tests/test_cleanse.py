"""Cleansing expressions on hand-built rows, one case per documented rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.session import as_of_column

# (amount, quantity, price) -> (repaired amount, repaired price)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((20, 2, 0), (0, 10)),
    ((None, 2, -10), (20, None)),
    ((-25, 2, None), (None, -12)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
]


def test_repairs_read_raw_values(spark):
    rows = [inputs for inputs, _ in REPAIRS]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(C.repair_amount("s", "q", "p").alias("s2"), C.repair_price("s", "q", "p").alias("p2"))
    assert [tuple(r) for r in out.collect()] == [expected for _, expected in REPAIRS]


def test_code_mapping_and_aliases(spark):
    df = spark.createDataFrame([(" m ",), ("\tm",), (None,), ("Female",), ("FEMALE",)], "g string")
    crm = [r[0] for r in df.select(C.map_codes("g", C.CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(C.map_codes("g", C.ERP_GENDER_CODES)).collect()]
    assert crm == ["Male", "n/a", "n/a", "n/a", "n/a"]
    assert erp == ["Male", "n/a", "n/a", "Female", "Female"]
    countries = spark.createDataFrame([(" US ",), ("de",), (" France",), ("  ",), (None,), ("DE",), ("USA",)], "c string")
    got = [r[0] for r in countries.select(C.map_aliases("c", C.COUNTRY_ALIASES)).collect()]
    assert got == ["United States", "de", " France", "n/a", "n/a", "Germany", "United States"]


def test_key_splitting_and_prefixes(spark):
    df = spark.createDataFrame([("AB-CD-X-1",), ("AB",), (None,)], "k string")
    got = [tuple(r) for r in df.select(C.split_key_head("k"), C.split_key_tail("k")).collect()]
    assert got == [("AB_CD", "X-1"), ("AB", ""), (None, None)]
    ids = spark.createDataFrame([("NASX",), ("NASNASX",), ("nasX",), ("NAS",), (None,)], "c string")
    assert [r[0] for r in ids.select(C.strip_prefix("c", "NAS")).collect()] == ["X", "NASX", "nasX", "", None]
    hy = spark.createDataFrame([("CU-0-1",), ("CU01",)], "c string")
    assert [r[0] for r in hy.select(C.strip_delimiter("c", "-")).collect()] == ["CU01", "CU01"]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (None,), (-2019010,)], "d int")
    got = [r[0] for r in df.select(C.parse_int_date("d", strict=False)).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
    bad = spark.createDataFrame([(20230230,)], "d int")
    assert bad.select(C.parse_int_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(C.parse_int_date("d", strict=True)).collect()


def test_future_dates_and_source_preference(spark):
    as_of = as_of_column("2025-01-01 00:00:00")
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(9999, 11, 20),)], "d date")
    assert [r[0] for r in df.select(C.null_after("d", as_of)).collect()] == [dt.date(2025, 1, 1), None, None]
    pairs = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "m string, f string")
    assert [r[0] for r in pairs.select(C.prefer_source("m", "f")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_padding_is_spaces_only(spark):
    df = spark.createDataFrame([(" a",), ("a\t",), ("a",), (None,)], "s string")
    got = [r[0] for r in df.select(F.coalesce(C.is_padded("s"), F.lit(False))).collect()]
    assert got == [True, False, False, False]
