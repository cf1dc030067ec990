"""Readers for tables stored as Parquet in a folder, one ``<name>.parquet`` each.

Every reader projects the declared columns with explicit casts, so a file
written with a narrower type (``int`` for an id) still yields the declared
schema, and Catalyst prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import BRONZE_DDL, EXTRACT_LINES_DDL, SALES_LOADS_DDL, struct


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Parquet table and cast it to the declared column list."""
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def read_bronze_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_typed(spark, table_path(tables_dir, name), BRONZE_DDL[name])


def read_bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The six bronze extracts of a folder, lazily, keyed by table name."""
    return {name: read_bronze_table(spark, tables_dir, name) for name in BRONZE_DDL}


def read_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed(spark, table_path(tables_dir, "extract_lines"), EXTRACT_LINES_DDL)


def read_sales_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines with the time of the load that brought them."""
    return read_typed(spark, table_path(tables_dir, "crm_sales_loads"), SALES_LOADS_DDL)
