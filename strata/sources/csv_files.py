"""Typed loading of comma-separated extract files into bronze.

Files have one header line; fields are read by position into the declared
types.  An unquoted empty field is NULL and a quoted ``""`` an empty string;
padding, case and Unicode are kept.  A short or long row, a non-integer in an
integer column, an impossible date or a string over 50 characters fails the
load.  Every column is read as text and validated here, rather than trusting
the reader's FAILFAST alone, because the reader skips values in columns a
query does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import VARCHAR_LIMIT, columns

# Stands for "no NULL marker": with it, only an unquoted empty field reads as
# NULL and a quoted "" stays an empty string.
_NO_NULL_MARKER = "\u0000"

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def typed_value(text: Column, type_name: str, column: str) -> Column:
    """Convert one text field to its declared type, failing on a bad value."""
    if type_name in ("int", "bigint"):
        target = "int" if type_name == "int" else "bigint"
        parsed = F.trim(text).try_cast(target)
        ok = text.rlike(INTEGER_TEXT) & parsed.isNotNull()
        return F.when(text.isNull(), F.lit(None).cast(target)).when(ok, parsed).otherwise(
            _fail(f"not an integer in {column}: ", text).cast(target)
        )
    if type_name == "date":
        parsed = F.try_to_date(text, "yyyy-MM-dd")
        ok = text.rlike(DATE_TEXT) & parsed.isNotNull()
        return F.when(text.isNull(), F.lit(None).cast("date")).when(ok, parsed).otherwise(
            _fail(f"not a date in {column}: ", text).cast("date")
        )
    if type_name == "string":
        return F.when(F.length(text) > VARCHAR_LIMIT, _fail(f"over {VARCHAR_LIMIT} characters in {column}: ", text)).otherwise(
            text
        )
    raise ValueError(f"unsupported column type {type_name}")


def read_csv_text(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The fields of a CSV file or folder as text, by position; malformed rows fail."""
    as_text = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns(ddl)])
    return (
        spark.read.schema(as_text)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a CSV extract into its declared types (lazily; errors surface on write)."""
    text = read_csv_text(spark, path, ddl)
    return text.select(*[typed_value(F.col(n), t, n).alias(n) for n, t in columns(ddl)])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Fit a result to a target table: columns by name and order, declared types, width limit."""
    out = []
    for name, type_name in columns(ddl):
        c = F.col(name).cast(type_name)
        if type_name == "string":
            c = F.when(F.length(c) > VARCHAR_LIMIT, _fail(f"over {VARCHAR_LIMIT} characters in {name}: ", c)).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)
