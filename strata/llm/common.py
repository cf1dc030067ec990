"""Word boundaries, ordering and materialising shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

#: White space between words: the space and the control characters 9 to 13.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def settled(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def nulls_last(column: Column) -> Column:
    """A struct that sorts as the column does, with NULL after every value."""
    return F.struct(column.isNull().alias("missing"), column.alias("value"))


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of the frame has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def others(frame: DataFrame, *names: str) -> list[Column]:
    """The frame's columns but those with the given names."""
    return [F.col(f"`{name}`") for name in frame.columns if name.lower() not in names]


def with_modest_batches(spark: SparkSession, limit: int = 4 << 20) -> SparkSession:
    """The session, made to send at most ``limit`` bytes at a time to a Python worker.

    By default a batch may hold 64 MB, which several copies of long texts turn into
    more memory than a worker should need. A smaller setting stays as it is.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).removesuffix("b")) > limit:
        spark.conf.set(key, f"{limit}b")
    return spark
