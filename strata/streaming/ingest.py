"""Structured Streaming loads: extract files as they land, and sales lines.

Both read a folder of Parquet files as a stream (new files are picked up in
arrival order) and keep their progress in a checkpoint folder, so a restart
resumes where the last committed micro-batch ended. Both append to a warehouse
table through ``append_batch``, which records each micro-batch once under the
stream's own name: a replayed one adds nothing, and streams into one table
don't take each other's batches for their own.

An extract file with an invalid line contributes nothing, whichever micro-batches
its lines come in: valid lines and rejects are both stored, and
``ingested_extract_rows`` leaves out the files that have rejects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import sales_rules
from strata.sources.extracts import extract_rejects, load_all_extracts, without_rejected_files
from strata.sources.schemas import BRONZE_DDL, EXTRACT_LINES_DDL, struct
from strata.sources.warehouse import Warehouse

EXTRACT_ROWS_TABLE = "extract_rows"
EXTRACT_REJECTS_TABLE = "extract_stream_rejects"
SALES_STREAM_TABLE = "sales_stream"


def read_stream(spark: SparkSession, folder: str, ddl: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream with a declared schema, oldest files first."""
    reader = spark.readStream.schema(struct(ddl)).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(
    lines: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for every micro-batch. The checkpoint folder names
    the stream, as it holds its progress."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: write(batch, f"{stream}-{number:012d}")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_sales_stream(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean sales lines continuously into the silver stream table, exactly once.

    The row rules are those of the batch cleaning. They keep no state, so no line is
    dropped as late.
    """
    lines = read_stream(spark, landing, BRONZE_DDL["crm_sales_details"], files_per_batch)

    def write(batch: DataFrame, batch_id: str) -> None:
        wh.append_batch("silver", SALES_STREAM_TABLE, sales_rules(batch), batch_id)

    return _start(lines, write, checkpoint, available_now)


def start_extract_stream(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest landed extract files into typed rows and a quarantine, exactly once."""
    lines = read_stream(spark, landing, EXTRACT_LINES_DDL, files_per_batch)

    def write(batch: DataFrame, batch_id: str) -> None:
        wh.append_batch("bronze", EXTRACT_ROWS_TABLE, load_all_extracts(batch), batch_id)
        wh.append_batch("bronze", EXTRACT_REJECTS_TABLE, extract_rejects(batch), batch_id)

    return _start(lines, write, checkpoint, available_now)


def ingested_extract_rows(wh: Warehouse) -> DataFrame:
    """Rows of the files that have had no invalid line so far."""
    rejects = wh.table("bronze", EXTRACT_REJECTS_TABLE)
    return without_rejected_files(wh.table("bronze", EXTRACT_ROWS_TABLE), rejects)
