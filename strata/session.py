"""Session helpers: load time, shared folders and a local session for tools.

Jobs never pick storage on their own: written tables and checkpoints go to the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is missing (a laptop, a unit test) do we fall back to a folder under
``spark.sql.warehouse.dir``, which Spark always defines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Load time the jobs use unless told otherwise: the cut-off of the current
# extract (orders run to 2024-12-31), so reruns give identical tables.
EXTRACT_CUTOFF = dt.datetime(2025, 1, 1, 0, 0, 0)

AsOf = dt.datetime | str | None


def as_of_value(as_of: AsOf = None) -> dt.datetime:
    """Normalise a load time to a naive ``datetime`` (no zone, as stored)."""
    if as_of is None:
        return EXTRACT_CUTOFF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.combine(as_of, dt.time())


def as_of_column(as_of: AsOf = None) -> Column:
    """The load time as a ``timestamp_ntz`` literal, independent of session zone."""
    ts = as_of_value(as_of)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    when neither is set, a local session uses a folder below
    ``spark.sql.warehouse.dir``, and on a cluster this is an error: its machines
    share no folder that could be guessed.  Under Spark Connect, where no context
    is reachable, only the setting is read.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        if sc is not None and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_strata")
        if sc is None:
            spark.conf.set("spark.checkpoint.dir", _join(root, "checkpoints"))
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_join(root, "checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable without choosing a local folder."""
    shared_root(spark)


def new_run_id() -> str:
    """A sortable, unique id for one run; every run writes to fresh folders."""
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"r{stamp}{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared root."""
    return _join(shared_root(spark), "strata", purpose, new_run_id())


def local_session(
    app_name: str = "strata", cores: str = "*", partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session configured the way the jobs expect (for tools and tests).

    In local mode the driver heap holds every task, so it is sized explicitly.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
