"""Session-level helpers: the shared work folder and size-checked broadcasts.

Intermediate results that must survive the loss of an executor (graph rounds,
stored tables, job outputs written by the registered queries) go under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
storage on a cluster; the library never picks a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Folders that ``materialize`` filled for the result being stored, if there is one.
_filled: ContextVar[list[str] | None] = ContextVar("filled", default=None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder if it
    was set through ``SparkContext.setCheckpointDir``). Raises when neither is set,
    because a fallback to a local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        root = _local_fallback(spark)
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def _local_fallback(spark: SparkSession) -> str:
    """In local mode every task runs on this machine, so a fresh folder under the
    system temporary folder is shared by all of them. On a cluster there is no safe
    default and the setting is required."""
    try:
        master = spark.sparkContext.master
    except Exception:
        master = ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Make ``DataFrame.checkpoint()`` write under ``root`` if nothing else is set."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new table name that does not clash with earlier runs in the session."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared work folder and read it
    back: one job computes and stores the rows, lineage is cut, and counts of the result
    come from file footers. Survives the loss of any executor."""
    path = fresh_path(df.sparkSession, name)
    if (filled := _filled.get()) is not None:
        filled.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_result(spark: SparkSession, compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows of ``compute()``, stored like those of ``materialize``.

    The tables that ``materialize`` stored on the way are deleted, also after a failure, so
    that of a job with many rounds only the result stays. Don't use them after this.
    """
    path = fresh_path(spark, name)
    outer = _filled.get()
    if outer is not None:
        outer.append(path)
    filled: list[str] = []
    _filled.set(filled)
    try:
        compute().write.parquet(path)
    finally:
        _filled.set(outer)
        for table in filled:
            _delete(spark, table)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder through its own file system, wherever that is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The side is written to the work folder first, so it is counted from the file footers
    and the join reads the stored rows.
    Returns the (possibly hinted) DataFrame and whether it was hinted; beyond the
    bound the caller's join stays a shuffle join, where adaptive execution still
    splits skewed partitions.
    """
    df = materialize(df, "broadcast-side")
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small
