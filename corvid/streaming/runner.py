"""Running streaming queries and reading their results."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TIMEOUT = 600
# Micro-batches between snapshots of an update log.
DEFAULT_SNAPSHOT_EVERY = 50


def read_stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A stream of the files arriving in ``path``; ``max_files_per_trigger`` bounds the
    size of each micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def epoch_log(output: str, schema: T.StructType, keys: list[str],
              snapshot_every: int = DEFAULT_SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each batch's changed rows to
    ``{output}/changes/epoch=N`` (overwritten if the batch is replayed, so the log is
    exactly-once). Every ``snapshot_every`` batches the current result is also written
    to ``{output}/snapshots/epoch=N``, so reading the result never has to go through
    more than ``snapshot_every`` batches of changes."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/changes/epoch={epoch_id}")
        if snapshot_every and epoch_id > 0 and epoch_id % snapshot_every == 0:
            current = latest(batch.sparkSession, output, schema, keys, upto=epoch_id)
            current.write.mode("overwrite").parquet(f"{output}/snapshots/epoch={epoch_id}")

    return write


def start_updates(agg: DataFrame, checkpoint: str, output: str, keys: list[str],
                  snapshot_every: int = DEFAULT_SNAPSHOT_EVERY, available_now: bool = True,
                  processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an update-mode query over an aggregate, logging changed rows per batch."""
    log = epoch_log(output, agg.schema, keys, snapshot_every)
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def write_updates(agg: DataFrame, sink: str = "console", checkpoint: str | None = None,
                  timeout: float = DEFAULT_TIMEOUT, **options: str) -> StreamingQuery:
    """Print or write the changed rows of an aggregate after every micro-batch, wait at
    most ``timeout`` seconds, then stop. Returns the stopped query."""
    w = agg.writeStream.outputMode("update").format(sink).options(**options)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    query = w.start()
    await_done(query, timeout, partial=True)
    return query


def await_done(query: StreamingQuery, timeout: float | None = None, partial: bool = False) -> None:
    """Wait until the query has read everything; re-raise its failure.

    A run that takes longer than ``timeout`` seconds is stopped. That is an error, because
    its result is incomplete, unless the caller asks for a ``partial`` one. The next run
    from the same checkpoint goes on where this one stopped.
    """
    try:
        ended = query.awaitTermination() if timeout is None else query.awaitTermination(timeout)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    if ended is False and not partial:
        raise TimeoutError(f"the stream was stopped after {timeout} s, before it had read everything")


def _latest_snapshot(spark: SparkSession, output: str, upto: int | None) -> int:
    """Epoch of the newest snapshot (at most ``upto``), from the file listing; -1 if none."""
    try:
        files = spark.read.parquet(f"{output}/snapshots").inputFiles()
    except AnalysisException:  # no snapshot written yet
        return -1
    epochs = {int(m.group(1)) for f in files if (m := re.search(r"/epoch=(\d+)/", f))}
    epochs = {e for e in epochs if upto is None or e <= upto}
    return max(epochs, default=-1)


def latest(spark: SparkSession, output: str, schema: T.StructType, keys: list[str],
           upto: int | None = None) -> DataFrame:
    """Current result of an update log: for every key, its row from the latest batch
    that changed it (with no keys, the single row of the latest batch). Starts from the
    newest snapshot and reads only the changes logged after it."""
    logged_schema = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    since = _latest_snapshot(spark, output, upto)
    logged = spark.read.schema(logged_schema).parquet(f"{output}/changes").where(F.col("epoch") > since)
    if upto is not None:
        logged = logged.where(F.col("epoch") <= upto)
    if since >= 0:
        base = spark.read.schema(logged_schema).parquet(f"{output}/snapshots").where(F.col("epoch") == since)
        logged = base.unionByName(logged)
    values = [f.name for f in schema.fields if f.name not in keys]
    if keys:
        picked = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
        return picked.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    picked = logged.agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return picked.select(*[F.col(f"v.{c}").alias(c) for c in values])
