"""Readers. Every reader takes an explicit schema or a fixed layout: nothing is inferred,
so a scan never costs an extra pass over the data to guess types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet input tables, ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Text lines from a file or folder, plain or compressed, as column ``line``.

    A gzip file cannot be split, so one task reads it; ``min_partitions`` spreads the
    lines over more tasks before the per-line work starts.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_json(spark: SparkSession, path: str, schema: T.StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON lines with a fixed schema; malformed records give nulls unless ``mode='FAILFAST'``."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless CSV with a fixed schema."""
    return spark.read.schema(schema).option("sep", sep).option("mode", mode).csv(path)


def read_pagecount_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Page-count text files with the full path of each line's file, as (file_name, line).

    The hour of such files is only in their name, so the path travels with every line.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = " ",
                   file_column: str = "file_name") -> DataFrame:
    """Delimited rows with no quoting (a '"' is an ordinary character), each with the
    full path of its file in ``file_column``."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .csv(path)
        .withColumn(file_column, F.col("_metadata.file_path"))
    )


def read_store(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """A stored table read through a named data source, e.g. a key-value store connector
    (``keyspace=…, table=…``) or a file format with ``path=…``."""
    return spark.read.format(fmt).options(**options).load()


def read_messages(spark: SparkSession, fmt: str = "kafka", schema: T.StructType | None = None, **options: str) -> DataFrame:
    """A stream of broker records (key, value, topic, partition, offset, timestamp, ...).

    With ``fmt='kafka'`` pass ``kafka.bootstrap.servers`` and ``subscribe``; file formats
    replaying the same columns need ``schema`` and ``path``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
