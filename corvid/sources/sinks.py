"""Writers. Each returns nothing and writes through Spark's committers, so a task lost
mid-write is retried without leaving partial output behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_lines(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                order_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Columns joined by ``sep``, one text line per row.

    ``single_file`` gathers the (already reduced) result into one file; with ``order_by``
    the lines are sorted. Only use it for outputs known to be small, such as counts.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.select(F.concat_ws(sep, *cols).alias("value")).write.mode(mode).text(path)


def json_array(*cols: str | Column) -> Column:
    """A positional JSON array of the given columns, e.g. ``[1.5,"name"]``."""
    return F.to_json(F.array(*[(F.col(c) if isinstance(c, str) else c).cast("variant") for c in cols]))


def write_json_arrays(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON array per row, fields in column order. Row order is kept per file."""
    df.select(json_array(*df.columns).alias("value")).write.mode(mode).text(path)


def write_json(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """JSON object records, optionally compressed (``gzip``)."""
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV."""
    df.write.mode(mode).csv(path)


def write_split(df: DataFrame, path: str, by: str, mode: str = "overwrite", fmt: str = "json") -> None:
    """One sub-folder ``by=value`` per class, written in a single pass."""
    df.write.mode(mode).partitionBy(by).format(fmt).save(path)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str, fmt: str = "parquet") -> None:
    """Create an empty stored table ``name`` at ``location`` if it does not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} LOCATION '{location}'")


def append_table(df: DataFrame, table: str | None = None, fmt: str | None = None, **options: str) -> None:
    """Append rows to an existing stored table, never replacing stored rows.

    Give ``table`` for a catalog table (it must exist), or ``fmt`` and connector options
    such as ``keyspace`` and ``table`` for an external store.
    """
    if table is not None and fmt is None:
        columns = df.sparkSession.table(table).columns
        df.select(*columns).write.mode("append").insertInto(table)
    else:
        df.write.format(fmt).options(**options).mode("append").save()
