"""Jobs: read the input tables, run the operators and write the outputs.

Every job is a function ``(spark, tables_dir, …)`` returning a DataFrame. Jobs that
write files take an ``output`` folder; when it is omitted a fresh folder under the
session's shared work folder is used. Where a job writes, the DataFrame it returns
is read back from what it wrote, so the returned rows are the written rows.

SQL constants named ``*_SQL`` state the same results for DuckDB over the input
tables registered as views under their own names; the tests compare the two.
"""
