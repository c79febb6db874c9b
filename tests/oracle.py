"""Compare a Spark result with DuckDB SQL over the same input tables."""

import math
from collections import Counter

import duckdb

TABLES = ["comments", "text_lines", "pagecount_lines", "pagecount_files", "weather_obs", "tmax_daily",
          "log_lines", "link_lines", "xy_messages", "colours"]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, tables_dir, sql):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert bag(got) == bag(expected)
    return got
