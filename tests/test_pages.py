
from corvid.operators import pages as ops

HOUR = "20160801-12"
HAND = [
    f"{HOUR}0000 en Main_Page 900 1",
    f"{HOUR}0000 en Special:Search 800 1",
    f"{HOUR}0000 fr Paris 700 1",
    f"{HOUR}0000 en B 50 1",
    f"{HOUR}0000 en A 50 1",
    f"{HOUR}0000 en C 7 1",
]


def parsed(spark, rows=HAND):
    return ops.parse_pagecounts(spark.createDataFrame([(r,) for r in rows], "line string"))


def test_parse_fields_and_bad_views(spark):
    rows = ["h en T 5 9 extra", "h en T -", "  h  en  T  07", "h en", "h\ten\tT\t+3", "h en T 5.0"]
    got = [tuple(r) for r in parsed(spark, rows).collect()]
    assert got == [("h", "en", "T", 5), ("h", "en", "T", None), ("h", "en", "T", 7), ("h", "en", "T", 3),
                   ("h", "en", "T", None)]


def test_content_filter_is_case_sensitive(spark):
    rows = ["h en Main_page 1", "h en special:search 1", "h EN X 1", "h en.b X 1", "h en Talk:X 1",
            "h en Main_Page 1", "h en Special:X 1"]
    got = sorted(r["title"] for r in ops.content_pages(parsed(spark, rows)).collect())
    assert got == ["Main_page", "Talk:X", "special:search"]


def test_hourly_max_views(spark):
    got = [tuple(r) for r in ops.hourly_max_views(ops.content_pages(parsed(spark))).collect()]
    assert got == [("20160801-120000", 50)]


def test_hourly_top_page_takes_smallest_title_among_ties(spark):
    got = [tuple(r) for r in ops.hourly_top_page(ops.content_pages(parsed(spark))).collect()]
    assert got == [("20160801-120000", 50, "A")]


def test_hourly_top_pages_keeps_every_tie(spark):
    got = [tuple(r) for r in ops.hourly_top_pages(ops.content_pages(parsed(spark))).collect()]
    assert got == [("20160801-120000", "A", 50), ("20160801-120000", "B", 50)]


def test_top_pages_contain_top_page(spark):
    rows = [f"h{i % 3} en T{i % 11} {i % 13} 1" for i in range(300)]
    df = ops.content_pages(parsed(spark, rows))
    one = {tuple(r) for r in ops.hourly_top_page(df).select("hour", "title", "views").collect()}
    many = {tuple(r) for r in ops.hourly_top_pages(df).collect()}
    assert one <= many


def test_hour_from_file_name_and_quotes(spark):
    df = spark.createDataFrame(
        [("/data/pagecounts-1/pagecounts-20160801-130000.gz", 'en "Odd 5 100'),
         ("pagecounts-20160802-000000", "en A - 3")],
        "file_name string, line string",
    )
    got = [tuple(r) for r in ops.pagecounts_from_files(df).collect()]
    assert got == [("20160801-13", "en", '"Odd', 5), ("20160802-00", "en", "A", None)]


def test_views_by_language(spark):
    rows = ["h en A 1", "h en A 2", "h EN A 4", "h en B -"]
    got = {(r["hour"], r["lang"]): tuple(r)[2:] for r in ops.hourly_views_by_language(parsed(spark, rows)).collect()}
    assert got == {("h", "en"): (3, 3, 2), ("h", "EN"): (1, 4, 1)}


def test_content_filter_reaches_the_scan(spark, tables):
    lines = spark.read.parquet(f"{tables}/pagecount_lines.parquet")
    plan = ops.content_pages(ops.parse_pagecounts(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_read_delimited_keeps_quotes_and_file_names(spark, scratch):
    from corvid.sources import read_delimited

    folder = scratch("pagecounts-files")
    # Made-up page-count lines in a file named by its hour.
    spark.createDataFrame([('en "Odd 5 100',), ("en A 7 1",)], "value string").coalesce(1).write.text(
        f"{folder}/pagecounts-20160801-130000")
    df = read_delimited(spark, f"{folder}/pagecounts-20160801-130000", "lan string, title string, count int, bytes string")
    rows = sorted((r["title"], r["count"]) for r in df.collect())
    assert rows == [('"Odd', 5), ("A", 7)]
    assert all("pagecounts-20160801-130000" in r["file_name"] for r in df.collect())
