"""The page-count archive over real files, and the stream of reply times."""

import gzip
import os
import tempfile

from corvid.operators.replies import reply_times
from corvid.plans import archive
from corvid.streaming import jobs
from corvid.streaming.runner import read_stream_files

from oracle import assert_same


def put(folder, name, *lines):
    opener = gzip.open if name.endswith(".gz") else open
    with opener(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def report(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_file_is_loaded_once(spark, scratch):
    folder, store = tempfile.mkdtemp(prefix="run-"), scratch("archive")
    put(folder, "pagecounts-20160801-130000.gz", "en A 3 100", 'en "B 4 7', "en A 3 100", "en  C 1 2", "en D - 9", "")
    put(folder, "pagecounts-20160801-140000", "de Ü 5 1", "en E 1 2 3", "en F 1 99999999999999999999")
    first = [("20160801-13", 1, 3, 3, 10), ("20160801-14", 1, 1, 2, 5)]
    assert report(archive.load_folder(spark, folder, store)) == first
    assert report(archive.load_folder(spark, folder, store)) == first
    put(folder, "pagecounts-20160802-000000.gz", "en A 6 1")
    put(folder, "other-20160801-135959", "bad")
    assert report(archive.load_folder(spark, folder, store)) == [
        ("20160801-13", 2, 3, 4, 10), ("20160801-14", 1, 1, 2, 5), ("20160802-00", 1, 1, 0, 6)]
    lines = archive.archived_lines(spark, store)
    assert {(r["day"], r["title"]) for r in lines.collect()} == {
        ("20160801", "A"), ("20160801", '"B'), ("20160801", "Ü"), ("20160802", "A")}
    refused = {(r["file_name"].rsplit("/", 1)[1], r["line"]) for r in archive.rejected_lines(spark, store).collect()}
    assert ("pagecounts-20160801-130000.gz", "en  C 1 2") in refused and ("other-20160801-135959", "bad") in refused


def test_a_load_that_broke_off_leaves_no_trace(spark, scratch):
    lines = spark.createDataFrame([("/x/pagecounts-20160801-130000", "en A 3 1")], "file_name string, line string")
    store = scratch("archive")
    archive.load_lines(lines, store)
    done = report(archive.archive_report(spark, store))
    # Rows of a load that never finished.
    for part in ("lines", "files"):
        stored = spark.read.parquet(f"{store}/{part}").drop("load").collect()
        half = spark.createDataFrame(stored).selectExpr("*", "'broken' load")
        half.write.mode("append").partitionBy(*(["day"] if part == "lines" else []), "load").parquet(f"{store}/{part}")
    assert report(archive.archive_report(spark, store)) == done
    assert archive.archived_lines(spark, store).count() == 1
    archive.load_lines(lines, store)
    assert archive.archived_lines(spark, store).count() == 1


def test_archive_job_matches_sql_and_can_be_repeated(spark, tables, scratch):
    store = scratch("archive")
    first = assert_same(archive.pagecount_archive_job(spark, tables, store), tables, archive.PAGECOUNT_ARCHIVE_SQL)
    assert sorted(first) == report(archive.pagecount_archive_job(spark, tables, store))


SCHEMA = "id string, parent_id string, subreddit string, created_utc string"
# The answer to q comes before q; copies of both come in later batches; x is never answered.
BATCHES = [
    [("a", "t1_q", "s", "50"), ("x", "t3_p", "s", "1")],
    [("b", "t1_missing", "s", "9"), ("a", "t1_q", "s", "50")],
    [("q", "t3_p", "t", "70"), ("c", "t1_a", "s", "60")],
    [("q", "t3_p", "t", "70"), ("c", "t1_a", "s", "60"), ("d", "t1_q", "u", "75")],
]
EXPECTED = [("a", "q", "s", -20), ("c", "a", "s", 10), ("d", "q", "u", 5)]


def test_replies_find_their_comments_across_batches_and_restarts(spark, scratch):
    arriving, checkpoint, output = scratch("arriving"), scratch("checkpoint"), scratch("output")
    everything = []
    for batch in BATCHES:
        everything += batch
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(arriving)
        stream = read_stream_files(spark, arriving, spark.createDataFrame([], SCHEMA).schema)
        # Each run goes on from the checkpoint of the one before.
        found = jobs.streaming_reply_times(spark, stream, checkpoint, output)
        now = reply_times(spark.createDataFrame(everything, SCHEMA))
        assert report(found) == report(now)
    assert report(found) == EXPECTED


def test_batch_reply_times_match_sql(spark, tables):
    assert_same(reply_times(spark.read.parquet(f"{tables}/comments.parquet")), tables, jobs.REPLY_TIMES_SQL)
