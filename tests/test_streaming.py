import pytest
from pyspark.sql import types as T

from corvid.operators import text as text_ops
from corvid.schemas import LINE_SCHEMA, OBSERVATION_SCHEMA
from corvid.streaming import jobs
from corvid.streaming.runner import read_stream_files

MESSAGE_ROWS = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("partition", T.IntegerType()),
                             T.StructField("offset", T.LongType())])


def arrive(spark, folder, rows, schema, fmt="parquet"):
    """Add one file of made-up rows to a folder a stream is reading."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").format(fmt).save(folder)


@pytest.fixture()
def dirs(scratch):
    return scratch("source"), scratch("checkpoint"), scratch("output")


def test_word_count_survives_a_restart(spark, dirs):
    source, checkpoint, output = dirs
    batches = [["The cat, the CAT's hat_2", "a b"], ["a b", "¿qué? a"], ["", "x"]]
    arrive(spark, source, [(r,) for r in batches[0]], LINE_SCHEMA)
    arrive(spark, source, [(r,) for r in batches[1]], LINE_SCHEMA)
    def stream():
        return read_stream_files(spark, source, LINE_SCHEMA, max_files_per_trigger=1)

    jobs.streaming_word_count(spark, stream(), checkpoint, output, timeout=120)
    arrive(spark, source, [(r,) for r in batches[2]], LINE_SCHEMA)
    got = {r["word"]: r["count"] for r in jobs.streaming_word_count(spark, stream(), checkpoint, output, timeout=120).collect()}
    every = spark.createDataFrame([(r,) for b in batches for r in b], LINE_SCHEMA)
    assert got == {r["word"]: r["count"] for r in text_ops.word_count(every).collect()}


def test_regression_restart_hand_case(spark, dirs):
    source, checkpoint, output = dirs

    def rows(start, *values):
        return [(v.encode(), 0, start + i) for i, v in enumerate(values)]

    def run():
        stream = read_stream_files(spark, source, MESSAGE_ROWS, max_files_per_trigger=1)
        fit = jobs.streaming_regression(spark, stream, checkpoint, output, timeout=120).first()
        return round(fit["alpha"], 9), round(fit["beta"], 9)

    arrive(spark, source, rows(0, "1 3", "2 5"), MESSAGE_ROWS)
    assert run() == (1.0, 2.0)
    arrive(spark, source, rows(2, "3 8", "4 9", "bad"), MESSAGE_ROWS)
    assert run() == (1.0, 2.1)
    arrive(spark, source, rows(5, "5 11"), MESSAGE_ROWS)
    assert run() == (1.2, 2.0)


def test_weather_etl_appends_each_row_once(spark, dirs):
    source, checkpoint, output = dirs

    def obs(station, value):
        return [(station, "20160101", "TMAX", value, None, None, "C", None)]

    arrive(spark, source, obs("CA1", 250), OBSERVATION_SCHEMA, fmt="csv")
    def stream():
        return read_stream_files(spark, source, OBSERVATION_SCHEMA, fmt="csv", max_files_per_trigger=1)

    jobs.streaming_weather_etl(spark, stream(), checkpoint, output, timeout=120)
    arrive(spark, source, obs("CA2", 100) + obs("US1", 5), OBSERVATION_SCHEMA, fmt="csv")
    got = sorted(tuple(r) for r in jobs.streaming_weather_etl(spark, stream(), checkpoint, output, timeout=120).collect())
    assert got == [("CA1", "20160101", 25.0), ("CA2", "20160101", 10.0)]


def test_log_load_stream_into_a_table(spark, dirs):
    from corvid.plans.logs import create_log_table

    source, checkpoint, _ = dirs
    line = 'h - - [01/May/2021:00:11:56 -0400] "GET /a HTTP/1.0" 200 5'
    table = create_log_table(spark)
    arrive(spark, source, [(line,), (line,), ("junk",)], LINE_SCHEMA)
    def stream():
        return read_stream_files(spark, source, LINE_SCHEMA, max_files_per_trigger=1)

    jobs.streaming_log_load(spark, stream(), checkpoint, table, timeout=120)
    arrive(spark, source, [(line,)], LINE_SCHEMA)
    stored = jobs.streaming_log_load(spark, stream(), checkpoint, table, timeout=120)
    assert stored.count() == 3 and stored.select("id").distinct().count() == 3


def test_stream_loaded_table_ignores_uncommitted_files(spark, dirs):
    from corvid.plans.logs import create_log_table

    source, checkpoint, _ = dirs
    table = create_log_table(spark)
    # Made-up access log line.
    line = 'h - - [01/May/2021:00:11:56 -0400] "GET /a HTTP/1.0" 200 5'
    arrive(spark, source, [(line,)], LINE_SCHEMA)
    jobs.streaming_log_load(spark, read_stream_files(spark, source, LINE_SCHEMA), checkpoint, table, timeout=120)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    # A file left behind by a failed attempt, never committed to the sink's log.
    spark.createDataFrame([("x", "h", None, "/b", 1)],
                          "id string, host string, datetime timestamp_ntz, path string, bytes bigint").write.mode(
        "append").parquet(location)
    assert spark.table(table).count() == 1


def test_snapshots_bound_the_log_and_keep_the_result(spark, dirs):
    from corvid.streaming.jobs import run_updates, word_count_updates

    source, checkpoint, output = dirs
    batches = [["a b", "b c"], ["c d", "a"], ["e", "a a"], ["b"], ["f g", "a"]]
    for b in batches[:3]:
        arrive(spark, source, [(r,) for r in b], LINE_SCHEMA)

    def run():
        stream = read_stream_files(spark, source, LINE_SCHEMA, max_files_per_trigger=1)
        result = run_updates(spark, word_count_updates(stream), ["word"], checkpoint, output, timeout=120,
                             snapshot_every=2)
        return {r["word"]: r["count"] for r in result.collect()}

    run()
    for b in batches[3:]:
        arrive(spark, source, [(r,) for r in b], LINE_SCHEMA)
    got = run()
    every = spark.createDataFrame([(r,) for b in batches for r in b], LINE_SCHEMA)
    assert got == {r["word"]: r["count"] for r in text_ops.word_count(every).collect()}
    snapshots = {f.split("/epoch=")[1].split("/")[0] for f in spark.read.parquet(f"{output}/snapshots").inputFiles()}
    assert snapshots == {"2", "4"}
