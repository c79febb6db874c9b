"""Results that must not depend on odd characters, time limits, task counts or time zones."""

import pytest
from pyspark.sql import functions as F

from corvid.operators import logs
from corvid.plans import models, text
from corvid.streaming import jobs


@pytest.mark.parametrize("job", [text.word_count_raw_job, text.word_count_ascii_job])
def test_unicode_line_ends_stay_inside_words(spark, scratch, job):
    words = ["a\u0085b", "c d", "e f"]
    folder = scratch("tables")
    spark.createDataFrame([(" ".join(words),)], "line string").write.parquet(f"{folder}/text_lines.parquet")
    assert {r["word"]: r["count"] for r in job(spark, folder).collect()} == dict.fromkeys(words, 1)


def test_stream_cut_off_by_a_limit_is_an_error_and_can_go_on(spark, scratch):
    source, checkpoint, output = scratch("lines"), scratch("checkpoint"), scratch("output")
    spark.range(4000).select(F.lit("one two").alias("line")).repartition(20).write.parquet(source)

    def lines():
        return spark.readStream.schema("line string").option("maxFilesPerTrigger", 2).parquet(source)

    with pytest.raises(TimeoutError):
        jobs.streaming_word_count(spark, lines(), checkpoint, output, timeout=1)
    got = {r["word"]: r["count"] for r in jobs.streaming_word_count(spark, lines(), checkpoint, output).collect()}
    assert got == {"one": 4000, "two": 4000}


def test_colour_split_is_the_same_however_the_file_is_cut(spark, tables):
    def split():
        return sorted(map(str, models.colour_split(spark, tables).collect()))

    whole, setting = split(), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1k")
        assert split() == whole
    finally:
        spark.conf.set(setting, before)


def test_hours_are_wall_clock_hours_in_any_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # This hour was skipped in New York that day.
        seen = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:15' datetime, 'h' host, 1L bytes")
        hours = logs.hourly_traffic(seen).select(F.col("hour").cast("string")).collect()
        assert [r[0] for r in hours] == ["2021-03-14 02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
