from collections import Counter

import pytest

from corvid.operators import text as ops


def lines(spark, *rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def as_dict(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_raw_keeps_case_and_punctuation(spark):
    got = as_dict(ops.word_count_raw(lines(spark, "The cat, the CAT's hat_2")))
    assert got == {"The": 1, "cat,": 1, "the": 1, "CAT's": 1, "hat_2": 1}


def test_raw_splits_only_five_ascii_spaces(spark):
    got = as_dict(ops.word_count_raw(lines(spark, "a b c\td\x0be\r\nf\fg")))
    assert got == {"a b": 1, "c": 1, "d\x0be": 1, "f": 1, "g": 1}


def test_improved_rule(spark):
    got = as_dict(ops.word_count(lines(spark, "The cat, the CAT's hat_2")))
    assert got == {"2": 1, "cat": 2, "hat": 1, "s": 1, "the": 2}


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", {}),
        ("!?.,;:", {}),
        ("   \t  ", {}),
        ("a$b", {"a": 1, "b": 1}),
        ("¿qué?", {"¿qué": 1}),
        ("x y", {"x": 1, "y": 1}),
        ("x y　z\x1cw", {"x": 1, "y": 1, "z": 1, "w": 1}),
        ("ÉCOLE école", {"école": 2}),
        ("wait… what—now", {"wait…": 1, "what—now": 1}),
        ("a+b=c{d}|e~f", {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}),
    ],
)
def test_improved_rule_edges(spark, line, expected):
    assert as_dict(ops.word_count(lines(spark, line))) == expected


def test_ascii_variant_keeps_unicode_spaces(spark):
    got = as_dict(ops.word_count(lines(spark, "x y z\x0bw"), unicode_space=False))
    assert got == {"x y": 1, "z": 1, "w": 1}


def test_repeated_lines_count_each_time(spark):
    got = as_dict(ops.word_count(lines(spark, "a b", "a b", None)))
    assert got == {"a": 2, "b": 2}


def test_top_words_ranks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, count long")
    got = [tuple(r) for r in ops.top_words(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


@pytest.mark.parametrize("room", [20, 50_000])
def test_approx_top_words_error_bound(spark, room):
    # Skewed made-up vocabulary spread over many partitions.
    words = [f"w{i % 37}" if i % 3 else f"h{i % 5}" for i in range(20000)] + [f"u{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    k = 20
    exact = Counter(words)
    n = len(words)
    got = {r["word"]: r["count_estimate"] for r in ops.approx_top_words(df, k, room).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) <= k
    for w, c in exact.items():
        if c > n / k:
            assert w in got
    for w, est in got.items():
        assert exact[w] - n / k <= est <= exact[w]


def test_approx_distinct_words(spark):
    words = [f"w{i}" for i in range(5000)] * 3
    df = spark.createDataFrame([(w,) for w in words], "word string")
    row = ops.approx_distinct_words(df).first()
    assert row["words"] == 15000
    assert abs(row["distinct_estimate"] - 5000) <= 0.06 * 5000


def test_word_count_runs_in_the_jvm(spark):
    plan = ops.word_count(lines(spark, "a b"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_tokenising_whole_long_lines(spark):
    long_line = " ".join(["tok"] * 20000) + " end"
    got = as_dict(ops.word_count(lines(spark, long_line)))
    assert got == {"tok": 20000, "end": 1}


def test_word_count_sorted(spark):
    got = [r["word"] for r in ops.word_count_sorted(lines(spark, "b a é z 2")).collect()]
    assert got == ["2", "a", "b", "z", "é"]
