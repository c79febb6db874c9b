"""Quality rules against plain Python, exact binomial sums and made-up labelled documents."""

import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from corvid.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, value string, stratum int, good string"
ODD = [None, "", " \n ", "a", "a b", "a a a", "a a a a", "x y z x y z q x y", "#a <b>\n|\n|\n\n\n a b c\na b c ",
       "a b c\x1cd\x85e", "İß \x0bz\x0c", "w " * 30_000]


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), len(covered), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines), len(lines) - len(set(lines)))


def test_counts_equal_plain_counts(spark, tables):
    rows = [(i, t, "en", "v", 1, "g") for i, t in enumerate(ODD)] + [(3, "a", None, "v", 1, "g"), (None, "b", "x", "v", 1, "g")]
    rows += [(100 + i, r[0], "en", "", 0, "") for i, r in enumerate(
        spark.read.parquet(f"{tables}/documents.parquet").select("text").collect())]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = rules.text_counts(docs, ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_repeat_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines) == plain(r.text)


@pytest.mark.parametrize("rows, rate, risk", [(5, 0.1, 0.01), (60, 0.05, 0.05), (300, 0.02, 0.01), (900, 0.1, 0.001)])
def test_allowed_rejections_equal_exact_binomial_sums(spark, rows, rate, risk):
    total, most = 0.0, -1
    for x in range(rows):
        total += comb(rows, x) * rate**x * (1 - rate) ** (rows - x)
        if total > risk:
            break
        most = x
    found = spark.range(1).select(rules.allowed_rejections(F.lit(rows).cast("long"), rate, F.lit(risk)))
    assert found.first()[0] == most


def labelled(spark, good, bad, lang):
    """Made-up documents of 60 words: one in ten words of the bad ones is a symbol."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.when(
        (i % 10 == 0) & (F.col("id") >= good), F.lit("#")).otherwise(F.concat(F.lit("w"), i))), " ")
    return spark.range(good + bad).select(
        F.concat(F.lit(lang or "-"), "id").alias("doc_id"), text.alias("text"), F.lit(lang).cast("string").alias("lang"),
        (F.col("id") < good).cast("int").alias("quality"),
    )


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    docs = labelled(spark, 900, 90, "en").union(labelled(spark, 40, 40, "fr")).union(labelled(spark, 900, 90, None))
    counts = rules.text_counts(docs, ["doc_id", "lang"])
    limits = rules.cutoffs(counts, docs.select("doc_id", "quality"))
    assert {(r.stratum, r.rule) for r in limits.collect()} == {("en", "symbols"), (None, "symbols")}
    judged = rules.judge(counts, limits).join(docs.select("doc_id", "quality"), "doc_id")
    kept = {(r.lang, r.quality): r.kept for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept == {("en", 1): 1, ("en", 0): 0, (None, 1): 1, (None, 0): 0, ("fr", 1): 1, ("fr", 0): 1}


def test_labels_that_say_nothing_of_the_text_reject_few_good_documents(spark):
    """Every rejected document would be a false rejection, at any cutoff alike."""
    docs = labelled(spark, 1500, 1500, "en").withColumn("quality", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    counts = rules.text_counts(docs, ["doc_id", "lang"])
    assert rules.cutoffs(counts, docs.select("doc_id", "quality")).isEmpty()


def test_no_documents_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a " * 60, "en", "v", 1, "g"), (2, "b c", None, "v", 1, "g")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, text string")
    for some in (docs, docs.limit(0)):
        counts = rules.text_counts(some, ["doc_id", "lang"])
        judged = rules.judge(counts, rules.cutoffs(counts, labels)).collect()
        assert len(judged) == some.count() and not any(r.kept for r in judged)
