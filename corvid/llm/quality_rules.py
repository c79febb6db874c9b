"""Quality rules whose cutoffs keep a stated promise to good documents.

Each rule is a share in thousandths that grows as a text gets worse. For every stratum (a
language, say) and rule, labelled documents show how many good ones a cutoff would reject.
A cutoff may be used only if, by the exact binomial distribution, so few would be rejected
by chance if the true share were above the rule's part of ``max_rejected``. Among those
cutoffs the one that best parts bad documents from good ones is taken.

The cutoffs of one rule are nested: a lower one rejects all that a higher one does. One
test therefore covers all of them, and the risk ``max_risk`` is divided by the number of
strata and rules only. A stratum with too few labels to prove anything gets no cutoff.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize

# ASCII white space, which alone parts words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BASE_MIN_WORDS = 50
BASE_MAX_REPEATED = 50

# Shares in thousandths, each from two columns of ``text_counts``.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""
    last = F.size(words) - 2
    windows = F.sort_array(
        F.arrays_zip(
            F.slice(words, 1, last).alias("a"),
            F.slice(words, 2, last).alias("b"),
            F.slice(words, 3, last).alias("c"),
            F.sequence(F.lit(1), last).alias("at"),
        )
    )

    def same(x: Column, y: Column) -> Column:
        return F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))

    def starts(ordered: Column) -> Column:
        found = F.filter(
            ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1))
        )
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    covered = F.aggregate(
        _with(windows, starts),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + at + 3 - F.greatest(at, done["end"])).alias("words"), (at + 3).alias("end")
        ),
    )
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(covered["words"]).cast("long")


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and counts over each whole ``text``.

    n_words; word_chars, the characters of all words; n_symbols, those of ``SYMBOLS``;
    n_lines, the lines with a word; n_dup_lines, those equal to an earlier one;
    n_repeat_words, the words in three-word windows found twice or more. A null text counts
    as an empty one; every row gives one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    read = docs.select(
        *keep,
        _with(F.array_remove(F.split(text, SPACE, -1), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words")
        )).alias("_words"),
        _with(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )).alias("_lines"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    return read.select(*keep, "_words.*", "word_chars", "n_symbols", "_lines.*")


def fails_base() -> Column:
    """Whether a text is too short, or more than half repetition."""
    return (F.col("n_words") < BASE_MIN_WORDS) | (
        100 * F.col("n_repeat_words") > BASE_MAX_REPEATED * F.col("n_words")
    )


def share(rule: str) -> Column:
    """The rule's value for a text: a whole number of thousandths."""
    part, whole = RULES[rule]
    return F.coalesce(F.floor(1000 * F.col(part) / F.nullif(F.col(whole), F.lit(0))), F.lit(0)).cast("int")


def allowed_rejections(rows: Column, rate: float, risk: Column) -> Column:
    """The largest number x for which x or fewer of ``rows`` would be rejected with a chance
    of at most ``risk`` if the true share were ``rate``; -1 if there is none.

    Sums the binomial distribution term by term. The terms are kept as logarithms, so that
    large numbers of rows don't underflow.
    """
    first = rows * F.log1p(F.lit(-rate))
    odds = F.log(F.lit(rate / (1 - rate)))

    def step(sum_: Column, i: Column) -> Column:
        log = sum_["log"] + F.log((rows - i + 1) / i) + odds
        chance = sum_["chance"] + F.exp(log)
        return F.struct(
            log.alias("log"), chance.alias("chance"),
            F.when(chance <= risk, i).otherwise(sum_["most"]).alias("most"),
        )

    start = F.struct(
        first.alias("log"), F.exp(first).alias("chance"),
        F.when(F.exp(first) <= risk, F.lit(0)).otherwise(F.lit(-1)).cast("long").alias("most"),
    )
    # Beyond the mean the sum is near one half, above any useful risk.
    steps = F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1), F.ceil(rows * rate)).cast("long"))
    return F.aggregate(steps, start, step)["most"]


def _best_cutoffs(rows: DataFrame, rule: str, rate: float, max_risk: float) -> DataFrame:
    """(stratum, cutoff) of one rule. ``rows`` holds one labelled document each: stratum,
    the rule's share, good, and whether an earlier rule rejects it."""
    tally = rows.groupBy("stratum", F.col(rule).alias("value")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good") & ~F.col("rejected")).alias("bad")
    )
    # At most 1001 values per stratum are left from here on.
    downwards = Window.partitionBy("stratum").orderBy(F.desc("value"))
    above = downwards.rowsBetween(Window.unboundedPreceding, -1)
    risk = F.lit(max_risk / len(RULES)) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    totals = (
        tally.groupBy(F.col("stratum").alias("_stratum"))
        .agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        .withColumn("risk", risk)
        .withColumn("allowed", allowed_rejections(F.col("all_good"), rate, F.col("risk")))
    )
    rejected = tally.select(
        "stratum",
        "value",
        F.sum("good").over(above).alias("good_above"),
        F.sum("bad").over(above).alias("bad_above"),
        F.lag("value").over(downwards).alias("next"),
    ).where("bad_above > 0")
    gain = F.col("bad_above") / F.col("all_bad") - F.col("good_above") / F.col("all_good")
    return (
        rejected.join(totals, F.col("stratum").eqNullSafe(F.col("_stratum")))
        .where(F.col("good_above") <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.max(F.struct(gain.alias("gain"), "value", "next")).alias("best"))
        .where("best.gain > 0")
        # No text seen lies between the two values, so the cutoff goes half way.
        .select("stratum", F.floor((F.col("best.value") + F.col("best.next")) / 2).cast("int").alias("cutoff"))
    )


def cutoffs(counts: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.05,
            max_risk: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff): values above ``cutoff`` may be rejected.

    ``counts`` is the result of ``text_counts`` with doc_id and the stratum; ``labels`` holds
    doc_id and quality, 1 for a good document and 0 for a bad one. A document with several
    labels is good if any says so; null labels and ids are passed over, and so are documents
    that fail the base rules. Null is a stratum of its own. With a chance of at least
    1 - ``max_risk``, the rules together reject no more than ``max_rejected`` of the good
    documents of any stratum. A rule gets a cutoff only for bad documents that the rules
    before it leave.
    """
    judged = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    rows = materialize(
        counts.where(~fails_base())
        .select("doc_id", F.col(stratum).alias("stratum"), *[share(r).alias(r) for r in RULES])
        .join(judged, "doc_id")
        .drop("doc_id"),
        "labelled",
    ).withColumn("rejected", F.lit(False))
    found = []
    for rule in RULES:
        best = materialize(_best_cutoffs(rows, rule, max_rejected / len(RULES), max_risk), "cutoffs")
        found.append(best.select("stratum", F.lit(rule).alias("rule"), "cutoff"))
        limit = best.withColumnRenamed("stratum", "_stratum")
        over = F.coalesce(F.col(rule) > F.col("cutoff"), F.lit(False))
        rows = (
            rows.join(limit, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("rejected", F.col("rejected") | over)
            .drop("_stratum", "cutoff")
        )
    return reduce(DataFrame.unionByName, found)


def judge(counts: DataFrame, limits: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add base_failed and kept to ``counts``: kept unless the base rules or a cutoff reject it.

    ``limits`` comes from ``cutoffs``; there is one row per stratum once its rules are
    gathered, and a stratum without one keeps all that passes the base rules.
    """
    limit = limits.groupBy(F.col("stratum").alias("_stratum")).agg(
        *[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"_{r}") for r in RULES]
    )
    over = reduce(or_, [F.coalesce(share(r) > F.col(f"_{r}"), F.lit(False)) for r in RULES])
    judged = counts.join(limit, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return judged.select(
        counts["*"], fails_base().alias("base_failed"), (~fails_base() & ~over).alias("kept")
    )
