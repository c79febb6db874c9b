"""Find credentials in texts, with a random forest to tell them from look-alikes.

Patterns propose candidates: runs of key-like characters that hold a digit, and whatever is
assigned to a name such as ``password``. A forest judges each by its length, its changes
between kinds of characters, how much of it is made of known words, whether it is part of a
path, and the words around it. Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.sampling import hashed_sample

RUN = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}"
NAMED = r"(?:passw(?:or)?d|secret|token|api_?key|credential)"
ASSIGNED = rf"""(?i){NAMED}["']?\s{{0,3}}[:=]\s{{0,3}}["']?([^\s"']{{6,}})"""
HARMLESS = r"(?i)\b(?:commit|sha\d*|md5|checksum|uuid|id|version|file|page|phone|card|order|isbn|date)\W{0,3}$"
CONTEXT = 32  # characters looked at on either side

FEATURES = {
    "length": "length(value)",
    "changes": "(length(regexp_replace(value, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+', 'x')) - 1) / length(value)",
    "variety": "size(array_distinct(split(value, ''))) / length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "capitals": "regexp_count(value, '[A-Z]') / length(value)",
    "hexadecimal": "int(value rlike '^[0-9a-fA-F]+$')",
    "path": "regexp_count(value, '/') + int(before rlike '[/.@\\\\\\\\]$') + int(after rlike '^[.@/\\\\\\\\]')",
    "assigned": "int(before rlike '[:=][ \"\\']*$')",
    "quoted": "int(before rlike '[\"\\']$')",
    "named": f"int(before rlike '(?i){NAMED}')",
}


@dataclass(frozen=True)
class SecretModel:
    """The forest and the words it takes as known. Without findings to learn from there is no
    forest, and nothing counts as a secret."""

    forest: RandomForestClassificationModel | None
    words: Sequence[str]


def _features(findings: DataFrame, words: Sequence[str]) -> DataFrame:
    runs = F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,})"), F.lit(1))
    known = F.filter(runs, lambda run: run.isin(list(words)))
    covered = F.length(F.array_join(known, "")) / F.length("value")
    values = {k: F.expr(v).cast("double") for k, v in FEATURES.items()}
    values |= {"harmless": F.col("before").rlike(HARMLESS).cast("double"), "words": covered}
    assemble = VectorAssembler(inputCols=[f"_{k}" for k in values], outputCol="features")
    return assemble.transform(findings.withColumns({f"_{k}": v for k, v in values.items()})).drop(
        *(f"_{k}" for k in values)
    )


def common_words(docs: DataFrame, words: int = 3000) -> list[str]:
    """The most frequent words of three letters or more in all documents."""
    split = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("([a-z]{3,})"), F.lit(1))).alias("word"))
    top = split.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return sorted(r[0] for r in top.collect()) or ["the"]


def labelled_findings(docs: DataFrame, rows: int = 500) -> DataFrame:
    """Labelled findings to train on where nobody has reviewed real ones.

    Up to ``rows`` documents lend their prose as surroundings. In each, made-up credentials
    of the usual shapes (label 1) and harmless strings that resemble them (label 0) take
    a place in the text. Returns before, value, after and label.
    """
    some = hashed_sample(docs, rows).where("length(text) > 0").select("text", F.xxhash64("text").alias("_draw"))
    secret, harmless = _shapes()
    shape = F.explode(
        F.array(
            *(F.struct(F.lit(lead).alias("lead"), value.alias("value"), F.lit(label).alias("label"))
              for label, shapes in ((1.0, secret), (0.0, harmless)) for lead, value in shapes)
        )
    ).alias("made")
    at = F.pmod("_draw", F.length("text")).cast("int") + 1
    prose = F.substring("text", at, F.lit(CONTEXT))
    rest = F.substring("text", at + CONTEXT, F.lit(CONTEXT))
    return some.select(prose.alias("prose"), rest.alias("rest"), shape).select(
        F.substring(F.concat("prose", F.lit(" "), "made.lead"), -CONTEXT, CONTEXT).alias("before"),
        "made.value",
        F.concat(F.when(F.col("made.lead").rlike("\"$"), '"').otherwise(" "), "rest").alias("after"),
        "made.label",
    )


def _shapes() -> tuple[list[tuple[str, Column]], list[tuple[str, Column]]]:
    """Made-up (lead, value) pairs, drawn from hashes of the text: secrets and look-alikes."""
    hexes = F.sha2("text", 512)
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "[\r\n]", "")
    digits = F.regexp_replace(hexes, "[a-f]", "")
    words = F.regexp_extract_all(F.lower(F.substring("text", 1, 2000)), F.lit("([a-z]{3,})"), F.lit(1))

    def cut(value: Column, start: int, length: int) -> Column:
        return F.substring(value, start, length)

    def joined(count: int, by: str) -> Column:
        return F.array_join(F.slice(words, 1, count), by)

    uuid = F.concat_ws("-", cut(hexes, 1, 8), cut(hexes, 9, 4), cut(hexes, 13, 4), cut(hexes, 17, 4), cut(hexes, 21, 12))
    secret = [
        ('token = "', cut(hexes, 1, 40)),
        ('TOKEN = "', F.upper(cut(hexes, 3, 40))),
        ("api_key: ", cut(mixed, 1, 32)),
        ("secret=", cut(mixed, 5, 40)),
        ("password: ", cut(mixed, 9, 12)),
        ('password = "', cut(mixed, 11, 16)),
        ("", F.concat(F.lit("AKIA"), F.upper(cut(F.regexp_replace(mixed, "[^A-Za-z0-9]", ""), 1, 16)))),
        ("", F.concat(F.lit("ghp_"), cut(F.regexp_replace(mixed, "[^A-Za-z0-9]", ""), 3, 36))),
        ("", F.concat(F.lit("sk-"), cut(F.regexp_replace(mixed, "[^A-Za-z0-9]", ""), 5, 44))),
        ("key ", cut(mixed, 2, 64)),
    ]
    harmless = [
        ("commit ", cut(hexes, 5, 40)),
        ("sha256:", cut(hexes, 7, 64)),
        ("id ", uuid),
        ("", uuid),
        ("", cut(digits, 1, 16)),
        ("card ", cut(digits, 3, 16)),
        # As random as a credential: only the word before tells.
        ("order ", cut(mixed, 3, 16)),
        ("id: ", cut(mixed, 7, 24)),
        ("version ", cut(mixed, 4, 12)),
        ("file ", cut(mixed, 6, 40)),
        ("", F.concat(F.lit("2021-03-04T10-"), cut(digits, 1, 4))),
        ("/", F.concat(joined(3, "/"), F.lit("/"), cut(digits, 1, 3))),
        ("see ", F.concat(joined(4, "-"), F.lit("-"), cut(digits, 2, 2))),
        ("", F.concat(joined(3, ""), cut(digits, 1, 1))),
        ("", F.concat(joined(2, "_"), F.lit("_v"), cut(digits, 1, 2))),
        ("token: ", joined(2, "")),
    ]
    return secret, harmless


def train(findings: DataFrame, words: Sequence[str], trees: int = 30, depth: int = 7) -> SecretModel:
    """Fit a forest on labelled findings (before, value, after, label of 0 or 1)."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)
    usable = findings.where("length(value) > 0").repartition(4)
    if usable.isEmpty():
        return SecretModel(None, words)
    return SecretModel(forest.fit(_features(usable, words).select("features", "label")), words)


def _places(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match of ``pattern`` as a struct of start (from 0), value and match.

    The value is the ``group`` at the match's end. Starts are running sums of the lengths
    of the matches and of what lies between them.
    """

    def started(matches: Column, between: Column) -> Column:
        sizes = F.zip_with(between, matches, lambda b, m: F.length(b) + F.coalesce(F.length(m), F.lit(0)))
        # Sums over 1, 2, 4, ... neighbours: a long text takes n log n steps.
        steps = F.filter(F.array(*(F.lit(2**i) for i in range(30))), lambda step: step < F.size(sizes))
        ends = F.aggregate(
            steps, sizes, lambda sums, step: F.transform(sums, lambda s, i: s + F.coalesce(F.get(sums, i - step), F.lit(0)))
        )
        return F.zip_with(matches, F.slice(ends, 1, F.size(matches)), place)

    def place(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct((end - F.length(value)).alias("start"), value.alias("value"), match.alias("match"))

    # As the variable of a function the text is searched once for each of the two.
    parts = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"), F.split(text, pattern, -1).alias("b")))
    return F.transform(parts, lambda p: started(p["m"], p["b"]))[0]


def find_secrets(docs: DataFrame, model: SecretModel, chance: float = 0.5) -> DataFrame:
    """The credentials in the texts of ``docs``: doc_id, start (from 0), value, probability.

    Every match is judged where it stands. A string that is a credential in one place of a
    document is one in all of them: each place has a row, with the highest probability of
    any. Null and empty texts hold none; repeated rows repeat their findings. Other columns
    are not read.
    """
    if model.forest is None:
        return docs.limit(0).select("doc_id", F.lit(0).alias("start"), F.lit("").alias("value"), F.lit(0.0).alias("probability"))
    # A whole run behind a name matches both patterns.
    assigned = F.filter(
        _places(F.col("text"), ASSIGNED, 1), lambda p: F.regexp_extract(p["match"], f"{RUN}$", 0) != p["value"]
    )
    place = F.explode(F.concat(_places(F.col("text"), RUN), assigned)).alias("place")
    start = F.col("place.start") + 1
    found = docs.select("doc_id", "text", place).select(
        "doc_id",
        "place.value",
        "place.start",
        F.substring("text", F.greatest(F.lit(1), start - CONTEXT), F.least(F.lit(CONTEXT), start - 1)).alias("before"),
        F.substring("text", start + F.length("place.value"), F.lit(CONTEXT)).alias("after"),
    )
    judged = model.forest.transform(_features(found, model.words)).select(
        "doc_id", "start", "value", vector_to_array("probability")[1].alias("probability")
    )
    highest = F.max("probability").over(Window.partitionBy("doc_id", "value"))
    return judged.withColumn("probability", highest).where(F.col("probability") >= chance)


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every occurrence of its own secrets masked; n_chars follows the text."""
    # Longer than any column of the documents, so that it can't be one of them.
    mark = "_" * (1 + max(map(len, docs.columns)))
    doc, held = f"{mark}doc", f"{mark}secrets"
    found = secrets.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("value").alias(held))
    # The longest first: one may be part of another.
    longest = F.array_sort(held, lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(longest, F.col("text"), lambda text, s: F.replace(text, s, F.lit(mask)))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    changed = joined.withColumn("text", F.when(F.col(held).isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        size = F.length("text").cast("long")
        changed = changed.withColumn("n_chars", F.when(F.col(held).isNull(), F.col("n_chars")).otherwise(size))
    return changed.select(docs.columns)
