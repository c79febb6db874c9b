"""The manifest against a plain version of the tree."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corvid.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, key string, node long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The top of the tree, and the siblings of every leaf in one string."""
    siblings, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    siblings[i] += "".join(nodes[j] for j in run if j != k)
        nodes, under = [digest("".join(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], siblings


def plain_manifest(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        groups[s].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
        trees[s] = plain_tree([plain_leaf(r) for r in groups[s]])
    root, above = plain_tree([trees[s][0] for s in order])
    return sorted(
        (plain_leaf(r), trees[s][0], root, below + up)
        for s, up in zip(order, above) for r, below in zip(groups[s], trees[s][1])
    )


def rows_of(sizes):
    return [(i * 7 % 5003, s, None if i % 3 else "ü", i, None if i % 5 == 1 else "" if i % 5 == 2 else f"T{i}é", "k", 0)
            for s, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17}, {"a": 256}, {"a": 257}, {None: 4100, "": 1, "b": 273},
    {f"s{i}": 1 + i % 3 for i in range(300)},
], ids=lambda s: f"{len(s)}-{sum(s.values())}")
def test_manifest_equals_plain_tree(spark, sizes):
    docs = spark.createDataFrame(rows_of(sizes), SCHEMA).repartition(3)
    made = merkle.manifest(docs).select("leaf", "subroot", "root", merkle.proof().alias("proof"), merkle.folded_root("leaf").alias("f"))
    found = made.collect()
    assert sorted(tuple(r)[:4] for r in found) == plain_manifest([r.asDict() for r in docs.collect()])
    assert all(r.f == r.root for r in found)


def test_changed_documents_lead_to_another_root(spark):
    docs = spark.createDataFrame(rows_of({"a": 40, "b": 3}), SCHEMA)
    received = docs.withColumn("received", F.when(F.col("doc_id") == 14, F.lit("other")).otherwise(F.col("text")))
    found = merkle.manifest(received, received_leaf=merkle.leaf("received"))
    wrong = found.where(merkle.folded_root("received_leaf") != F.col("root")).select("doc_id").collect()
    assert {r.doc_id for r in wrong} == {14}


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = rows_of({"a": 3})
    docs = spark.createDataFrame([*rows, rows[0], (None, "a", None, None, None, None, None)], SCHEMA)
    found = merkle.manifest(docs).select("leaf", "subroot", "root", merkle.proof()).collect()
    assert sorted(map(tuple, found)) == plain_manifest([r.asDict() for r in docs.collect()])
    assert merkle.manifest(docs.limit(0)).count() == 0
