"""Every stage of the pipeline on odd, empty and unlabelled documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size string, lang_pred string, "
    "_secrets string, _doc long, id string, value int"
)
TOKEN = "ghp_" + "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1xY3zA5"  # made up for this test


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    spoken = {"en": "the of and house water light over stone", "de": "der und nicht wasser licht stein haus über"}
    rows = []
    for i in range(80):
        lang = ("en", "de")[i % 2]
        text = " ".join(draw.choice(spoken[lang].split()) for _ in range(60))
        rows.append((text, lang, f"s{i % 3}"))
    rows += [(None, "en", None), ("", None, "s0"), (" \n", "de", "s0"), ("12 34 !?", None, "s1"), ("x" * 200_000, None, "s1")]
    rows += [(rows[0][0], "en", "s0"), (f'key token = "{TOKEN}" the house', "en", "s2")]
    full = [(i, t, lang, s, len(t or ""), "own", "own", "own", i, "own", 7) for i, (t, lang, s) in enumerate(rows)]
    return spark.createDataFrame([*full, full[3], full[3]], SCHEMA)


def columns_kept(found, docs):
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r["size"], r["lang_pred"], r["_secrets"], r["id"], r["value"]) == ("own", "own", "own", "own", 7) for r in rows)
    return rows


def test_stages_keep_columns_and_take_effect(spark, docs, tables):
    stages = dict(corpus_pipeline.STAGES)
    known = columns_kept(stages["language identification"](spark, docs, tables), docs)
    assert {r["doc_id"] for r in known}.isdisjoint({80, 81, 82, 83}) and {r["doc_id"] for r in known} >= set(range(80))
    single = columns_kept(stages["near-duplicates"](spark, docs, tables), docs)
    ids = [r["doc_id"] for r in single]
    assert ids.count(3) == 1 and 0 in ids and 85 not in ids
    masked = columns_kept(stages["secret scan"](spark, docs, tables), docs)
    assert len(masked) == docs.count() and not any(TOKEN in (r["text"] or "") for r in masked)
    mixed = columns_kept(stages["source mixing"](spark, docs, tables), docs)
    assert mixed and all(r["text"].strip() for r in mixed)
    packed = stages["packing"](spark, docs, tables).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_no_documents(spark, docs, tables, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), tables).count() == 0


def test_no_language_without_labels(spark, docs, tables):
    stage = corpus_pipeline.STAGES[0][1]
    assert stage(spark, docs.drop("lang").selectExpr("*", "string(null) lang"), tables).count() == 0
