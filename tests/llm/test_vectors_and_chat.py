"""Nearest neighbours against brute force; chat formatting as an exact round trip."""

import numpy as np
from pyspark.sql import functions as F

from corvid.llm import chat, neighbours


def test_nearest_finds_nine_in_ten(spark, tables):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect()}
    hits = total = 0
    for query in {r.query_id for r in found}:
        far = sorted((np.sqrt(((v - rows[query]) ** 2).sum()), i) for i, v in rows.items() if i != query)[:10]
        mine = [r for r in found if r.query_id == query]
        hits += len({r.vec_id for r in mine} & {i for _, i in far})
        total += len(far)
        assert sorted(r.rank for r in mine) == list(range(1, len(mine) + 1))
    assert hits >= 0.9 * total


def test_vectors_of_any_length_and_outliers_find_all_neighbours(spark):
    draw = np.random.default_rng(4)
    points = draw.standard_normal((400, 16)) * 50 + 1000
    points[:5] += 10_000 * draw.standard_normal((5, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id < 40")).collect()
    hits = 0
    for query in range(40):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        far[query] = np.inf
        mine = {r.vec_id for r in found if r.query_id == query}
        assert len(mine) == 10
        hits += len(mine & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 400
    few = neighbours.nearest(vectors.where("vec_id < 8"), vectors.where("vec_id < 8"))
    assert few.count() == 8 * 7


def test_unusable_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    rows = [(i, [1.0, 2.0]) for i in range(30)]
    rows += [(50, None), (51, []), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id in (5, 50, 52, 55)")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(5, i, 0.0) for i in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold control strings, escapes and odd values.
    said = [
        [("user", "hi"), ("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\|end|> <|end|> <\\/s>")],
        [("assistant", "a"), ("assistant", ""), ("assistant", "b<|next|>"), ("<|text|>", "|end|>")],
        [(None, None)],
    ]
    rows = [(c, t, *turn, "x") for c, turns in enumerate(said) for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    done = chat.format_conversations(turns.repartition(3)).select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    for row in done.collect():
        turns = [(r or "", t or "") for r, t in said[row.conv_id]]
        assert [(t.role, t.text) for t in row.turns] == turns
        assert row.learned == "".join(t for r, t in turns if r == "assistant")
        assert row.formatted.count(chat.END) == len([i for i, t in enumerate(turns) if not i or turns[i - 1][0] != t[0]])
