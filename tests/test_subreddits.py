"""Keywords and shared authors of subreddits on small made-up comments."""

import math

from corvid.operators import subreddits


def test_keywords_are_words_more_frequent_than_elsewhere(spark):
    rows = [("a", "cat cat the"), ("a", "The dog"), ("b", "the the fish"), ("c", None), ("c", "...")]
    df = spark.createDataFrame(rows, "subreddit string, body string")
    found = {(r["subreddit"], r["word"]): (r["rank"], r["score"]) for r in subreddits.keywords(df).collect()}
    assert set(found) == {("a", "cat"), ("a", "dog"), ("b", "the"), ("b", "fish")}
    assert found["a", "cat"][0] == 1 and math.isclose(found["a", "cat"][1], 4 * math.log(8 / 5))
    assert len(subreddits.keywords(df, k=1).collect()) == 2
    # One subreddit has no others to be set apart from.
    assert subreddits.keywords(df.where("subreddit = 'a'")).count() == 0
    assert subreddits.keywords(df.limit(0)).count() == 0


def test_authors_who_write_everywhere_are_met_in_blocks(spark):
    names = [f"s{i:02d}" for i in range(30)]
    rows = [(n, "everywhere") for n in names] * 2 + [("s00", "x"), ("s01", "x"), ("s01", "[deleted]"), ("s02", "[deleted]"), ("s03", None)]
    df = spark.createDataFrame(rows, "subreddit string, author string")
    for per_task in (4, 200):
        found = {(r["subreddit_a"], r["subreddit_b"]): r for r in subreddits.author_overlap(df, per_task).collect()}
        assert set(found) == {(a, b) for a in names for b in names if a < b}
        assert found["s00", "s01"]["shared"] == 2 and found["s00", "s01"]["similarity"] == 1
        assert tuple(found["s00", "s02"])[2:] == (1, 2, 1, 0.5)
