"""Reply trees of comments: which conversation each comment belongs to, and how deep it lies.

Every comment points to the one it answers. In each round a comment's pointer is replaced by
that of the comment it points to, so pointers double their reach and chains of any length
take few rounds. Comments that have reached the start of their conversation take no further
part. A round in which none arrives leaves only comments that answer each other in a circle:
on a chain that ends, some comment lies at every distance from its start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import materialize

REPLY_PREFIX = "t1_"


def answered_id(parent: str = "parent_id") -> F.Column:
    """The id of the comment that a reply answers; null for an answer to a post."""
    return F.when(F.col(parent).startswith(REPLY_PREFIX), F.substr(parent, F.lit(len(REPLY_PREFIX) + 1)))


def conversation_places(comments: DataFrame) -> DataFrame:
    """(id, root, depth, subreddit, author) of every comment that belongs to a conversation.

    ``root`` is the comment that started it, ``depth`` the number of replies between the two.
    Rows equal in id are copies and count once. Comments in a circle, and replies to them, are
    left out.
    """
    columns = ["id", "parent_id", "subreddit", "author"]
    known = materialize(comments.select(*columns).dropDuplicates(["id"]), "comments")
    ids = known.select(F.col("id").alias("up"))
    pointers = known.select("id", answered_id().alias("up"), "subreddit", "author")
    answers = pointers.join(ids, "up", "left_semi")
    arrived = [
        pointers.join(answers.select("id"), "id", "left_anti").select(
            "id", F.col("id").alias("root"), F.lit(0).alias("depth"), "subreddit", "author"
        )
    ]
    arrived[0] = materialize(arrived[0], "conversations")
    waiting = materialize(answers.withColumn("steps", F.lit(1)), "replies")
    left = waiting.count()
    while left:
        ends = reduce(DataFrame.unionByName, arrived).select(F.col("id").alias("up"), "root", F.col("depth").alias("more"))
        others = waiting.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        targets = ends.unionByName(others, allowMissingColumns=True)
        moved = materialize(
            waiting.join(targets, "up").select(
                "id", "root", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), "subreddit", "author"
            ),
            "replies",
        )
        done = moved.where("root is not null")
        waiting = moved.where("root is null").drop("root")
        before, left = left, waiting.count()
        if left == before:
            break
        arrived.append(done.select("id", "root", F.col("steps").alias("depth"), "subreddit", "author"))
    return reduce(DataFrame.unionByName, arrived)


def conversations(comments: DataFrame) -> DataFrame:
    """(root, subreddit, comments, depth, authors) of every conversation: its size with the
    root, the longest chain of replies below the root, and the distinct non-null authors. The
    subreddit is the root's."""
    return (
        conversation_places(comments)
        .groupBy("root")
        .agg(
            F.max(F.when(F.col("id") == F.col("root"), F.col("subreddit"))).alias("subreddit"),
            F.count(F.lit(1)).alias("comments"),
            F.max("depth").alias("depth"),
            F.countDistinct("author").alias("authors"),
        )
    )
