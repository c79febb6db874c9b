"""Replies matched to the comments they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.threads import answered_id


def reply_times(comments: DataFrame) -> DataFrame:
    """(id, parent, subreddit, seconds) of every reply to a comment in ``comments``.

    ``seconds`` is the time from the answered comment to the reply, and may be negative. Rows
    equal in id are copies and count once. ``comments`` may be a stream: both sides of the
    match are then kept for good, so a reply finds its comment whichever comes first and
    however late, and the ids seen so far are kept to drop copies from later batches.
    """
    written = F.col("created_utc").try_cast("bigint")
    once = comments.select("id", "parent_id", "subreddit", written.alias("written")).dropDuplicates(["id"])
    answered = once.select(F.col("id").alias("parent"), F.col("written").alias("asked"))
    replies = once.select("id", answered_id().alias("parent"), "subreddit", "written").where("parent is not null")
    return replies.join(answered, "parent").select(
        "id", "parent", "subreddit", (F.col("written") - F.col("asked")).alias("seconds")
    )
