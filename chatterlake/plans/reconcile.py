"""Comparison of a stored warehouse with every comment that ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.selection import comments_for_posts
from chatterlake.operators.threads import flatten_comment_tree, reddit_comments
from chatterlake.plans.jobs import video_comments
from chatterlake.sources import youtube as yt
from chatterlake.sources.landing import Landing
from chatterlake.sources.reddit import REDDIT, latest_by_id

KEY = ["platform_id", "id"]


def landed_comments(land: Landing, tree: DataFrame) -> DataFrame:
    """(platform_id, id, post_id, flaw): every landed comment with the post of its latest landing.

    ``flaw`` is what keeps the comment out of every comment table, if anything does.
    """
    forum = latest_by_id(land.read("reddit_comment_nodes")).where("kind = 't1'").join(
        tree.select("id", F.lit(True).alias("reachable")), "id", "left").select(
        F.lit(REDDIT).alias("platform_id"), "id", "post_id",
        F.when(F.col("reachable").isNull(), "unreachable").when(F.col("author").isNull(), "author_deleted").alias("flaw"))
    columns = [*KEY, "post_id", "seq", "timestamp"]
    threads = yt.latest_item(yt.thread_items(land.read("youtube_thread_pages")), columns)
    replies = yt.latest_item(yt.reply_items(land.read("youtube_reply_pages")), columns)
    video = threads.unionByName(replies).where("id IS NOT NULL").groupBy(*KEY).agg(
        F.max_by("post_id", "seq").alias("post_id"), F.when(F.max("timestamp").isNull(), "bad_timestamp").alias("flaw"))
    return forum.unionByName(video)


def reconcile(land: Landing, posts: DataFrame, stored: DataFrame) -> DataFrame:
    """(platform_id, comment_id, stored, reason) for every landed comment.

    ``posts`` are the selected posts and ``stored`` the comments (platform_id, comment_id) of the
    warehouse. ``reason`` says why a comment must not be stored and is null if it must be, so in a
    sound warehouse ``stored`` is true exactly where ``reason`` is null.
    """
    nodes = land.read("reddit_comment_nodes")
    tree = flatten_comment_tree(nodes)
    columns = [*KEY, "post_id"]
    due = comments_for_posts(reddit_comments(nodes, tree).select(columns).unionByName(video_comments(land).select(columns)), posts)
    chosen = posts.select("platform_id", "post_id").distinct().withColumn("chosen", F.lit(True))
    found = stored.select("platform_id", F.col("comment_id").alias("id")).distinct().withColumn("stored", F.lit(True))
    reason = F.when(F.col("due"), None).when(F.col("chosen").isNull(), "post_not_selected").otherwise(F.coalesce("flaw", F.lit("not_kept")))
    return (landed_comments(land, tree).join(chosen, ["platform_id", "post_id"], "left")
            .join(due.select(*KEY, F.lit(True).alias("due")), KEY, "left").join(found, KEY, "left")
            .select("platform_id", F.col("id").alias("comment_id"), F.coalesce("stored", F.lit(False)).alias("stored"), reason.alias("reason")))
