"""Every job and report as a function of (spark, landing_root) returning a DataFrame.

``landing_root`` is the folder holding the landed tables. Jobs that write the warehouse take its
location from the ``chatterlake.warehouse.dir`` session setting, or else use a fresh folder
under the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.keys import sentiment_id as sentiment_id_of
from chatterlake.functions.keys import user_key as user_key_of
from chatterlake.functions.text import clean_text
from chatterlake.functions.timefmt import (
    day_of_week, epoch_to_timestamp, strict_timestamp, time_id, timestamp_text,
)
from chatterlake.operators import language, polarity, selection, sentiment, threads
from chatterlake.plans import jobs, star
from chatterlake.plans.warehouse import Warehouse
from chatterlake.session import scratch_dir
from chatterlake.sources import json_lines, reddit, youtube
from chatterlake.sources.landing import Landing
from chatterlake.sources.reddit import REDDIT_COMMENTS_SQL
from chatterlake.sources.schemas import LANDING_TIME
from chatterlake.sources.youtube import UNION_YOUTUBE_SQL
from chatterlake.operators.selection import DEDUP_POSTS_SQL

# Default time of the daily filters: the last landing run of the collection period.
DEFAULT_AS_OF = dt.datetime(2026, 3, 30, 22, 0, 0)


def _land(spark: SparkSession, root: str) -> Landing:
    return Landing(spark, root)


def landing_name(landing: str) -> str:
    """A folder name of its own for every landing folder."""
    return hashlib.sha256(landing.rstrip("/").encode()).hexdigest()[:16]


def warehouse_for(spark: SparkSession, purpose: str, landing: str) -> Warehouse:
    """The warehouse of one purpose and landing folder, so that no job sees another one's runs."""
    root = spark.conf.get("chatterlake.warehouse.dir", None)
    return Warehouse(spark, f"{root.rstrip('/')}/{purpose}-{landing_name(landing)}" if root else scratch_dir(spark, f"warehouse-{purpose}"))


# ---- sources ---------------------------------------------------------------------------------

def reddit_posts(spark, root):
    """One post record per landed forum search hit, with its search context."""
    return reddit.reddit_posts(_land(spark, root)).select(*reddit.POST_COLUMNS)


def reddit_comments(spark, root):
    """Flat forum comment records with depth and parent; placeholders and deleted authors out."""
    return threads.reddit_comments(_land(spark, root).read("reddit_comment_nodes"))


def youtube_videos(spark, root):
    """One post record per video search result item with a strictly parsed publication time."""
    return youtube.youtube_videos(_land(spark, root)).select(*youtube.VIDEO_COLUMNS)


def youtube_threads(spark, root):
    """Depth-0 video comments: latest landing per thread."""
    return youtube.youtube_threads(_land(spark, root)).select(*youtube.THREAD_COLUMNS)


def youtube_replies(spark, root):
    """Depth-1 video comments under their thread: latest landing per reply."""
    return youtube.youtube_replies(_land(spark, root)).select(*youtube.COMMENT_COLUMNS)


def union_youtube(spark, root):
    """Thread comments and their replies in one table."""
    land = _land(spark, root)
    return youtube.union_youtube(youtube.youtube_threads(land), youtube.youtube_replies(land))


def comments_of(land: Landing) -> DataFrame:
    """All comments of both platforms, tagged by platform (before any post selection)."""
    forum = threads.reddit_comments(land.read("reddit_comment_nodes"))
    video = youtube.union_youtube(youtube.youtube_threads(land), youtube.youtube_replies(land))
    return forum.select(*youtube.COMMENT_COLUMNS).unionByName(video)


def union_platforms(spark, root):
    """Forum and video comments in one table; a comment is identified by (platform_id, id)."""
    return comments_of(_land(spark, root))


def skip_failed_videos(spark, root):
    """Failed comment-thread requests: their videos keep posts but get no comments."""
    return youtube.skip_failed_videos(_land(spark, root).read("youtube_thread_pages"))


def drop_placeholders(spark, root):
    """Landed comment nodes without 'load more' placeholders (a filter only)."""
    return reddit.drop_placeholders(_land(spark, root).read("reddit_comment_nodes"))


def latest_by_id(spark, root):
    """The latest landing of every comment node id."""
    return reddit.latest_by_id(_land(spark, root).read("reddit_comment_nodes"))


def flatten_comment_tree(spark, root):
    """Depth and unprefixed parent of every comment node reachable from a root."""
    tree = threads.flatten_comment_tree(_land(spark, root).read("reddit_comment_nodes"))
    return tree.select("id", "post_id", "parent_id", "depth", "author_deleted")


def drop_deleted_authors(spark, root):
    """Walked nodes with an author, flagging replies whose parent lost its author."""
    nodes = _land(spark, root).read("reddit_comment_nodes")
    return threads.drop_deleted_authors(threads.flatten_comment_tree(nodes), nodes)


# ---- selection -------------------------------------------------------------------------------

def top_posts_per_search(spark, root, k: int = 30):
    """The first k hits of each forum search request."""
    return selection.top_posts_per_search(reddit.reddit_posts(_land(spark, root)), k).select(*reddit.POST_COLUMNS)


def top_videos_per_query(spark, root, max_results: int = 50, all_pages: bool = False):
    """The first page (50 items) of each video search, or every page when asked."""
    videos = youtube.youtube_videos(_land(spark, root))
    return selection.top_videos_per_query(videos, max_results, all_pages).select(*youtube.VIDEO_COLUMNS)


def dedup_hits(land: Landing, k: int = 30, max_results: int = 50) -> DataFrame:
    r = selection.top_posts_per_search(reddit.reddit_posts(land), k)
    v = selection.top_videos_per_query(youtube.youtube_videos(land), max_results)
    return selection.dedup_posts(r, v)


def dedup_posts(spark, root):
    """Per post and run day, the first hit in search order after the per-request caps."""
    return dedup_hits(_land(spark, root)).select(*selection.DEDUP_COLUMNS)


def recent_posts(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    """Forum posts created in the 24 hours before as_of."""
    return selection.recent_posts(reddit.reddit_posts(_land(spark, root)), as_of)


def published_today(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    """Videos published since midnight UTC of as_of's day, before as_of."""
    return selection.published_today(youtube.youtube_videos(_land(spark, root)), as_of)


def top_comments_per_video(spark, root, k: int = 100):
    """The first k threads of each video's latest crawl and the first k replies of each."""
    land = _land(spark, root)
    tp, rp = land.read("youtube_thread_pages"), land.read("youtube_reply_pages")
    ti, ri = youtube.thread_items(tp), youtube.reply_items(rp)
    out = selection.top_comments_per_video(tp, rp, youtube.threads_from_items(ti), youtube.replies_from_items(ri), ti, ri, k)
    return out.select(*youtube.COMMENT_COLUMNS)


def selected_posts(land: Landing) -> DataFrame:
    """Posts a backfill stores: caps, first hit per run day, latest run day per post."""
    return selection.stored_posts(dedup_hits(land))


def comments_for_posts(spark, root):
    """Comments of the posts selected by the searches only."""
    land = _land(spark, root)
    return selection.comments_for_posts(comments_of(land), dedup_hits(land))


def comments_from_lines(spark, lines_root):
    """Comments of the selected posts, read from responses landed as lines of JSON text."""
    land = json_lines.land_lines(spark, lines_root, scratch_dir(spark, "json-landing"), tuple(LANDING_TIME))
    return selection.comments_for_posts(comments_of(land), dedup_hits(land))


def replies_for_threads(spark, root):
    """Replies whose thread is kept and reports at least one reply."""
    land = _land(spark, root)
    out = youtube.replies_for_threads(youtube.youtube_replies(land), youtube.youtube_threads(land))
    return out.select(*youtube.COMMENT_COLUMNS)


def search_posts(spark, root):
    """Every post or video matched against every search term (scope and all term words)."""
    land = _land(spark, root)
    posts = selection.latest_post_text(reddit.reddit_posts(land), youtube.youtube_videos(land))
    return selection.search_posts(posts, land.read("search_terms"))


# ---- functions as queries --------------------------------------------------------------------

def format_timestamp(spark, root):
    """Every distinct publication-time text, strictly parsed (NULL when malformed)."""
    land = _land(spark, root)
    s = land.read("youtube_search_pages").select(F.explode("items.snippet.publishedAt").alias("raw"))
    t = land.read("youtube_thread_pages").select(
        F.explode("items.snippet.topLevelComment.snippet.publishedAt").alias("raw"))
    r = land.read("youtube_reply_pages").select(F.explode("items.snippet.publishedAt").alias("raw"))
    raw = s.unionByName(t).unionByName(r).where(F.col("raw").isNotNull()).distinct()
    ts = strict_timestamp(F.col("raw"))
    return raw.select("raw", ts.alias("ts"), timestamp_text(ts).alias("text"))


def time_info(spark, root):
    """Time key, weekday and time of every distinct comment creation second."""
    nodes = _land(spark, root).read("reddit_comment_nodes").where(F.col("kind") == "t1")
    ts = nodes.select(epoch_to_timestamp(F.col("created_utc")).alias("timestamp"))
    return star.time_dim(ts)


def user_key(spark, root):
    """A stable 60-bit key per (platform, username)."""
    c = comments_of(_land(spark, root)).where(F.col("author").isNotNull())
    users = c.select("platform_id", F.col("author").alias("username")).distinct()
    return users.select("platform_id", "username", user_key_of(F.col("platform_id"), F.col("username")).alias("user_id"))


def sentiment_id(spark, root):
    """A stable UUID-shaped fact id per comment."""
    c = comments_of(_land(spark, root))
    return c.select("platform_id", "id", sentiment_id_of(F.col("platform_id"), F.col("id")).alias("sentiment_id"))


def platform_dim(spark, root):
    """The platform names used across the warehouse."""
    _land(spark, root)
    return star.platform_dim(spark)


def clean_comments(spark, root):
    """Every comment body with links, quote marks, mentions and extra white space removed."""
    c = comments_of(_land(spark, root))
    return c.select("platform_id", "id", clean_text(F.col("body")).alias("comment_text"))


def parent_context(spark, root):
    """The direct parent's body of every reply found among the comments."""
    c = threads.parent_context(comments_of(_land(spark, root)))
    return c.select("platform_id", "id", "parent_found", F.when(F.col("parent_found"), F.col("parent_body")).alias("parent_body"))


def context_text(spark, root):
    """Each comment's model input: body plus the parent's body as context."""
    c = threads.parent_context(comments_of(_land(spark, root)))
    return c.select("platform_id", "id", threads.context_text("body").alias("model_input"))


def label_language(spark, root):
    """Each comment's language from the identifier trained on the labelled samples."""
    land = _land(spark, root)
    models = jobs.fit_models(land)
    c = comments_of(land)
    return language.label_language(c, models.language, "body").select(
        "platform_id", "id", "language")


def evaluate_language_detection(spark, root):
    """Held-out accuracy of the language identifier, per language."""
    return language.evaluate_language_detection(_land(spark, root).read("language_samples"))


def label_sentiment(spark, root):
    """Sentiment label and confidence of every cleaned comment, parent as context."""
    c = comments_of(_land(spark, root)).withColumn("body", clean_text(F.col("body")))
    return sentiment.label_sentiment(c).select("platform_id", "id", "sentiment", "sentiment_score")


def train_sentiment_model(spark, root, praise: tuple[str, ...] = polarity.PRAISE, complaint: tuple[str, ...] = polarity.COMPLAINT):
    """How much each word of the comments praises or complains, learned from a few known words."""
    return polarity.learn_polarity(clean_comments(spark, root), praise, complaint)


def truncate_tokens(spark, root, max_tokens: int = sentiment.MAX_TOKENS, model=None):
    """The part of each cleaned comment and its context that the sentiment model gets to read.

    Tokens are those of ``model``'s own tokenizer, if it brings one.
    """
    c = comments_of(_land(spark, root)).withColumn("body", clean_text(F.col("body")))
    return sentiment.model_inputs(c, model, max_tokens=max_tokens).select("platform_id", "id", "model_text", "tokens", "truncated")


# ---- star schema -----------------------------------------------------------------------------

def post_dim(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """The post dimension of the selected posts."""
    return star.post_dim(selected_posts(_land(spark, root)), run_ts)


def backfill_labelled(land: Landing, models: jobs.Models | None = None) -> DataFrame:
    """Labelled comments of both backfills: selected posts' comments, cleaned and labelled."""
    models = models or jobs.fit_models(land)
    posts = selected_posts(land)
    forum = jobs.forum_comments(land, posts)
    video = selection.comments_for_posts(jobs.video_comments(land), posts)
    # A parent is of the same platform, so each is labelled where its comments already lie.
    return jobs.label_comments(forum, models).unionByName(jobs.label_comments(video, models))


def selected_comments(land: Landing) -> DataFrame:
    """All comments of the selected posts, without the caps that the backfills apply."""
    return selection.comments_for_posts(comments_of(land), selected_posts(land))


def labelled_comments(land: Landing) -> DataFrame:
    """The selected posts' comments, cleaned and labelled."""
    return jobs.label_comments(selected_comments(land), jobs.fit_models(land))


def comment_dim(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """The comment dimension of the selected, cleaned and labelled comments."""
    return star.comment_dim(labelled_comments(_land(spark, root)), run_ts).drop("tombstone")


def user_dim(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """One row per commenting user per platform among stored comments."""
    return star.user_dim(selected_comments(_land(spark, root)), run_ts)


def time_dim(spark, root):
    """One row per second of every stored post and comment time."""
    land = _land(spark, root)
    times = selected_posts(land).select("timestamp").unionByName(selected_comments(land).select("timestamp"))
    return star.time_dim(times)


def sentiment_fact(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """One fact row per stored comment with its label, confidence and stable id."""
    return star.sentiment_fact(labelled_comments(_land(spark, root)), run_ts).drop("tombstone")


# ---- jobs ------------------------------------------------------------------------------------

def reddit_backfill(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Load every landed forum hit and comment tree into the star schema as one run."""
    return jobs.reddit_backfill(_land(spark, root), warehouse_for(spark, "reddit-backfill", root), run_ts)


def youtube_backfill(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Load every landed video, thread and reply page into the star schema as one run."""
    return jobs.youtube_backfill(_land(spark, root), warehouse_for(spark, "youtube-backfill", root), run_ts)


def reddit_posts_backfill(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Load only the forum posts found by the search specification."""
    return jobs.reddit_posts_backfill(_land(spark, root), warehouse_for(spark, "reddit-posts", root), run_ts)


def load_posts(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Append the selected posts of both platforms to post_dim and time_dim."""
    land = _land(spark, root)
    return jobs.load_posts(warehouse_for(spark, "posts", root), selected_posts(land), run_ts)


def load_comments(spark, root, run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Append the labelled comments of both backfills to the comment tables as one unit."""
    land = _land(spark, root)
    return jobs.load_comments(warehouse_for(spark, "comments", root), backfill_labelled(land), run_ts)


def reddit_daily(spark, root):
    """Replay the daily forum job for every landing day."""
    return jobs.reddit_daily(_land(spark, root), warehouse_for(spark, "reddit-daily", root))


def youtube_daily(spark, root):
    """Replay the daily video job for every landing day."""
    return jobs.youtube_daily(_land(spark, root), warehouse_for(spark, "youtube-daily", root))


def daily_increment(spark, root):
    """Stream the landed tables into the warehouse day by day; return the current star rows."""
    from chatterlake.plans.reports import warehouse_current
    from chatterlake.streaming.increment import run_increment

    land = _land(spark, root)
    wh = warehouse_for(spark, "increment", root)
    run_increment(spark, land, wh)
    return warehouse_current(wh)


# Default window of window_rerun: the last landing day of the collection period.
DEFAULT_WINDOW = (dt.datetime(2026, 3, 30, 0, 0, 0), dt.datetime(2026, 3, 31, 0, 0, 0))


def window_rerun(spark, root, start: dt.datetime = DEFAULT_WINDOW[0], end: dt.datetime = DEFAULT_WINDOW[1],
                 run_ts: dt.datetime = jobs.DEFAULT_RUN_TS):
    """Reprocess the rows landed in [start, end) as one replaceable run; return the current
    star rows of the comments that first landed in the window."""
    from chatterlake.plans.reports import current_star, STAR_COLUMNS
    from chatterlake.streaming.increment import Incremental, comment_landings

    land = _land(spark, root)
    wh = warehouse_for(spark, "window", root)
    Incremental(spark, wh, jobs.fit_models(land)).rerun_window(land, start, end, run_ts)
    first = comment_landings(land).where((F.col("first_landed_at") >= F.lit(start)) & (F.col("first_landed_at") < F.lit(end)))
    star_rows = current_star(wh)
    return star_rows.join(first.select("platform_id", F.col("id").alias("comment_id")),
                          ["platform_id", "comment_id"], "left_semi").select(*STAR_COLUMNS)


# Reference SQL (DuckDB, landed tables registered as views under their names).
UNION_PLATFORMS_SQL = (
    "SELECT * FROM (" + REDDIT_COMMENTS_SQL + ") UNION ALL SELECT * FROM (" + UNION_YOUTUBE_SQL + ")"
)

COMMENTS_FOR_POSTS_SQL = (
    "SELECT c.* FROM (" + UNION_PLATFORMS_SQL + ") c SEMI JOIN (SELECT DISTINCT platform_id, post_id FROM ("
    + DEDUP_POSTS_SQL + ")) s USING (platform_id, post_id)"
)

USER_KEY_SQL = (
    "SELECT DISTINCT platform_id, author AS username, "
    "CAST('0x' || substr(sha256(CAST(platform_id AS VARCHAR) || ':' || author), 1, 15) AS BIGINT) AS user_id "
    "FROM (" + UNION_PLATFORMS_SQL + ") WHERE author IS NOT NULL"
)

SENTIMENT_ID_SQL = """
SELECT platform_id, id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
       || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS sentiment_id
FROM (SELECT platform_id, id, md5(CAST(platform_id AS VARCHAR) || ':' || id) AS h
      FROM (""" + UNION_PLATFORMS_SQL + """))
"""

# The cleaning rules in DuckDB's dialect (RE2 classes, 'g' flag, \1 back-references).
_W = r"\p{L}\p{N}_"
_S = r"\t-\r\x{1C}-\x{20}\x{85}\p{Z}"
_CLEAN_STEPS = [
    (r"\[([^\]]+)\]\(https?://[^" + _S + r"]+\)", r"\1"),
    (r"https?://[^" + _S + r"]+", ""),
    (r"\\?>[" + _S + r"]*", ""),
    (r"u/[" + _W + r"]+", ""),
    (r"[\x{200B}-\x{200D}\x{2060}]", ""),
    (r"@[" + _W + r"]+", ""),
    (r"[" + _S + r"]+", " "),
]


def _clean_sql(col: str) -> str:
    out = f"coalesce({col}, '')"
    for pattern, repl in _CLEAN_STEPS:
        out = f"regexp_replace({out}, '{pattern}', '{repl}', 'g')"
    return f"trim({out})"


CLEAN_COMMENTS_SQL = (
    "SELECT platform_id, id, " + _clean_sql("body") + " AS comment_text FROM (" + UNION_PLATFORMS_SQL + ")"
)

PARENT_CONTEXT_SQL = """
WITH c AS (""" + UNION_PLATFORMS_SQL + """)
SELECT c.platform_id, c.id, p.id IS NOT NULL AS parent_found, coalesce(p.body, CASE WHEN p.id IS NOT NULL THEN '' END) AS parent_body
FROM c LEFT JOIN c AS p ON c.platform_id = p.platform_id AND c.parent_id = p.id AND c.depth >= 1
"""

CONTEXT_TEXT_SQL = """
WITH c AS (""" + UNION_PLATFORMS_SQL + """)
SELECT c.platform_id, c.id,
       CASE WHEN p.id IS NOT NULL THEN coalesce(c.body, '') || ' [CONTEXT: ' || coalesce(p.body, '') || ']'
            ELSE coalesce(c.body, '') END AS model_input
FROM c LEFT JOIN c AS p ON c.platform_id = p.platform_id AND c.parent_id = p.id AND c.depth >= 1
"""

STREAM_POST_COMMENT_COUNTS_SQL = """
WITH c AS (""" + UNION_PLATFORMS_SQL + """),
l AS (
  SELECT 1 AS platform_id, id, max(timezone('UTC', landed_at)) AS t FROM reddit_comment_nodes GROUP BY id
  UNION ALL
  SELECT 2, id, max(t) FROM (
    SELECT unnest(items).id AS id, timezone('UTC', requested_at) AS t FROM youtube_thread_pages
    UNION ALL SELECT unnest(items).id, timezone('UTC', requested_at) FROM youtube_reply_pages
  ) GROUP BY id
)
SELECT c.platform_id, c.post_id, count(*) AS comments, max(l.t) AS last_landed_at
FROM c LEFT JOIN l USING (platform_id, id) GROUP BY c.platform_id, c.post_id
"""
