"""Which posts a run keeps: per-request caps, first-hit deduplication, time windows, term
matching, and the semi-joins that restrict comments to selected posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.text import words
from chatterlake.sources.reddit import POST_COLUMNS, REDDIT, TOP_POSTS_PER_SEARCH_SQL
from chatterlake.sources.youtube import (
    VIDEO_COLUMNS, YOUTUBE, YOUTUBE_REPLIES_SQL, YOUTUBE_THREADS_SQL, YOUTUBE_VIDEOS_SQL,
)

DEDUP_COLUMNS = [
    "platform_id", "post_id", "run_date", "title", "body", "url", "timestamp", "score",
    "subreddit", "keyword", "query", "scope_ord", "query_ord", "rank", "page", "request_id",
]


def top_posts_per_search(posts: DataFrame, k: int = 30) -> DataFrame:
    """The first ``k`` hits of each search request (ranks are unique within a request).

    Duplicate posts inside the first k still use up places. Spark turns the rank filter into a
    per-request group limit, so no request is fully sorted.
    """
    w = Window.partitionBy("request_id").orderBy("rank")
    return posts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def top_videos_per_query(videos: DataFrame, max_results: int = 50, all_pages: bool = False) -> DataFrame:
    """The first page of each video search (or every page), up to ``max_results`` items a page.

    Positions count every item of the page, including those rejected for their timestamp.
    """
    keep = F.col("position") <= max_results
    if not all_pages:
        keep = keep & (F.col("page") == 1)
    return videos.where(keep)


def _search_hits(reddit_hits: DataFrame | None, video_hits: DataFrame | None) -> DataFrame:
    """Both platforms' hits in one shape, with a platform-specific search order (o1, o2, o3)."""
    parts = []
    if reddit_hits is not None:
        parts.append(reddit_hits.select(
            *POST_COLUMNS[:7],
            "subreddit", "keyword", F.lit(None).cast("string").alias("query"),
            "scope_ord", "query_ord", "rank", F.lit(None).cast("int").alias("page"),
            "request_id", "run_date",
            F.col("scope_ord").alias("o1"), F.col("query_ord").alias("o2"), F.col("rank").alias("o3"),
        ))
    if video_hits is not None:
        parts.append(video_hits.select(
            *VIDEO_COLUMNS[:7],
            F.lit(None).cast("string").alias("subreddit"), F.lit(None).cast("string").alias("keyword"),
            "query", F.lit(None).cast("int").alias("scope_ord"), "query_ord",
            F.lit(None).cast("int").alias("rank"), "page", "request_id", "run_date",
            F.col("query_ord").alias("o1"), F.col("page").alias("o2"), F.col("position").alias("o3"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_posts(reddit_hits: DataFrame | None, video_hits: DataFrame | None) -> DataFrame:
    """Per (platform_id, post_id, run_date), the first hit in search order, with all its fields.

    Forum hits are ordered by scope_ord, query_ord, rank, request_id; video hits by query_ord,
    page, position, request_id. ``min_by`` is combined map-side, so a post hit by many searches
    never gathers all its hits in one task.
    """
    hits = _search_hits(reddit_hits, video_hits)
    order = F.struct("o1", "o2", "o3", "request_id")
    fields = [c for c in DEDUP_COLUMNS if c not in ("platform_id", "post_id", "run_date")]
    return (
        hits.groupBy("platform_id", "post_id", "run_date")
        .agg(F.min_by(F.struct(*fields), order).alias("r"))
        .select("platform_id", "post_id", "run_date", *[F.col("r")[c].alias(c) for c in fields])
    )


def stored_posts(deduped: DataFrame) -> DataFrame:
    """The row of the latest run_date per (platform_id, post_id): what post_dim stores."""
    cols = [c for c in deduped.columns if c not in ("platform_id", "post_id")]
    return (
        deduped.groupBy("platform_id", "post_id")
        .agg(F.max_by(F.struct(*cols), F.col("run_date")).alias("r"))
        .select("platform_id", "post_id", *[F.col("r")[c].alias(c) for c in cols])
    )


def select_posts(reddit_posts: DataFrame | None, videos: DataFrame | None, k: int = 30,
                 max_results: int = 50, all_pages: bool = False) -> DataFrame:
    """Caps, then first-hit deduplication, then the latest run date per post."""
    r = top_posts_per_search(reddit_posts, k) if reddit_posts is not None else None
    v = top_videos_per_query(videos, max_results, all_pages) if videos is not None else None
    return stored_posts(dedup_posts(r, v))


def recent_window(ts: F.Column, as_of: dt.datetime, hours: int = 24) -> F.Column:
    """as_of - hours <= ts < as_of."""
    return (ts >= F.lit(as_of - dt.timedelta(hours=hours))) & (ts < F.lit(as_of))


def recent_posts(posts: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Distinct posts created within the 24 hours before ``as_of``; every post when None."""
    out = posts if as_of is None else posts.where(recent_window(F.col("timestamp"), as_of))
    return out.select("post_id", "timestamp").distinct()


def since_midnight(ts: F.Column, as_of: dt.datetime) -> F.Column:
    midnight = dt.datetime.combine(as_of.date(), dt.time(0, 0))
    return (ts >= F.lit(midnight)) & (ts < F.lit(as_of))


def published_today(videos: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Distinct videos published between midnight UTC of as_of's day and as_of."""
    out = videos if as_of is None else videos.where(since_midnight(F.col("timestamp"), as_of))
    return out.select("post_id", "timestamp").distinct()


def comments_for_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments of the selected posts only (a semi-join: no row is added or repeated)."""
    keys = posts.select("platform_id", "post_id").distinct()
    return comments.join(keys, ["platform_id", "post_id"], "left_semi")


def search_posts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Match posts against search terms: same platform and scope, every term word present.

    ``posts`` has (platform_id, post_id, subreddit, title, body); ``terms`` is the search
    specification. Words are lower-cased runs of letters and digits. This is an inverted-index
    join: distinct post words meet term words on (platform_id, word), and a (term, post) pair
    matches when it met every distinct word of the term. A term with no words matches nothing.
    """
    term_words = (
        terms.select(
            "term_id", "platform_id", "scope",
            F.array_distinct(words(F.col("term"))).alias("ws"),
        )
        .where(F.size("ws") > 0)
        .select("term_id", "platform_id", "scope", F.size("ws").alias("n_words"),
                F.explode("ws").alias("word"))
    )
    post_words = posts.select(
        "platform_id", "post_id", "subreddit",
        F.explode(F.array_distinct(F.concat(words(F.col("title")), words(F.col("body"))))).alias("word"),
    )
    met = post_words.join(term_words, ["platform_id", "word"]).where(
        F.col("scope").isNull() | (F.col("scope") == F.col("subreddit"))
    )
    return (
        met.groupBy("term_id", "platform_id", "post_id", "n_words")
        .agg(F.count("*").alias("met"))
        .where(F.col("met") == F.col("n_words"))
        .select("term_id", "platform_id", "post_id")
    )


def latest_post_text(reddit_posts: DataFrame, video_items: DataFrame) -> DataFrame:
    """Distinct posts of both platforms with title, body and subreddit of the latest hit.

    The latest hit is the one requested last (ties: larger request_id).
    """
    r = reddit_posts.select("platform_id", "post_id", "title", "body", "subreddit",
                            "request_id", "requested_at")
    v = video_items.select("platform_id", "post_id", "title", "body",
                           F.lit(None).cast("string").alias("subreddit"), "request_id", "requested_at")
    hits = r.unionByName(v)
    return (
        hits.groupBy("platform_id", "post_id")
        .agg(F.max_by(F.struct("title", "body", "subreddit"),
                      F.struct("requested_at", "request_id")).alias("r"))
        .select("platform_id", "post_id", "r.title", "r.body", "r.subreddit")
    )


__all__ = [
    "REDDIT", "YOUTUBE", "top_posts_per_search", "top_videos_per_query", "dedup_posts",
    "stored_posts", "select_posts", "recent_posts", "published_today", "comments_for_posts",
    "search_posts", "latest_post_text",
]


def top_comments_per_video(thread_pages: DataFrame, reply_pages: DataFrame, threads: DataFrame,
                           replies: DataFrame, thread_items: DataFrame, reply_items: DataFrame,
                           k: int = 100) -> DataFrame:
    """The first ``k`` threads of each video's latest crawl and the first ``k`` replies of each.

    Threads count only from error-free pages of the video's latest crawl date, ordered by page
    and position (a thread repeated in the crawl takes its first place). Replies come from the
    highest-seq error-free reply page of each kept thread, in item order. Output rows are the
    thread and reply records (latest landing per id), as union_youtube lays them out. The
    per-video and per-thread limits are group limits, applied partially before any shuffle.
    """
    ok_threads = thread_pages.where(F.col("error_reason").isNull())
    latest_crawl = ok_threads.groupBy(F.col("video_id").alias("post_id")).agg(
        F.max(F.to_date("requested_at")).alias("crawl")
    )
    in_crawl = thread_items.withColumn("crawl", F.to_date("requested_at")).join(
        latest_crawl, ["post_id", "crawl"], "left_semi"
    )
    places = in_crawl.groupBy("post_id", "id").agg(F.min(F.struct("page", "position")).alias("place"))
    w = Window.partitionBy("post_id").orderBy("place", "id")
    kept_ids = places.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).select("post_id", "id")
    # Records are reduced by id, so they stay where they are if they are also looked up by it alone.
    kept_posts = kept_ids.groupBy("id").agg(F.collect_set("post_id").alias("_posts"))
    kept_threads = threads.join(kept_posts, "id").where(F.array_contains("_posts", F.col("post_id"))).drop("_posts")

    ok_replies = reply_pages.where(F.col("error_reason").isNull())
    latest_page = ok_replies.groupBy("parent_id").agg(F.max("seq").alias("seq"))
    in_page = reply_items.join(latest_page, ["parent_id", "seq"], "left_semi")
    # One place per reply: landed copies of a page repeat its items and must not use up places.
    places_r = in_page.groupBy("parent_id", "id").agg(F.min("position").alias("position"))
    wr = Window.partitionBy("parent_id").orderBy("position", "id")
    first_replies = places_r.withColumn("_n", F.row_number().over(wr)).where(F.col("_n") <= k).select("id", "parent_id")
    first_replies = first_replies.join(
        kept_threads.select(F.col("id").alias("parent_id")), "parent_id", "left_semi"
    )
    kept_replies = replies.join(first_replies.select("id"), "id", "left_semi")
    cols = ["platform_id", "post_id", "id", "parent_id", "depth", "author", "body", "timestamp", "score", "seq"]
    return kept_threads.select(*cols, "reply_total").unionByName(
        kept_replies.select(*cols, F.lit(None).cast("bigint").alias("reply_total"))
    )


# Reference SQL (DuckDB, landed tables registered as views under their names).
TOP_VIDEOS_PER_QUERY_SQL = "SELECT * FROM (" + YOUTUBE_VIDEOS_SQL + ") WHERE page = 1 AND position <= 50"

DEDUP_POSTS_SQL = """
WITH hits AS (
  SELECT platform_id, post_id, run_date, title, body, url, "timestamp", score, subreddit, keyword,
         CAST(NULL AS VARCHAR) AS query, scope_ord, query_ord, rank, CAST(NULL AS INTEGER) AS page,
         request_id, scope_ord AS o1, query_ord AS o2, rank AS o3
  FROM (""" + TOP_POSTS_PER_SEARCH_SQL + """)
  UNION ALL
  SELECT platform_id, post_id, run_date, title, body, url, "timestamp", score, NULL, NULL, query,
         NULL, query_ord, NULL, page, request_id, query_ord, page, position
  FROM (""" + TOP_VIDEOS_PER_QUERY_SQL + """)
)
SELECT * EXCLUDE (o1, o2, o3) FROM hits
QUALIFY row_number() OVER (PARTITION BY platform_id, post_id, run_date ORDER BY o1, o2, o3, request_id) = 1
"""

STORED_POSTS_SQL = (
    "SELECT * FROM (" + DEDUP_POSTS_SQL + ") "
    "QUALIFY row_number() OVER (PARTITION BY platform_id, post_id ORDER BY run_date DESC) = 1"
)

RECENT_POSTS_SQL = """
SELECT DISTINCT post_id, "timestamp" FROM (""" + TOP_POSTS_PER_SEARCH_SQL.replace("<= 30", "<= 2147483647") + """)
WHERE "timestamp" >= TIMESTAMP '2026-03-29 22:00:00' AND "timestamp" < TIMESTAMP '2026-03-30 22:00:00'
"""

PUBLISHED_TODAY_SQL = """
SELECT DISTINCT post_id, "timestamp" FROM (""" + YOUTUBE_VIDEOS_SQL + """)
WHERE "timestamp" >= TIMESTAMP '2026-03-30 00:00:00' AND "timestamp" < TIMESTAMP '2026-03-30 22:00:00'
"""

TOP_COMMENTS_PER_VIDEO_SQL = """
WITH tp AS (SELECT * FROM youtube_thread_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
ok AS (SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS d FROM tp WHERE error_reason IS NULL),
crawl AS (SELECT video_id, max(d) AS d FROM ok GROUP BY video_id),
ti AS (
  SELECT video_id, page, unnest(items).id AS id, generate_subscripts(items, 1) AS position
  FROM ok SEMI JOIN crawl USING (video_id, d)
),
first_place AS (
  SELECT * FROM ti QUALIFY row_number() OVER (PARTITION BY video_id, id ORDER BY page, position) = 1
),
kept_ids AS (
  SELECT video_id, id FROM first_place
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY page, position, id) <= 100
),
kept_threads AS (
  SELECT t.* FROM (""" + YOUTUBE_THREADS_SQL + """) t
  SEMI JOIN kept_ids k ON t.post_id = k.video_id AND t.id = k.id
),
rp AS (SELECT * FROM youtube_reply_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
rok AS (SELECT * FROM rp WHERE error_reason IS NULL),
latest_page AS (SELECT parent_id, max(seq) AS seq FROM rok GROUP BY parent_id),
ri AS (
  SELECT parent_id, unnest(items).id AS id, generate_subscripts(items, 1) AS position
  FROM rok SEMI JOIN latest_page USING (parent_id, seq)
),
first_replies AS (
  SELECT parent_id, id FROM ri
  QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY position, id) <= 100
),
kept_replies AS (
  SELECT r.* FROM (""" + YOUTUBE_REPLIES_SQL + """) r
  SEMI JOIN (SELECT id FROM first_replies SEMI JOIN kept_threads t ON first_replies.parent_id = t.id) f USING (id)
)
SELECT * EXCLUDE (reply_total) FROM kept_threads
UNION ALL SELECT * FROM kept_replies
"""

# The video comments a backfill keeps: capped threads, and capped replies under kept threads
# that report replies.
BACKFILL_VIDEO_COMMENTS_SQL = """
WITH capped AS (""" + TOP_COMMENTS_PER_VIDEO_SQL + """),
threads AS (SELECT t.* FROM capped t WHERE depth = 0),
claims AS (SELECT id, reply_total FROM (""" + YOUTUBE_THREADS_SQL + """))
SELECT * FROM threads
UNION ALL
SELECT r.* FROM capped r
WHERE r.depth = 1 AND r.parent_id IN (
  SELECT t.id FROM threads t JOIN claims c USING (id) WHERE c.reply_total > 0)
"""

SEARCH_POSTS_SQL = """
WITH hits AS (
  SELECT platform_id, post_id, title, body, subreddit, request_id, requested_at FROM (
    SELECT 1 AS platform_id, id AS post_id, title, selftext AS body, subreddit, request_id, requested_at
    FROM reddit_submissions
    UNION ALL
    SELECT 2, v.post_id, v.title, v.body, NULL, v.request_id, p.requested_at
    FROM (""" + YOUTUBE_VIDEOS_SQL + """) v
    JOIN (SELECT DISTINCT request_id, requested_at FROM youtube_search_pages) p USING (request_id)
  )
),
posts AS (
  SELECT * FROM hits
  QUALIFY row_number() OVER (PARTITION BY platform_id, post_id ORDER BY requested_at DESC, request_id DESC) = 1
),
pw AS (
  SELECT platform_id, post_id, subreddit,
         list_concat(regexp_extract_all(lower(coalesce(title, '')), '[\\p{L}\\p{N}]+'),
                     regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{N}]+')) AS ws
  FROM posts
),
tw AS (
  SELECT term_id, platform_id, scope, list_distinct(regexp_extract_all(lower(term), '[\\p{L}\\p{N}]+')) AS ws
  FROM search_terms
)
SELECT tw.term_id, pw.platform_id, pw.post_id
FROM pw JOIN tw ON pw.platform_id = tw.platform_id AND (tw.scope IS NULL OR tw.scope = pw.subreddit)
WHERE len(tw.ws) > 0 AND list_has_all(pw.ws, tw.ws)
"""
