"""Video platform (platform_id 2): landed search, comment-thread and reply pages as records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.timefmt import strict_timestamp, utc_date
from chatterlake.sources.landing import Landing

YOUTUBE = 2

# Prefix of a video's watch link; the video id follows it.
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="

COMMENT_COLUMNS = [
    "platform_id", "post_id", "id", "parent_id", "depth", "author", "body", "timestamp",
    "score", "seq",
]


def video_items(pages: DataFrame) -> DataFrame:
    """Every item of every search page with its page context; no timestamp check yet.

    Pages whose ``items`` is NULL or empty give no rows. ``position`` is the 1-based place of the
    item in its page.
    """
    return pages.select(
        "request_id", "query", "query_ord", "page", "requested_at",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        F.lit(YOUTUBE).alias("platform_id"),
        F.col("item.id.videoId").alias("post_id"),
        F.col("item.snippet.title").alias("title"),
        F.coalesce(F.col("item.snippet.description"), F.lit("")).alias("body"),
        F.concat(F.lit(WATCH_URL_PREFIX), F.col("item.id.videoId")).alias("url"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        strict_timestamp(F.col("item.snippet.publishedAt")).alias("timestamp"),
        F.lit(0).cast("bigint").alias("score"),
        "query",
        "query_ord",
        "page",
        (F.col("pos") + 1).alias("position"),
        "request_id",
        utc_date(F.col("requested_at")).alias("run_date"),
        "requested_at",
    )


VIDEO_COLUMNS = [
    "platform_id", "post_id", "title", "body", "url", "timestamp", "score", "query",
    "query_ord", "page", "position", "request_id", "run_date",
]


def youtube_videos(landing: Landing) -> DataFrame:
    """One post record per search result item whose publication time parses strictly."""
    items = video_items(landing.records("youtube_search_pages"))
    return items.where(F.col("timestamp").isNotNull()).select(*VIDEO_COLUMNS, "requested_at")


def thread_items(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every thread item of every successful thread page, before choosing the latest landing.

    ``keep`` names further columns of the pages that stay.
    """
    ok = pages.where(F.col("error_reason").isNull())
    return ok.select(
        "video_id", "page", "seq", "requested_at", *keep,
        F.posexplode("items").alias("pos", "item"),
    ).select(
        F.lit(YOUTUBE).alias("platform_id"),
        F.col("video_id").alias("post_id"),
        F.col("item.id").alias("id"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(0).alias("depth"),
        F.col("item.snippet.topLevelComment.snippet.authorDisplayName").alias("author"),
        F.coalesce(F.col("item.snippet.topLevelComment.snippet.textOriginal"), F.lit("")).alias("body"),
        F.col("item.snippet.topLevelComment.snippet.publishedAt").alias("published_at"),
        strict_timestamp(F.col("item.snippet.topLevelComment.snippet.publishedAt")).alias("timestamp"),
        F.coalesce(F.col("item.snippet.topLevelComment.snippet.likeCount"), F.lit(0)).cast("bigint").alias("score"),
        "seq",
        F.coalesce(F.col("item.snippet.totalReplyCount"), F.lit(0)).cast("bigint").alias("reply_total"),
        "page",
        (F.col("pos") + 1).alias("position"),
        "requested_at",
        *keep,
    )


def reply_items(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every reply item of every successful reply page, before choosing the latest landing.

    ``keep`` names further columns of the pages that stay.
    """
    ok = pages.where(F.col("error_reason").isNull())
    return ok.select(
        "video_id", "parent_id", "seq", "requested_at", *keep,
        F.posexplode("items").alias("pos", "item"),
    ).select(
        F.lit(YOUTUBE).alias("platform_id"),
        F.col("video_id").alias("post_id"),
        F.col("item.id").alias("id"),
        "parent_id",
        F.lit(1).alias("depth"),
        F.col("item.snippet.authorDisplayName").alias("author"),
        F.coalesce(F.col("item.snippet.textOriginal"), F.lit("")).alias("body"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        strict_timestamp(F.col("item.snippet.publishedAt")).alias("timestamp"),
        F.coalesce(F.col("item.snippet.likeCount"), F.lit(0)).cast("bigint").alias("score"),
        "seq",
        (F.col("pos") + 1).alias("position"),
        "requested_at",
        *keep,
    )


def latest_item(items: DataFrame, columns: list[str]) -> DataFrame:
    """Per comment id, the item from the row with the highest seq (first position on a tie).

    The reduction is combined map-side, so a thread crawled many times is never gathered in one
    task. All short columns travel together; texts are an aggregate of their own, so that they are
    not read where they are not used.
    """
    newest = F.struct(F.col("seq"), (-F.col("position")).alias("p"))
    short = [c for c in columns if c not in ("id", "body")]
    texts = [F.max_by(c, newest).alias(c) for c in columns if c == "body"]
    latest = items.groupBy("id").agg(F.max_by(F.struct(*short), newest).alias("_short"), *texts)
    return latest.select(*[F.col("_short")[c].alias(c) if c in short else c for c in columns])


THREAD_COLUMNS = COMMENT_COLUMNS + ["reply_total"]


def threads_from_items(items: DataFrame) -> DataFrame:
    # What is the same for every thread needs no reduction.
    same = {"platform_id": F.lit(YOUTUBE), "parent_id": F.lit(None).cast("string"), "depth": F.lit(0)}
    latest = latest_item(items, [c for c in THREAD_COLUMNS if c not in same])
    return latest.where(F.col("timestamp").isNotNull()).withColumns(same).select(*THREAD_COLUMNS)


def replies_from_items(items: DataFrame) -> DataFrame:
    same = {"platform_id": F.lit(YOUTUBE), "depth": F.lit(1)}
    latest = latest_item(items, [c for c in COMMENT_COLUMNS if c not in same])
    return latest.where(F.col("timestamp").isNotNull()).withColumns(same).select(*COMMENT_COLUMNS)


def youtube_threads(landing: Landing) -> DataFrame:
    """Depth-0 comment records, one per thread: its latest landing, strictly timed.

    Exact copies of a page need no separate pass: the latest-item reduction keeps one item per
    thread id anyway, so the page table is never shuffled whole.
    """
    return threads_from_items(thread_items(landing.read("youtube_thread_pages")))


def youtube_replies(landing: Landing) -> DataFrame:
    """Depth-1 comment records whose parent is the thread: latest landing per reply."""
    return replies_from_items(reply_items(landing.read("youtube_reply_pages")))


def union_youtube(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Thread comments followed by their replies, by column name."""
    return threads.select(*COMMENT_COLUMNS).unionByName(replies.select(*COMMENT_COLUMNS))


def replies_for_threads(replies: DataFrame, threads: DataFrame) -> DataFrame:
    """Replies whose thread is kept and reports at least one reply."""
    kept = threads.where(F.col("reply_total") > 0).select(
        F.col("platform_id"), F.col("id").alias("parent_id")
    )
    return replies.join(kept, ["platform_id", "parent_id"], "left_semi")


def skip_failed_videos(pages: DataFrame) -> DataFrame:
    """Thread requests that failed, each landed request once: their videos keep post rows but
    get no comments. Failed pages are filtered before copies are dropped, so only they move."""
    return pages.where(F.col("error_reason").isNotNull()).select(
        "request_id", "video_id", "error_reason", "requested_at"
    ).dropDuplicates(["request_id"])


# Reference SQL (DuckDB): failed thread requests, each landed record once.
SKIP_FAILED_VIDEOS_SQL = """
SELECT DISTINCT request_id, video_id, error_reason, requested_at
FROM youtube_thread_pages WHERE error_reason IS NOT NULL
"""

# Strict publication time in DuckDB: the exact shape, then a real date and time.
_STRICT_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
)

YOUTUBE_VIDEOS_SQL = """
WITH pages AS (SELECT * FROM youtube_search_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
items AS (
  SELECT request_id, query, query_ord, page, requested_at,
         unnest(items) AS item, generate_subscripts(items, 1) AS position
  FROM pages
),
parsed AS (SELECT *, """ + _STRICT_TS_SQL.format(c="item.snippet.publishedAt") + """ AS ts FROM items)
SELECT 2 AS platform_id, item.id.videoId AS post_id, item.snippet.title AS title,
       coalesce(item.snippet.description, '') AS body,
       'https://www.youtube.com/watch?v=' || item.id.videoId AS url, ts AS "timestamp",
       CAST(0 AS BIGINT) AS score, query, query_ord, page, CAST(position AS INTEGER) AS position,
       request_id, CAST(timezone('UTC', requested_at) AS DATE) AS run_date
FROM parsed WHERE ts IS NOT NULL
"""

YOUTUBE_THREADS_SQL = """
WITH pages AS (SELECT * FROM youtube_thread_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
items AS (
  SELECT video_id, seq, unnest(items) AS item, generate_subscripts(items, 1) AS position
  FROM pages WHERE error_reason IS NULL
),
latest AS (
  SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY seq DESC, position) = 1
),
parsed AS (SELECT *, """ + _STRICT_TS_SQL.format(c="item.snippet.topLevelComment.snippet.publishedAt") + """ AS ts FROM latest)
SELECT 2 AS platform_id, video_id AS post_id, item.id AS id, CAST(NULL AS VARCHAR) AS parent_id, 0 AS depth,
       item.snippet.topLevelComment.snippet.authorDisplayName AS author,
       coalesce(item.snippet.topLevelComment.snippet.textOriginal, '') AS body, ts AS "timestamp",
       coalesce(item.snippet.topLevelComment.snippet.likeCount, 0) AS score, seq,
       coalesce(item.snippet.totalReplyCount, 0) AS reply_total
FROM parsed WHERE ts IS NOT NULL
"""

YOUTUBE_REPLIES_SQL = """
WITH pages AS (SELECT * FROM youtube_reply_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
items AS (
  SELECT video_id, parent_id, seq, unnest(items) AS item, generate_subscripts(items, 1) AS position
  FROM pages WHERE error_reason IS NULL
),
latest AS (
  SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY seq DESC, position) = 1
),
parsed AS (SELECT *, """ + _STRICT_TS_SQL.format(c="item.snippet.publishedAt") + """ AS ts FROM latest)
SELECT 2 AS platform_id, video_id AS post_id, item.id AS id, parent_id, 1 AS depth,
       item.snippet.authorDisplayName AS author, coalesce(item.snippet.textOriginal, '') AS body,
       ts AS "timestamp", coalesce(item.snippet.likeCount, 0) AS score, seq
FROM parsed WHERE ts IS NOT NULL
"""

UNION_YOUTUBE_SQL = (
    "SELECT * EXCLUDE (reply_total) FROM (" + YOUTUBE_THREADS_SQL + ") UNION ALL SELECT * FROM ("
    + YOUTUBE_REPLIES_SQL + ")"
)

REPLIES_FOR_THREADS_SQL = (
    "SELECT r.* FROM (" + YOUTUBE_REPLIES_SQL + ") r WHERE r.parent_id IN (SELECT id FROM ("
    + YOUTUBE_THREADS_SQL + ") WHERE reply_total > 0)"
)

FORMAT_TIMESTAMP_SQL = """
WITH raw AS (
  SELECT DISTINCT raw FROM (
    SELECT unnest(items).snippet.publishedAt AS raw FROM youtube_search_pages
    UNION ALL SELECT unnest(items).snippet.topLevelComment.snippet.publishedAt FROM youtube_thread_pages
    UNION ALL SELECT unnest(items).snippet.publishedAt FROM youtube_reply_pages
  ) WHERE raw IS NOT NULL
)
SELECT raw, """ + _STRICT_TS_SQL.format(c="raw") + """ AS ts,
       strftime(""" + _STRICT_TS_SQL.format(c="raw") + """, '%Y-%m-%d %H:%M:%S') AS text
FROM raw
"""
