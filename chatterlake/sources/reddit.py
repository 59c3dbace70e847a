"""Forum platform (platform_id 1): landed search hits and comment-tree nodes as records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.timefmt import epoch_to_timestamp, utc_date
from chatterlake.sources.landing import Landing

REDDIT = 1

POST_COLUMNS = [
    "platform_id", "post_id", "title", "body", "url", "timestamp", "score", "subreddit",
    "keyword", "scope_ord", "query_ord", "rank", "request_id", "run_date",
]

NODE_COLUMNS = [
    "id", "parent_id", "author", "body", "created_utc", "score", "post_id", "kind", "seq",
    "landed_at",
]


def posts_from_hits(hits: DataFrame) -> DataFrame:
    """Map landed search hits to post records carrying their search context."""
    return hits.select(
        F.lit(REDDIT).alias("platform_id"),
        F.col("id").alias("post_id"),
        "title",
        F.col("selftext").alias("body"),
        "url",
        epoch_to_timestamp(F.col("created_utc")).alias("timestamp"),
        "score",
        "subreddit",
        "keyword",
        "scope_ord",
        "query_ord",
        "rank",
        "request_id",
        utc_date(F.col("requested_at")).alias("run_date"),
        "requested_at",
    )


def reddit_posts(landing: Landing) -> DataFrame:
    """One post record per landed search hit (copies of a hit count once)."""
    return posts_from_hits(landing.records("reddit_submissions"))


def drop_placeholders(nodes: DataFrame) -> DataFrame:
    """Remove 'load more' placeholder nodes; a filter only, so repeated rows stay repeated."""
    return nodes.where(F.col("kind") != "more")


def latest_by_id(nodes: DataFrame) -> DataFrame:
    """The landed row with the highest ``seq`` of each node id.

    ``max_by`` is combined map-side, so each id is shuffled once per input partition whatever
    the number of re-landings. All short columns travel together with one ``seq``. Texts are an
    aggregate of their own, so that Spark neither reads nor shuffles them for callers that leave
    them out.
    """
    short = [c for c in nodes.columns if c not in ("id", "body")]
    texts = [F.max_by(c, "seq").alias(c) for c in nodes.columns if c == "body"]
    latest = nodes.groupBy("id").agg(F.max_by(F.struct(*short), "seq").alias("_short"), *texts)
    return latest.select(*[F.col("_short")[c].alias(c) if c in short else c for c in nodes.columns])


def current_nodes(nodes: DataFrame) -> DataFrame:
    """Current (highest seq) comment nodes, placeholders removed."""
    return drop_placeholders(latest_by_id(nodes))


# Reference SQL (DuckDB, landed tables registered as views under their names).
REDDIT_POSTS_SQL = """
SELECT 1 AS platform_id, id AS post_id, title, selftext AS body, url,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS "timestamp", score,
       subreddit, keyword, scope_ord, query_ord, rank, request_id,
       CAST(timezone('UTC', requested_at) AS DATE) AS run_date
FROM reddit_submissions
QUALIFY row_number() OVER (PARTITION BY request_id, rank) = 1
"""

TOP_POSTS_PER_SEARCH_SQL = """
SELECT * FROM (""" + REDDIT_POSTS_SQL + """)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) <= 30
"""

LATEST_BY_ID_SQL = """
SELECT * FROM reddit_comment_nodes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

DROP_PLACEHOLDERS_SQL = """
SELECT * FROM reddit_comment_nodes WHERE kind <> 'more'
"""

# Forum comment records: the walk from the roots over current non-placeholder nodes.
REDDIT_COMMENTS_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM reddit_comment_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
n AS (SELECT * FROM cur WHERE kind <> 'more'),
walk(id, post_id, parent, depth) AS (
  SELECT id, post_id, CAST(NULL AS VARCHAR), 0 FROM n WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, c.post_id, w.id, w.depth + 1
  FROM n c JOIN walk w ON c.post_id = w.post_id AND c.parent_id = 't1_' || w.id
)
SELECT 1 AS platform_id, n.post_id, n.id, w.parent AS parent_id, w.depth, n.author, n.body,
       make_timestamp(CAST(floor(n.created_utc) AS BIGINT) * 1000000) AS "timestamp", n.score, n.seq
FROM n JOIN walk w ON n.id = w.id
WHERE n.author IS NOT NULL
"""

TIME_INFO_SQL = """
SELECT DISTINCT CAST(floor(created_utc) AS BIGINT) AS time_id,
       dayname(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS day_of_week,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS "time"
FROM reddit_comment_nodes WHERE kind = 't1' AND created_utc IS NOT NULL AND NOT isnan(created_utc)
"""
