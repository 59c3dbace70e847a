"""Builders of the six warehouse tables from selected posts and labelled comments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlake.functions.keys import sentiment_id, user_key
from chatterlake.functions.timefmt import day_of_week, time_id
from chatterlake.operators.selection import STORED_POSTS_SQL
from chatterlake.sources.reddit import REDDIT_COMMENTS_SQL
from chatterlake.sources.youtube import UNION_YOUTUBE_SQL

# Platform ids used across the warehouse and their names.
PLATFORMS = [(1, "reddit"), (2, "youtube")]

POST_DIM = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("engagement_score", T.LongType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("version", T.TimestampType()),
])
COMMENT_DIM = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("parent_comment_id", T.StringType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("engagement_score", T.LongType()),
    T.StructField("comment_depth", T.IntegerType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("tombstone", T.BooleanType()),
])
USER_DIM = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("version", T.TimestampType()),
])
TIME_DIM = T.StructType([
    T.StructField("time_id", T.LongType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("time", T.TimestampType()),
])
SENTIMENT_FACT = T.StructType([
    T.StructField("sentiment_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("time_id", T.LongType()),
    T.StructField("sentiment_score", T.FloatType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("tombstone", T.BooleanType()),
])
PLATFORM_DIM = T.StructType([
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("platform_name", T.StringType()),
])

# Quarantined landed records (failed responses, malformed times), stored apart from the star.
REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS = {
    "post_dim": POST_DIM, "comment_dim": COMMENT_DIM, "user_dim": USER_DIM,
    "time_dim": TIME_DIM, "sentiment_fact": SENTIMENT_FACT, "platform_dim": PLATFORM_DIM,
    "rejects": REJECTS,
}
KEYS = {
    "post_dim": ["platform_id", "post_id"],
    "comment_dim": ["platform_id", "comment_id"],
    "user_dim": ["user_id"],
    "time_dim": ["time_id"],
    "sentiment_fact": ["sentiment_id"],
    "platform_dim": ["platform_id"],
    "rejects": ["source", "record_id", "reason"],
}

POST_DIM_COLUMNS = [f.name for f in POST_DIM.fields]
COMMENT_DIM_COLUMNS = [f.name for f in COMMENT_DIM.fields if f.name != "tombstone"]
FACT_COLUMNS = [f.name for f in SENTIMENT_FACT.fields if f.name != "tombstone"]


def _version(run_ts) -> F.Column:
    """The run version: a fixed time, or a Column when one write holds several runs."""
    return run_ts.cast("timestamp") if isinstance(run_ts, F.Column) else F.lit(run_ts).cast("timestamp")


def post_dim(posts: DataFrame, run_ts, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored post: body -> description, score -> engagement_score, time key."""
    return posts.select(
        "post_id",
        F.col("platform_id").cast("int").alias("platform_id"),
        "title",
        F.col("body").alias("description"),
        "url",
        F.col("score").cast("bigint").alias("engagement_score"),
        time_id(F.col("timestamp")).alias("time_id"),
        _version(run_ts).alias("version"),
        *carry,
    )


def comment_dim(labelled: DataFrame, run_ts, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored comment, text as cleaned, language as labelled."""
    return labelled.select(
        F.col("id").alias("comment_id"),
        "post_id",
        F.col("platform_id").cast("int").alias("platform_id"),
        user_key(F.col("platform_id"), F.col("author")).alias("user_id"),
        F.col("author").alias("username"),
        F.col("parent_id").alias("parent_comment_id"),
        "comment_text",
        "language",
        F.col("score").cast("bigint").alias("engagement_score"),
        F.col("depth").cast("int").alias("comment_depth"),
        time_id(F.col("timestamp")).alias("time_id"),
        _version(run_ts).alias("version"),
        F.lit(False).alias("tombstone"),
        *carry,
    )


def user_dim(comments: DataFrame, run_ts, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (platform_id, author) with an author; names compared exactly."""
    users = comments.where(F.col("author").isNotNull()).select(
        "platform_id", "author", _version(run_ts).alias("version"), *carry
    ).distinct()
    return users.select(
        user_key(F.col("platform_id"), F.col("author")).alias("user_id"),
        F.col("author").alias("username"),
        F.col("platform_id").cast("int").alias("platform_id"),
        "version",
        *carry,
    )


def time_dim(timestamps: DataFrame, column: str = "timestamp", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct second among the given timestamps (NULLs give nothing)."""
    ts = timestamps.select(F.col(column).alias("time"), *carry).where(F.col("time").isNotNull()).distinct()
    return ts.select(
        time_id(F.col("time")).alias("time_id"), day_of_week(F.col("time")).alias("day_of_week"), "time", *carry
    )


def sentiment_fact(labelled: DataFrame, run_ts, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per labelled comment with a stable id; the score is stored as FLOAT."""
    return labelled.select(
        sentiment_id(F.col("platform_id"), F.col("id")).alias("sentiment_id"),
        F.col("id").alias("comment_id"),
        F.col("platform_id").cast("int").alias("platform_id"),
        time_id(F.col("timestamp")).alias("time_id"),
        F.col("sentiment_score").cast("float").alias("sentiment_score"),
        F.col("sentiment").alias("sentiment_label"),
        _version(run_ts).alias("version"),
        F.lit(False).alias("tombstone"),
        *carry,
    )


def platform_dim(spark: SparkSession, run_ids: list[str] | None = None) -> DataFrame:
    """The platform names: (1, 'reddit') and (2, 'youtube'), once per run when runs are given."""
    if run_ids is None:
        return spark.createDataFrame(PLATFORMS, PLATFORM_DIM)
    rows = [(pid, name, r) for r in run_ids for pid, name in PLATFORMS]
    return spark.createDataFrame(rows, "platform_id int, platform_name string, run_id string")


# Reference SQL (DuckDB): the platform names.
PLATFORM_DIM_SQL = """
SELECT * FROM (VALUES (1, 'reddit'), (2, 'youtube')) AS t(platform_id, platform_name)
"""


# Reference SQL (DuckDB): dimensions that do not depend on a model. The run version is the
# library's default run time.
POST_DIM_SQL = """
SELECT post_id, platform_id, title, body AS description, url, score AS engagement_score,
       CAST(epoch("timestamp") AS BIGINT) AS time_id, TIMESTAMP '2026-03-31 00:00:00' AS version
FROM (""" + STORED_POSTS_SQL + """)
"""

# All comments of the stored posts.
STORED_COMMENTS_SQL = """
SELECT c.* FROM (
  SELECT * FROM (""" + REDDIT_COMMENTS_SQL + """)
  UNION ALL SELECT * FROM (""" + UNION_YOUTUBE_SQL + """)
) c SEMI JOIN (""" + STORED_POSTS_SQL + """) p USING (platform_id, post_id)
"""

USER_DIM_SQL = """
SELECT DISTINCT CAST('0x' || substr(sha256(CAST(platform_id AS VARCHAR) || ':' || author), 1, 15) AS BIGINT) AS user_id,
       author AS username, platform_id, TIMESTAMP '2026-03-31 00:00:00' AS version
FROM (""" + STORED_COMMENTS_SQL + """) WHERE author IS NOT NULL
"""

TIME_DIM_SQL = """
SELECT DISTINCT CAST(epoch(t) AS BIGINT) AS time_id, dayname(t) AS day_of_week, t AS "time"
FROM (SELECT "timestamp" AS t FROM (""" + STORED_POSTS_SQL + """)
      UNION ALL SELECT "timestamp" FROM (""" + STORED_COMMENTS_SQL + """))
WHERE t IS NOT NULL
"""

# Posts-only load: forum hits whose (subreddit, keyword) is exactly a platform-1 (scope, term).
REDDIT_POSTS_BACKFILL_SQL = "SELECT * FROM (" + POST_DIM_SQL.replace(
    "FROM reddit_submissions", "FROM reddit_submissions SEMI JOIN "
    "(SELECT scope AS subreddit, term AS keyword FROM search_terms WHERE platform_id = 1) s "
    "USING (subreddit, keyword)"
) + ") WHERE platform_id = 1"
