"""Declared schemas of the landed tables. Nothing is inferred at read time."""

from pyspark.sql import types as T

_COMMENT_SNIPPET = T.StructType([
    T.StructField("textOriginal", T.StringType()),
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("likeCount", T.LongType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("platform_id", T.IntegerType()),
    T.StructField("scope", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("scope_ord", T.IntegerType()),
    T.StructField("query_ord", T.IntegerType()),
])

REDDIT_SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("scope_ord", T.IntegerType()),
    T.StructField("query_ord", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

REDDIT_COMMENT_NODES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

YOUTUBE_SEARCH_PAGES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StructType([T.StructField("videoId", T.StringType())])),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("publishedAt", T.StringType()),
        ])),
    ]))),
    T.StructField("nextPageToken", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_ord", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

YOUTUBE_THREAD_PAGES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("totalReplyCount", T.LongType()),
            T.StructField("topLevelComment", T.StructType([
                T.StructField("snippet", _COMMENT_SNIPPET),
            ])),
        ])),
    ]))),
    T.StructField("error_reason", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

YOUTUBE_REPLY_PAGES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", _COMMENT_SNIPPET),
    ]))),
    T.StructField("error_reason", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

LANGUAGE_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
])

LANDED = {
    "search_terms": SEARCH_TERMS,
    "reddit_submissions": REDDIT_SUBMISSIONS,
    "reddit_comment_nodes": REDDIT_COMMENT_NODES,
    "youtube_search_pages": YOUTUBE_SEARCH_PAGES,
    "youtube_thread_pages": YOUTUBE_THREAD_PAGES,
    "youtube_reply_pages": YOUTUBE_REPLY_PAGES,
    "language_samples": LANGUAGE_SAMPLES,
}

# Column holding the landing time of each landed table (the order in which rows arrived).
LANDING_TIME = {
    "reddit_submissions": "requested_at",
    "reddit_comment_nodes": "landed_at",
    "youtube_search_pages": "requested_at",
    "youtube_thread_pages": "requested_at",
    "youtube_reply_pages": "requested_at",
}

# Columns whose equality marks two landed rows as copies of one landed record.
COPY_KEY = {
    "reddit_submissions": ["request_id", "rank"],
    "reddit_comment_nodes": ["seq"],
    "youtube_search_pages": ["request_id"],
    "youtube_thread_pages": ["request_id"],
    "youtube_reply_pages": ["request_id"],
}
