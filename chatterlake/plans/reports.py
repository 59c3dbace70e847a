"""Analytic reports over the loaded star schema and the comment tables.

Reports are plain aggregations: Spark combines them map-side before the shuffle, so a hot key
(the megathread, a bot account) costs one partial row per input partition, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.keys import user_key
from chatterlake.functions.timefmt import day_of_week, epoch_to_timestamp
from chatterlake.operators.threads import flatten_comment_tree, parent_context
from chatterlake.plans.warehouse import Warehouse
from chatterlake.catalog import UNION_PLATFORMS_SQL, _clean_sql
from chatterlake.operators.threads import FLATTEN_COMMENT_TREE_SQL
from chatterlake.operators.selection import DEDUP_POSTS_SQL, STORED_POSTS_SQL
from chatterlake.sources.reddit import REDDIT_POSTS_SQL, current_nodes, latest_by_id
from chatterlake.sources.youtube import (
    YOUTUBE_REPLIES_SQL, YOUTUBE_THREADS_SQL, YOUTUBE_VIDEOS_SQL,
)

LABELS = ["negative", "neutral", "positive", "unknown"]
STAR_COLUMNS = [
    "platform_id", "comment_id", "post_id", "username", "post_title", "day_of_week",
    "platform_name", "comment_text", "sentiment_label", "sentiment_score",
]


def current_star(wh: Warehouse, *columns: str) -> DataFrame:
    """One row per current fact joined to its comment, post, time, platform and user.

    Every dimension is reduced to one row per key first and joined with a left join, so the
    join never multiplies or loses fact rows. Where ``columns`` are named, dimensions that have
    none of them are left out. The platform table (one row per platform) is broadcast; the others
    are joined on their keys, and the texts last, so that they move once.
    """
    wanted = set(columns) | ({"post_id"} if "post_title" in columns else set()) | ({"user_id"} if "username" in columns else set())
    if columns and wanted & {"day_of_week", "time"}:
        wanted.add("time_id")
    dimensions = [
        ("comment_dim", ["platform_id", "comment_id"], ["post_id", "user_id", "language", "parent_comment_id", "comment_depth"]),
        ("post_dim", ["platform_id", "post_id"], ["title"]),
        ("time_dim", ["time_id"], ["day_of_week", "time"]),
        ("platform_dim", ["platform_id"], ["platform_name"]),
        ("user_dim", ["user_id"], ["username"]),
        ("comment_dim", ["platform_id", "comment_id"], ["comment_text"]),
    ]
    names = {"title": "post_title"}
    pick = lambda available: [c for c in available if not columns or names.get(c, c) in wanted]
    facts = ["sentiment_id", "time_id", "sentiment_score", "sentiment_label", "version"]
    star = wh.current("sentiment_fact", "platform_id", "comment_id", *pick(facts))
    for table, key, values in dimensions:
        if picked := pick(values):
            dimension = wh.current(table, *key, *picked).withColumnsRenamed(names)
            star = star.join(F.broadcast(dimension) if table == "platform_dim" else dimension, key, "left")
    return star.select(*columns) if columns else star


def warehouse_current(wh: Warehouse) -> DataFrame:
    return current_star(wh, *STAR_COLUMNS)


def sentiment_by_platform_weekday(star: DataFrame) -> DataFrame:
    """Comments per platform, weekday and label with the mean confidence within the label."""
    per_label = star.groupBy("platform_name", "day_of_week", "sentiment_label").agg(
        F.count("*").alias("comments"), F.avg("sentiment_score").cast("double").alias("mean_score")
    )
    w = Window.partitionBy("platform_name", "day_of_week")
    return per_label.withColumn("day_comments", F.sum("comments").over(w).cast("bigint"))


def sentiment_daily_trend(star: DataFrame) -> DataFrame:
    """Per platform, UTC day and label: comments and the label's share of the day."""
    per_label = star.groupBy("platform_id", F.to_date("time").alias("day"), "sentiment_label").agg(
        F.count("*").alias("comments")
    )
    w = Window.partitionBy("platform_id", "day")
    day_total = F.sum("comments").over(w)
    return per_label.select(
        "platform_id", "day", "sentiment_label", "comments",
        (F.col("comments") / day_total).cast("double").alias("share"),
        day_total.cast("bigint").alias("day_comments"),
    )


def post_sentiment_summary(star: DataFrame) -> DataFrame:
    """Per stored post with comments: label counts, mean positive confidence, deepest reply."""
    counts = [F.sum((F.col("sentiment_label") == l).cast("bigint")).alias(l) for l in LABELS]
    return star.groupBy("platform_id", "post_id").agg(
        F.count("*").alias("comments"),
        *counts,
        F.avg(F.when(F.col("sentiment_label") == "positive", F.col("sentiment_score"))).cast("double")
        .alias("mean_positive_score"),
        F.max("comment_depth").cast("int").alias("max_depth"),
    )


def search_term_sentiment(terms: DataFrame, hits: DataFrame, star: DataFrame) -> DataFrame:
    """Per search term: selected posts it found and how their comments split across labels.

    ``hits`` are the deduplicated hits (subreddit/keyword for the forum, query for videos).
    """
    t = terms.select("term_id", "platform_id", "scope", "term")
    forum = hits.where(F.col("platform_id") == 1).join(
        t, (hits["platform_id"] == t["platform_id"]) & (hits["subreddit"] == t["scope"]) & (hits["keyword"] == t["term"])
    ).select("term_id", hits["platform_id"], "post_id")
    video = hits.where(F.col("platform_id") == 2).join(
        t, (hits["platform_id"] == t["platform_id"]) & (hits["query"] == t["term"])
    ).select("term_id", hits["platform_id"], "post_id")
    term_posts = forum.unionByName(video).distinct()
    per_post = star.groupBy("platform_id", "post_id").agg(
        F.count("*").alias("comments"),
        *[F.sum((F.col("sentiment_label") == l).cast("bigint")).alias(l) for l in LABELS[:3]],
    )
    joined = term_posts.join(per_post, ["platform_id", "post_id"], "left")
    return joined.groupBy("term_id").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("comments"),
        *[F.coalesce(F.sum(l), F.lit(0)).cast("bigint").alias(l) for l in LABELS[:3]],
    )


def language_mix(star: DataFrame) -> DataFrame:
    """Stored comments per platform and detected language, with the platform total."""
    per_lang = star.groupBy("platform_id", "language").agg(F.count("*").alias("comments"))
    w = Window.partitionBy("platform_id")
    return per_lang.withColumn("platform_comments", F.sum("comments").over(w).cast("bigint"))


def reply_sentiment_transition(star: DataFrame) -> DataFrame:
    """Counts of (parent label, reply label) among stored replies whose parent is stored."""
    parents = star.select(
        F.col("platform_id").alias("pp"), F.col("comment_id").alias("pc"),
        F.col("sentiment_label").alias("parent_label"),
    )
    pairs = star.join(
        parents, (star["platform_id"] == parents["pp"]) & (star["parent_comment_id"] == parents["pc"])
    )
    per = pairs.groupBy("platform_id", "parent_label", F.col("sentiment_label").alias("reply_label")).agg(
        F.count("*").alias("pairs")
    )
    w = Window.partitionBy("platform_id")
    return per.withColumn("platform_pairs", F.sum("pairs").over(w).cast("bigint"))


def top_negative_posts(summary: DataFrame, posts: DataFrame, k: int = 20) -> DataFrame:
    """The k posts per platform with the most negative comments (ties: comments, post_id)."""
    w = Window.partitionBy("platform_id").orderBy(F.desc("negative"), F.desc("comments"), "post_id")
    ranked = summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    titles = posts.select("platform_id", "post_id", "title")
    return ranked.join(titles, ["platform_id", "post_id"], "left").select(
        "platform_id", F.col("rank").cast("int").alias("rank"), "post_id", "title", "negative", "comments"
    )


def thread_depth_profile(comments: DataFrame) -> DataFrame:
    """Comments and distinct authors per post and depth."""
    return comments.groupBy("platform_id", "post_id", "depth").agg(
        F.count("*").alias("comments"), F.countDistinct("author").alias("authors")
    )


def top_authors(comments: DataFrame, k: int = 100) -> DataFrame:
    """The k most active commenters per platform (ties: author by code point)."""
    per = comments.where(F.col("author").isNotNull()).groupBy("platform_id", "author").agg(
        F.count("*").alias("comments"), F.countDistinct("post_id").alias("posts")
    )
    w = Window.partitionBy("platform_id").orderBy(F.desc("comments"), F.col("author").cast("binary"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "platform_id", F.col("rank").cast("int").alias("rank"), "author", "comments", "posts"
    )


def user_activity(comments: DataFrame) -> DataFrame:
    """Per (platform, author): comments, posts, replies, first and last time, total score."""
    per = comments.where(F.col("author").isNotNull()).groupBy("platform_id", "author").agg(
        F.count("*").alias("comments"),
        F.countDistinct("post_id").alias("posts"),
        F.sum((F.col("depth") >= 1).cast("bigint")).alias("replies"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.sum("score").cast("bigint").alias("total_score"),
    )
    return per.select(
        "platform_id", "author", user_key(F.col("platform_id"), F.col("author")).alias("user_id"),
        "comments", "posts", "replies", "first_at", "last_at", "total_score",
    )


def orphan_replies(nodes: DataFrame, tree: DataFrame, video_replies: DataFrame, video_threads: DataFrame) -> DataFrame:
    """Replies whose parent is missing from the comment table, with the reason."""
    latest = latest_by_id(nodes)
    replies = latest.where((F.col("kind") == "t1") & F.col("parent_id").startswith("t1_")).select(
        "id", F.substring(F.col("parent_id"), 4, 1 << 30).alias("pid")
    )
    status = latest.select(
        F.col("id").alias("pid"), F.col("kind").alias("pkind"), F.col("author").alias("pauthor")
    ).join(tree.select(F.col("id").alias("pid"), F.lit(True).alias("preach")), "pid", "left")
    forum = replies.join(status, "pid", "left").select(
        F.lit(1).alias("platform_id"), "id", F.col("pid").alias("parent_id"),
        F.when(F.col("pkind").isNull(), F.lit("parent_missing"))
        .when(F.col("pkind") == "more", F.lit("parent_placeholder"))
        .when(F.col("pauthor").isNull(), F.lit("parent_deleted"))
        .when(F.col("preach").isNull(), F.lit("parent_unreachable"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    video = video_replies.join(
        video_threads.select(F.col("id").alias("parent_id")), "parent_id", "left_anti"
    ).select(F.lit(2).alias("platform_id"), "id", "parent_id", F.lit("parent_missing").alias("reason"))
    return forum.unionByName(video)


def late_arrivals(nodes: DataFrame, run_hour: int = 22) -> DataFrame:
    """Forum comments that landed after the first run following their creation, or before
    their parent."""
    t1 = nodes.where(F.col("kind") == "t1")
    first = t1.groupBy("id").agg(
        F.min_by(F.struct("post_id", "parent_id", "created_utc", "landed_at"), F.col("seq")).alias("r")
    ).select("id", "r.*")
    first = first.withColumn("created", epoch_to_timestamp(F.col("created_utc")))
    shift = F.expr(f"INTERVAL {run_hour} HOURS")
    # Run instants are 22:00 UTC: shifting by 22 hours maps each run to a midnight.
    created_day = F.to_date(F.col("created") - shift)
    due = F.when(F.col("created") - shift == F.to_timestamp(created_day), created_day).otherwise(F.date_add(created_day, 1))
    landed = F.to_date(F.col("landed_at") - shift)
    parents = first.select(F.col("id").alias("pid"), F.col("landed_at").alias("parent_landed"))
    out = first.where(F.col("created").isNotNull()).withColumn(
        "pid", F.when(F.col("parent_id").startswith("t1_"), F.substring(F.col("parent_id"), 4, 1 << 30))
    ).join(parents, "pid", "left")
    out = out.select(
        "id", "post_id", "created", "landed_at",
        F.datediff(landed, due).cast("int").alias("runs_late"),
        F.coalesce(F.col("parent_landed") > F.col("landed_at"), F.lit(False)).alias("before_parent"),
    )
    return out.where((F.col("runs_late") >= 1) | F.col("before_parent"))


def comment_revisions(nodes: DataFrame) -> DataFrame:
    """Forum comments landed in more than one version (author, body, score)."""
    t1 = nodes.where(F.col("kind") == "t1")
    per = t1.groupBy("id").agg(
        F.countDistinct("seq").alias("landings"),
        F.count_distinct(F.struct(
            F.coalesce(F.col("author"), F.lit("\u0000null")).alias("a"),
            F.coalesce(F.col("body"), F.lit("\u0000null")).alias("b"),
            F.col("author").isNull().alias("an"), F.col("body").isNull().alias("bn"),
            F.coalesce(F.col("score"), F.lit(0)).alias("s"), F.col("score").isNull().alias("sn"),
        )).alias("versions"),
        F.min_by(F.struct("score", "body", "author"), "seq").alias("f"),
        F.max_by(F.struct("score", "body", "author"), "seq").alias("l"),
    )
    return per.where(F.col("versions") >= 2).select(
        "id", "landings", "versions",
        F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
        (~F.col("f.body").eqNullSafe(F.col("l.body"))).alias("body_changed"),
        (F.col("f.author").isNotNull() & F.col("l.author").isNull()).alias("deleted_later"),
    )


def search_overlap(reddit_posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Per post: hits, distinct terms, run days, first run day and best rank."""
    r = reddit_posts.select("platform_id", "post_id", F.struct("subreddit", "keyword").alias("term"),
                            "run_date", F.col("rank").alias("r"))
    v = videos.select("platform_id", "post_id",
                      F.struct(F.lit(None).cast("string").alias("subreddit"), F.col("query").alias("keyword")).alias("term"),
                      "run_date", F.col("position").alias("r"))
    hits = r.unionByName(v)
    return hits.groupBy("platform_id", "post_id").agg(
        F.count("*").alias("hits"), F.countDistinct("term").alias("terms"),
        F.countDistinct("run_date").alias("run_days"), F.min("run_date").alias("first_run_date"),
        F.min("r").cast("int").alias("best_rank"),
    )


def video_comment_coverage(pages: DataFrame, threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Per video with thread pages: crawls, threads, claimed and landed replies, failures."""
    per_page = pages.groupBy(F.col("video_id")).agg(
        F.countDistinct(F.to_date("requested_at")).alias("crawls"),
        F.countDistinct(F.when(F.col("error_reason").isNotNull(), F.col("request_id"))).alias("failed_requests"),
        F.coalesce(F.max((F.col("error_reason") == "commentsDisabled").cast("int")), F.lit(0)).cast("boolean")
        .alias("comments_disabled"),
    )
    per_thread = threads.groupBy(F.col("post_id").alias("video_id")).agg(
        F.count("*").alias("threads"), F.sum("reply_total").alias("claimed_replies")
    )
    landed = replies.join(threads.select(F.col("id").alias("parent_id"), F.col("post_id").alias("video_id")), "parent_id")
    per_reply = landed.groupBy("video_id").agg(F.count("*").alias("landed_replies"))
    out = per_page.join(per_thread, "video_id", "left").join(per_reply, "video_id", "left")
    return out.select(
        "video_id", "crawls",
        F.coalesce(F.col("threads"), F.lit(0)).cast("bigint").alias("threads"),
        F.coalesce(F.col("claimed_replies"), F.lit(0)).cast("bigint").alias("claimed_replies"),
        F.coalesce(F.col("landed_replies"), F.lit(0)).cast("bigint").alias("landed_replies"),
        "failed_requests", "comments_disabled",
    )


def approx_distinct_commenters_daily(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct commenters per platform and UTC day (HyperLogLog++ sketch)."""
    c = comments.where(F.col("author").isNotNull() & F.col("timestamp").isNotNull())
    return c.groupBy("platform_id", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("author", rsd).alias("commenters"), F.count("*").alias("comments")
    )


def approx_comment_length_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile body length (code points) per platform."""
    length = F.length(F.coalesce(F.col("body"), F.lit("")))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return comments.groupBy("platform_id").agg(F.count("*").alias("comments"), q.alias("q")).select(
        "platform_id", "comments",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_post_commenters(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct commenters per post, the megathread included.

    A sketch starts as a short list of hashes, so posts with few commenters take little memory and
    are counted almost exactly; it grows to at most ``2 ** precision`` bytes.
    """
    c = comments.where(F.col("author").isNotNull())
    return c.groupBy("platform_id", "post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author", precision)).alias("commenters"), F.count("*").alias("comments")
    )


def review_sample(comments: DataFrame, seed: int = 42, per_stratum: int = 10) -> DataFrame:
    """A reproducible uniform sample of up to ``per_stratum`` comments per platform and UTC day.

    Each comment gets a seeded hash of its key; the smallest hashes of a stratum are kept, which
    draws every subset of the stratum's size with equal chance. The per-stratum limit is applied
    partially before the shuffle, so a busy day never gathers in one task.
    """
    c = comments.where(F.col("timestamp").isNotNull()).select(
        "platform_id", "id", F.to_date("timestamp").alias("day"), "body",
        F.xxhash64(F.lit(seed), F.col("platform_id"), F.col("id")).alias("_h"),
    )
    w = Window.partitionBy("platform_id", "day").orderBy("_h", "id")
    return c.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_stratum).select(
        "platform_id", "id", "day", "body"
    )


def copypasta_texts(comments: DataFrame, min_occurrences: int = 5, min_posts: int = 2) -> DataFrame:
    """Cleaned texts posted at least ``min_occurrences`` times in at least ``min_posts`` posts."""
    c = comments.where(F.col("comment_text") != "").withColumn("text_hash", F.xxhash64("comment_text"))
    # Most texts occur once; counting hashes first keeps them out of the distinct counts.
    repeated = c.groupBy("platform_id", "text_hash").count().where(F.col("count") >= min_occurrences)
    per = c.join(repeated, ["platform_id", "text_hash"], "left_semi").groupBy("platform_id", "comment_text").agg(
        F.count("*").alias("occurrences"), F.countDistinct("author").alias("authors"),
        F.countDistinct("post_id").alias("posts"), F.min("timestamp").alias("first_at"),
    )
    return per.where((F.col("occurrences") >= min_occurrences) & (F.col("posts") >= min_posts))


def post_engagement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per selected post: its score and the discussion it drew."""
    per = comments.groupBy("platform_id", "post_id").agg(
        F.count("*").alias("comments"), F.countDistinct("author").alias("commenters"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("timestamp").alias("first_comment_at"), F.max("timestamp").alias("last_comment_at"),
    )
    out = posts.select("platform_id", "post_id", "score").join(per, ["platform_id", "post_id"], "left")
    return out.select(
        "platform_id", "post_id", "score",
        F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce(F.col("commenters"), F.lit(0)).cast("bigint").alias("commenters"),
        "max_depth", "first_comment_at", "last_comment_at",
    )


def hourly_activity(comments: DataFrame) -> DataFrame:
    """Comments and distinct authors per platform, UTC weekday and hour."""
    c = comments.where(F.col("timestamp").isNotNull())
    return c.groupBy(
        "platform_id", day_of_week(F.col("timestamp")).alias("day_of_week"), F.hour("timestamp").alias("hour")
    ).agg(F.count("*").alias("comments"), F.countDistinct("author").alias("authors"))


def keyword_trend(reddit_posts: DataFrame, videos: DataFrame) -> DataFrame:
    """Per (platform, scope, term, run day): hits, distinct posts and posts first seen that day."""
    r = reddit_posts.select("platform_id", F.col("subreddit").alias("scope"), F.col("keyword").alias("term"),
                            "run_date", "post_id")
    v = videos.select("platform_id", F.lit(None).cast("string").alias("scope"), F.col("query").alias("term"),
                      "run_date", "post_id")
    hits = r.unionByName(v)
    first = hits.groupBy("platform_id", "post_id").agg(F.min("run_date").alias("first_day"))
    h = hits.join(first, ["platform_id", "post_id"])
    return h.groupBy("platform_id", "scope", "term", "run_date").agg(
        F.count("*").alias("hits"), F.countDistinct("post_id").alias("posts"),
        F.countDistinct(F.when(F.col("first_day") == F.col("run_date"), F.col("post_id"))).alias("new_posts"),
    )


def deleted_comment_share(nodes: DataFrame) -> DataFrame:
    """Per forum post: current comment nodes, deleted authors, removed bodies, deleted share."""
    t1 = current_nodes(nodes)
    per = t1.groupBy("post_id").agg(
        F.count("*").alias("nodes"),
        F.sum(F.col("author").isNull().cast("bigint")).alias("deleted"),
        F.count_if(F.col("body") == "[removed]").alias("removed_bodies"),
    )
    return per.withColumn("share", (F.col("deleted") / F.col("nodes")).cast("double"))


def word_sentiment(star: DataFrame) -> DataFrame:
    """Per platform and word: the comments that contain it, and their split across labels.

    Each comment counts once for a word. Words are runs of letters and digits, lower-cased; those of
    every language count, however rare.
    """
    words = F.regexp_extract_all("comment_text", F.lit(r"[\p{L}\p{Nd}]+"), 0)
    found = star.select("platform_id", "sentiment_label", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))
    labels = [F.count_if(F.col("sentiment_label") == label).alias(label) for label in ("negative", "neutral", "positive", "unknown")]
    return found.groupBy("platform_id", "word").agg(F.count("*").alias("comments"), *labels)


def _day_words(comments: DataFrame) -> DataFrame:
    """(platform_id, day, word), each word of a comment once."""
    words = F.regexp_extract_all("comment_text", F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return comments.select("platform_id", "day", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))


def emerging_words(comments: DataFrame, terms: DataFrame, min_comments: int = 10, min_rise: int = 3) -> DataFrame:
    """Words whose share of a day's comments is ``min_rise`` times that of the seven days before, or more.

    ``comments`` has platform_id, timestamp and comment_text; those without a time are left out. Days
    with more comments than the week before are too, since nothing is known of what is usual.
    ``searched`` tells whether a search term of the platform has the word already.
    """
    dated = comments.where("timestamp IS NOT NULL").withColumn("day", F.to_date("timestamp"))
    number = F.datediff("day", F.lit("1970-01-01"))
    week = lambda *key: Window.partitionBy(*key).orderBy(number).rangeBetween(-7, -1)  # one row for each day and key
    days = dated.groupBy("platform_id", "day").agg(F.count("*").alias("all")).withColumn("past_all", F.sum("all").over(week("platform_id")))
    found = _day_words(dated).groupBy("platform_id", "day", "word").agg(F.count("*").alias("comments")).withColumn(
        "past_comments", F.coalesce(F.sum("comments").over(week("platform_id", "word")), F.lit(0)).cast("long"))
    wide = lambda c: F.col(c).cast("decimal(18,0)")  # products of counts stay exact
    risen = found.where(F.col("comments") >= min_comments).join(days.where("past_all >= `all`"), ["platform_id", "day"]).where(
        wide("comments") * wide("past_all") >= wide("past_comments") * wide("all") * min_rise)
    known = _day_words(terms.select("platform_id", F.lit(None).alias("day"), F.col("term").alias("comment_text"))).select(
        "platform_id", "word", F.lit(True).alias("searched")).distinct()
    return risen.join(known, ["platform_id", "word"], "left").select(
        "platform_id", "day", "word", "comments", "past_comments", F.coalesce("searched", F.lit(False)).alias("searched"))


def recrawl_plan(posts: DataFrame, nodes: DataFrame, thread_pages: DataFrame, reply_pages: DataFrame, threads: DataFrame) -> DataFrame:
    """What the next collection must fetch, for ``posts`` (platform_id, post_id): one row for each
    target and reason.

    Videos: those without a thread page, those whose latest thread page failed, and threads that
    report more replies than have landed. Forum posts: comments with an unopened placeholder under
    them, and parents that never landed. Videos with comments switched off need nothing.
    """
    posts = posts.select("platform_id", "post_id").distinct()
    pages = thread_pages.groupBy(F.col("video_id").alias("post_id")).agg(F.max_by("error_reason", "seq").alias("error"), F.lit(True).alias("asked"))
    videos = posts.where("platform_id = 2").join(pages, "post_id", "left").where("error IS NULL OR error <> 'commentsDisabled'")
    whole = videos.where("asked IS NULL OR error IS NOT NULL").select(
        "platform_id", "post_id", F.col("post_id").alias("target_id"),
        F.when(F.col("asked").isNull(), "not_requested").otherwise("failed").alias("reason"))
    landed = reply_pages.select("parent_id", F.explode("items.id").alias("id")).distinct().groupBy(
        F.col("parent_id").alias("target_id")).agg(F.count("id").alias("landed"))
    replies = threads.select("post_id", F.col("id").alias("target_id"), "reply_total").join(landed, "target_id", "left").where(
        F.col("reply_total") > F.coalesce("landed", F.lit(0))).join(videos.select("platform_id", "post_id"), "post_id").select(
        "platform_id", "post_id", "target_id", F.lit("replies_missing").alias("reason"))

    latest = latest_by_id(nodes).select("post_id", "kind", F.col("parent_id").alias("target_id"))
    unopened = latest.where("kind = 'more'").withColumn("reason", F.lit("placeholder"))
    known = nodes.select(F.concat(F.lit("t1_"), "id").alias("target_id"))
    lost = latest.where("kind = 't1' AND target_id LIKE 't1\\_%'").join(known, "target_id", "left_anti").withColumn("reason", F.lit("parent_missing"))
    forum = unopened.unionByName(lost).distinct().join(posts.where("platform_id = 1"), "post_id").select(
        "platform_id", "post_id", "target_id", "reason")
    return whole.unionByName(replies).unionByName(forum)


def reply_latency(comments: DataFrame) -> DataFrame:
    """Delay in seconds between a reply and its direct parent, per platform and depth."""
    c = parent_context(comments).where(
        F.col("parent_found") & F.col("timestamp").isNotNull() & F.col("parent_timestamp").isNotNull()
    )
    delay = F.unix_seconds("timestamp") - F.unix_seconds("parent_timestamp")
    return c.groupBy("platform_id", "depth").agg(
        F.count("*").alias("replies"), F.avg(delay).cast("double").alias("mean_delay_s"),
        F.max(delay).cast("bigint").alias("max_delay_s"),
    )


def reddit_tree(nodes: DataFrame) -> DataFrame:
    return flatten_comment_tree(nodes)


# Reference SQL (DuckDB): deleted and removed comments per forum post.
DELETED_COMMENT_SHARE_SQL = """
WITH cur AS (
  SELECT * FROM reddit_comment_nodes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT post_id, count(*) AS nodes,
       CAST(sum(CASE WHEN author IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS deleted,
       CAST(sum(CASE WHEN body = '[removed]' THEN 1 ELSE 0 END) AS BIGINT) AS removed_bodies,
       CAST(sum(CASE WHEN author IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM cur WHERE kind = 't1' GROUP BY post_id
"""

_C = "(" + UNION_PLATFORMS_SQL + ")"

THREAD_DEPTH_PROFILE_SQL = "SELECT platform_id, post_id, depth, count(*) AS comments, count(DISTINCT author) AS authors FROM " + _C + " GROUP BY ALL"

TOP_AUTHORS_SQL = """
SELECT platform_id, CAST(row_number() OVER (PARTITION BY platform_id ORDER BY comments DESC, author) AS INTEGER) AS rank,
       author, comments, posts
FROM (SELECT platform_id, author, count(*) AS comments, count(DISTINCT post_id) AS posts
      FROM """ + _C + """ WHERE author IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
"""

USER_ACTIVITY_SQL = """
SELECT platform_id, author,
       CAST('0x' || substr(sha256(CAST(platform_id AS VARCHAR) || ':' || author), 1, 15) AS BIGINT) AS user_id,
       count(*) AS comments, count(DISTINCT post_id) AS posts,
       CAST(sum(CASE WHEN depth >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS replies,
       min("timestamp") AS first_at, max("timestamp") AS last_at, CAST(sum(score) AS BIGINT) AS total_score
FROM """ + _C + """ WHERE author IS NOT NULL GROUP BY platform_id, author
"""

HOURLY_ACTIVITY_SQL = """
SELECT platform_id, dayname("timestamp") AS day_of_week, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS comments, count(DISTINCT author) AS authors
FROM """ + _C + """ WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

REPLY_LATENCY_SQL = """
WITH c AS """ + _C + """
SELECT c.platform_id, c.depth, count(*) AS replies,
       avg(epoch(c."timestamp") - epoch(p."timestamp")) AS mean_delay_s,
       CAST(max(epoch(c."timestamp") - epoch(p."timestamp")) AS BIGINT) AS max_delay_s
FROM c JOIN c AS p ON c.platform_id = p.platform_id AND c.parent_id = p.id AND c.depth >= 1
WHERE c."timestamp" IS NOT NULL AND p."timestamp" IS NOT NULL
GROUP BY c.platform_id, c.depth
"""

_HITS_SQL = """
SELECT platform_id, post_id, subreddit AS scope, keyword AS term, run_date, rank AS r FROM (""" + REDDIT_POSTS_SQL + """)
UNION ALL
SELECT platform_id, post_id, NULL, query, run_date, position FROM (""" + YOUTUBE_VIDEOS_SQL + """)
"""

SEARCH_OVERLAP_SQL = """
SELECT platform_id, post_id, count(*) AS hits, count(DISTINCT (scope, term)) AS terms,
       count(DISTINCT run_date) AS run_days, min(run_date) AS first_run_date, CAST(min(r) AS INTEGER) AS best_rank
FROM (""" + _HITS_SQL + """) GROUP BY platform_id, post_id
"""

KEYWORD_TREND_SQL = """
WITH h AS (""" + _HITS_SQL + """),
f AS (SELECT platform_id, post_id, min(run_date) AS first_day FROM h GROUP BY ALL)
SELECT platform_id, scope, term, run_date, count(*) AS hits, count(DISTINCT post_id) AS posts,
       count(DISTINCT CASE WHEN first_day = run_date THEN post_id END) AS new_posts
FROM h JOIN f USING (platform_id, post_id) GROUP BY platform_id, scope, term, run_date
"""

COMMENT_REVISIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM reddit_comment_nodes WHERE kind = 't1'),
agg AS (SELECT id, count(DISTINCT seq) AS landings, count(DISTINCT (author, body, score)) AS versions FROM t GROUP BY id),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT agg.id, landings, versions, f.score AS first_score, l.score AS last_score,
       f.body IS DISTINCT FROM l.body AS body_changed,
       f.author IS NOT NULL AND l.author IS NULL AS deleted_later
FROM agg JOIN f USING (id) JOIN l USING (id) WHERE versions >= 2
"""

VIDEO_COMMENT_COVERAGE_SQL = """
WITH p AS (SELECT * FROM youtube_thread_pages QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
t AS (""" + YOUTUBE_THREADS_SQL + """),
r AS (""" + YOUTUBE_REPLIES_SQL + """),
pv AS (SELECT video_id, count(DISTINCT CAST(timezone('UTC', requested_at) AS DATE)) AS crawls,
              count(DISTINCT CASE WHEN error_reason IS NOT NULL THEN request_id END) AS failed_requests,
              coalesce(bool_or(error_reason = 'commentsDisabled'), false) AS comments_disabled
       FROM p GROUP BY video_id),
tv AS (SELECT post_id AS video_id, count(*) AS threads, sum(reply_total) AS claimed FROM t GROUP BY ALL),
rv AS (SELECT t.post_id AS video_id, count(*) AS landed FROM r JOIN t ON r.parent_id = t.id GROUP BY ALL)
SELECT video_id, crawls, CAST(coalesce(threads, 0) AS BIGINT) AS threads,
       CAST(coalesce(claimed, 0) AS BIGINT) AS claimed_replies, CAST(coalesce(landed, 0) AS BIGINT) AS landed_replies,
       failed_requests, comments_disabled
FROM pv LEFT JOIN tv USING (video_id) LEFT JOIN rv USING (video_id)
"""

POST_ENGAGEMENT_SQL = """
WITH c AS """ + _C + """
SELECT p.platform_id, p.post_id, p.score, count(c.id) AS comments, count(DISTINCT c.author) AS commenters,
       CAST(max(c.depth) AS INTEGER) AS max_depth, min(c."timestamp") AS first_comment_at,
       max(c."timestamp") AS last_comment_at
FROM (""" + STORED_POSTS_SQL + """) p LEFT JOIN c USING (platform_id, post_id)
GROUP BY p.platform_id, p.post_id, p.score
"""

LATE_ARRIVALS_SQL = """
WITH t AS (SELECT * FROM reddit_comment_nodes WHERE kind = 't1'),
f AS (SELECT id, post_id, parent_id, created_utc, timezone('UTC', landed_at) AS landed_at FROM t
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
g AS (SELECT *, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS created FROM f
      WHERE created_utc IS NOT NULL AND NOT isnan(created_utc)),
d AS (SELECT *, CAST(created - INTERVAL 22 HOUR AS DATE) AS cd FROM g),
x AS (
  SELECT d.*,
         CASE WHEN created - INTERVAL 22 HOUR = CAST(cd AS TIMESTAMP) THEN cd ELSE cd + 1 END AS due,
         CAST(landed_at - INTERVAL 22 HOUR AS DATE) AS landed_run
  FROM d
)
SELECT x.id, x.post_id, x.created, x.landed_at, CAST(landed_run - due AS INTEGER) AS runs_late,
       coalesce(p.landed_at > x.landed_at, false) AS before_parent
FROM x LEFT JOIN f AS p ON starts_with(x.parent_id, 't1_') AND p.id = substr(x.parent_id, 4)
WHERE landed_run - due >= 1 OR coalesce(p.landed_at > x.landed_at, false)
"""

ORPHAN_REPLIES_SQL = """
WITH cur AS (SELECT * FROM reddit_comment_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
tree AS (""" + FLATTEN_COMMENT_TREE_SQL + """),
rep AS (SELECT id, substr(parent_id, 4) AS pid FROM cur WHERE kind = 't1' AND starts_with(parent_id, 't1_')),
forum AS (
  SELECT 1 AS platform_id, rep.id, rep.pid AS parent_id,
         CASE WHEN p.id IS NULL THEN 'parent_missing'
              WHEN p.kind = 'more' THEN 'parent_placeholder'
              WHEN p.author IS NULL THEN 'parent_deleted'
              WHEN tr.id IS NULL THEN 'parent_unreachable' END AS reason
  FROM rep LEFT JOIN cur AS p ON p.id = rep.pid LEFT JOIN tree AS tr ON tr.id = rep.pid
)
SELECT * FROM forum WHERE reason IS NOT NULL
UNION ALL
SELECT 2, r.id, r.parent_id, 'parent_missing' FROM (""" + YOUTUBE_REPLIES_SQL + """) r
WHERE r.parent_id NOT IN (SELECT id FROM (""" + YOUTUBE_THREADS_SQL + """))
"""

COPYPASTA_TEXTS_SQL = """
SELECT platform_id, comment_text, count(*) AS occurrences, count(DISTINCT author) AS authors,
       count(DISTINCT post_id) AS posts, min("timestamp") AS first_at
FROM (SELECT *, """ + _clean_sql("body") + """ AS comment_text FROM """ + _C + """)
WHERE comment_text <> '' GROUP BY platform_id, comment_text
HAVING count(*) >= 5 AND count(DISTINCT post_id) >= 2
"""

RECRAWL_PLAN_SQL = """
WITH posts AS (SELECT DISTINCT platform_id, post_id FROM (""" + DEDUP_POSTS_SQL + """)),
pages AS (
  SELECT video_id, error_reason FROM youtube_thread_pages QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY seq DESC) = 1
),
latest AS (SELECT * FROM reddit_comment_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
replies AS (SELECT parent_id, count(DISTINCT id) AS n FROM (SELECT parent_id, unnest(items).id AS id FROM youtube_reply_pages) GROUP BY parent_id),
wanted AS (
  SELECT 2 AS platform_id, post_id, post_id AS target_id, 'not_requested' AS reason FROM posts
  WHERE platform_id = 2 AND post_id NOT IN (SELECT video_id FROM pages)
  UNION SELECT 2, video_id, video_id, 'failed' FROM pages WHERE error_reason IS NOT NULL
  UNION SELECT 2, t.post_id, t.id, 'replies_missing' FROM (""" + YOUTUBE_THREADS_SQL + """) t LEFT JOIN replies r ON r.parent_id = t.id
        WHERE t.reply_total > coalesce(r.n, 0)
  UNION SELECT 1, post_id, parent_id, 'placeholder' FROM latest WHERE kind = 'more'
  UNION SELECT 1, post_id, parent_id, 'parent_missing' FROM latest
        WHERE kind = 't1' AND starts_with(parent_id, 't1_') AND substr(parent_id, 4) NOT IN (SELECT id FROM reddit_comment_nodes)
)
SELECT platform_id, post_id, target_id, reason FROM wanted SEMI JOIN posts USING (platform_id, post_id)
WHERE platform_id = 1 OR post_id NOT IN (SELECT video_id FROM pages WHERE error_reason = 'commentsDisabled')
"""

# Words that rise to three times their share of the week before, in ten or more comments of a day.
EMERGING_WORDS_SQL = r"""
WITH c AS (SELECT platform_id, id, CAST("timestamp" AS DATE) AS day, """ + _clean_sql("body") + r""" AS t
           FROM (""" + UNION_PLATFORMS_SQL + r""") WHERE "timestamp" IS NOT NULL),
w AS (SELECT platform_id, day, word, count(*) AS n FROM (
        SELECT DISTINCT platform_id, day, id, lower(unnest(regexp_extract_all(t, '[\p{L}\p{Nd}]+'))) AS word FROM c) GROUP BY ALL),
d AS (SELECT platform_id, day, count(*) AS n FROM c GROUP BY ALL),
past AS (SELECT a.platform_id, a.day, a.n, sum(b.n) AS p FROM d a JOIN d b ON a.platform_id = b.platform_id
         AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
known AS (SELECT DISTINCT platform_id, lower(unnest(regexp_extract_all(term, '[\p{L}\p{Nd}]+'))) AS word FROM search_terms),
pw AS (SELECT a.platform_id, a.day, a.word, a.n, coalesce(sum(b.n), 0) AS p FROM w a LEFT JOIN w b
       ON a.platform_id = b.platform_id AND a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 WHERE a.n >= 10 GROUP BY ALL)
SELECT pw.platform_id, pw.day, pw.word, pw.n, CAST(pw.p AS BIGINT), k.word IS NOT NULL
FROM pw JOIN past USING (platform_id, day) LEFT JOIN known k ON k.platform_id = pw.platform_id AND k.word = pw.word
WHERE past.p >= past.n AND pw.n * past.p >= 3 * pw.p * past.n
"""
