"""Batch jobs: the forum and video backfills, the posts-only load, and the daily runs.

Each job composes the operators into one Spark plan, materialises the labelled comments once
(in the shared checkpoint folder) and writes all warehouse tables of a run as one visible unit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import clean_text
from chatterlake.operators.language import LanguageModel, fit_language_model, label_language, split_samples
from chatterlake.operators.selection import (
    comments_for_posts, dedup_posts, select_posts, top_comments_per_video, top_posts_per_search,
    top_videos_per_query,
)
from chatterlake.operators.sentiment import label_sentiment
from chatterlake.operators.threads import flatten_comment_tree, reddit_comments
from chatterlake.plans import star
from chatterlake.plans.warehouse import Warehouse
from chatterlake.session import cut_lineage
from chatterlake.sources import youtube as yt
from chatterlake.sources.landing import Landing
from chatterlake.sources.reddit import REDDIT, reddit_posts
from chatterlake.sources.validation import video_rejects

# Version stamped on backfill rows when the caller gives none.
DEFAULT_RUN_TS = dt.datetime(2026, 3, 31, 0, 0, 0)
# The daily collector's run time of day (UTC).
RUN_HOUR = 22

RESULT_COLUMNS = [
    "platform_id", "comment_id", "post_id", "user_id", "username", "parent_comment_id",
    "comment_text", "language", "engagement_score", "comment_depth", "time_id", "sentiment_id",
    "sentiment_label", "sentiment_score", "version",
]
LABELLED_COLUMNS = [
    "platform_id", "post_id", "id", "parent_id", "depth", "author", "timestamp", "score",
    "seq", "comment_text", "language", "sentiment", "sentiment_score",
]


@dataclass
class Models:
    """The language identifier and the sentiment model a job labels with."""

    language: LanguageModel
    sentiment: object = None
    clean: bool = True
    extra: dict = field(default_factory=dict)


def fit_models(land: Landing, sentiment=None, clean: bool = True) -> Models:
    """Fit the language identifier on the training split of the labelled samples."""
    train, _ = split_samples(land.read("language_samples"))
    return Models(fit_language_model(train), sentiment, clean)


def label_comments(comments: DataFrame, models: Models, key: list[str] | None = None) -> DataFrame:
    """Clean the body into comment_text, then add language, sentiment and sentiment_score.

    The parent context for sentiment is looked up among the given comments (the same batch),
    using cleaned bodies.
    """
    key = key or ["platform_id", "id"]
    body = clean_text(F.col("body")) if models.clean else F.coalesce(F.col("body"), F.lit(""))
    cleaned = comments.withColumn("comment_text", body)
    with_lang = label_language(cleaned, models.language, "comment_text")
    scope = tuple(c for c in key if c not in ("platform_id", "id"))
    return label_sentiment(with_lang, models.sentiment, body_col="comment_text", scope=scope)


def forum_comments(land: Landing, posts: DataFrame | None = None) -> DataFrame:
    """Forum comments, those of ``posts`` only if given.

    They are chosen before their texts are looked up, since one post may have a large share of all.
    """
    nodes = land.read("reddit_comment_nodes")
    tree = flatten_comment_tree(nodes)
    if posts is not None:
        tree = comments_for_posts(tree.withColumn("platform_id", F.lit(REDDIT)), posts)
    return reddit_comments(nodes, tree)


def video_comments(land: Landing, k: int = 100) -> DataFrame:
    """Video comments as a backfill keeps them: capped threads and replies, replies only under
    kept threads that report replies."""
    # Copies of a page cannot change any reduction below, so pages are not deduplicated first.
    thread_pages = land.read("youtube_thread_pages")
    reply_pages = land.read("youtube_reply_pages")
    t_items = yt.thread_items(thread_pages)
    r_items = yt.reply_items(reply_pages)
    threads = yt.threads_from_items(t_items)
    replies = yt.replies_from_items(r_items)
    # Used three times below, so it is written once.
    capped = cut_lineage(top_comments_per_video(thread_pages, reply_pages, threads, replies, t_items, r_items, k))
    kept_threads = capped.where(F.col("depth") == 0)
    kept_replies = yt.replies_for_threads(capped.where(F.col("depth") == 1), kept_threads)
    return yt.union_youtube(kept_threads, kept_replies)


def forum_posts(land: Landing, k: int = 30) -> DataFrame:
    return select_posts(reddit_posts(land), None, k=k)


def video_posts(land: Landing, max_results: int = 50, all_pages: bool = False) -> DataFrame:
    return select_posts(None, yt.youtube_videos(land), max_results=max_results, all_pages=all_pages)


def star_tables(posts: DataFrame | None, labelled: DataFrame | None, run_ts,
                carry: tuple[str, ...] = (), run_ids: list[str] | None = None) -> dict[str, DataFrame]:
    """The six tables of a run (or of several runs, told apart by the ``carry`` columns)."""
    spark = (posts if posts is not None else labelled).sparkSession
    tables = {"platform_dim": star.platform_dim(spark, run_ids)}
    times = []
    if posts is not None:
        tables["post_dim"] = star.post_dim(posts, run_ts, carry)
        times.append(posts.select("timestamp", *carry))
    if labelled is not None:
        tables["comment_dim"] = star.comment_dim(labelled, run_ts, carry)
        tables["user_dim"] = star.user_dim(labelled, run_ts, carry)
        tables["sentiment_fact"] = star.sentiment_fact(labelled, run_ts, carry)
        times.append(labelled.select("timestamp", *carry))
    ts = times[0]
    for t in times[1:]:
        ts = ts.unionByName(t)
    tables["time_dim"] = star.time_dim(ts, carry=carry)
    return tables


def run_id_for(kind: str, run_ts: dt.datetime) -> str:
    return f"{kind}-{run_ts:%Y%m%dT%H%M%S}"


def load_run(wh: Warehouse, run_id: str, posts: DataFrame | None, labelled: DataFrame | None,
             run_ts: dt.datetime, rejects: DataFrame | None = None) -> bool:
    """Write one run's tables (and its quarantined records) as a visible unit; nothing at all
    for an empty batch, unless it replaces an earlier output of the same run.

    The labelled comments are materialised once in the shared checkpoint folder, so every table
    agrees on the same labels and the model runs once per comment.
    """
    if labelled is not None:
        labelled = cut_lineage(labelled.select(*LABELLED_COLUMNS))
    if posts is not None:
        posts = cut_lineage(posts)
    empty_posts = posts is None or posts.isEmpty()
    empty_comments = labelled is None or labelled.isEmpty()
    tables = {}
    if not (empty_posts and empty_comments):
        tables = star_tables(None if empty_posts else posts, None if empty_comments else labelled, run_ts)
    if rejects is not None and (tables or not rejects.isEmpty()):
        tables["rejects"] = rejects
    if not tables and wh.commits().where(F.col("run_id") == run_id).isEmpty():
        return False
    wh.commit_run(run_id, tables)
    return True


def comments_with_facts(comment_rows: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """comment_dim joined to sentiment_fact on (platform_id, comment_id): the job results."""
    f = fact_rows.select("platform_id", "comment_id", "sentiment_id", "sentiment_label", "sentiment_score")
    return comment_rows.join(f, ["platform_id", "comment_id"]).select(*RESULT_COLUMNS)


def run_result(wh: Warehouse, run_id: str, platform_id: int | None = None) -> DataFrame:
    out = comments_with_facts(wh.run_rows("comment_dim", run_id), wh.run_rows("sentiment_fact", run_id))
    return out if platform_id is None else out.where(F.col("platform_id") == platform_id)


def reddit_backfill(land: Landing, wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    models: Models | None = None, k: int = 30) -> DataFrame:
    """Every landed forum hit and comment tree, labelled, into the star schema as one run."""
    models = models or fit_models(land)
    posts = forum_posts(land, k)
    comments = forum_comments(land, posts)
    run_id = run_id_for("reddit-backfill", run_ts)
    load_run(wh, run_id, posts, label_comments(comments, models), run_ts)
    return run_result(wh, run_id, 1)


def youtube_backfill(land: Landing, wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS,
                     models: Models | None = None, max_results: int = 50, k: int = 100) -> DataFrame:
    """Every landed video page, thread page and reply page, labelled, as one run."""
    models = models or fit_models(land)
    posts = video_posts(land, max_results)
    comments = comments_for_posts(video_comments(land, k), posts)
    run_id = run_id_for("youtube-backfill", run_ts)
    load_run(wh, run_id, posts, label_comments(comments, models), run_ts, video_rejects(land))
    return run_result(wh, run_id, 2)


def searched_hits(land: Landing) -> DataFrame:
    """Forum hits whose (subreddit, keyword) is exactly a (scope, term) of the platform's spec."""
    spec = land.read("search_terms").where(F.col("platform_id") == 1).select(
        F.col("scope").alias("subreddit"), F.col("term").alias("keyword")
    ).distinct()
    return reddit_posts(land).join(spec, ["subreddit", "keyword"], "left_semi")


def reddit_posts_backfill(land: Landing, wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          k: int = 30) -> DataFrame:
    """Only the forum posts found by the search specification, into post_dim and time_dim."""
    posts = select_posts(searched_hits(land), None, k=k)
    run_id = run_id_for("reddit-posts", run_ts)
    load_run(wh, run_id, posts, None, run_ts)
    return wh.run_rows("post_dim", run_id)


def load_posts(wh: Warehouse, posts: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append stored posts to post_dim and their times to time_dim; return post_dim read back."""
    run_id = run_id_for("posts", run_ts)
    load_run(wh, run_id, posts, None, run_ts)
    return wh.current("post_dim")


def load_comments(wh: Warehouse, labelled: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append labelled comments to comment_dim, time_dim, user_dim and sentiment_fact."""
    run_id = run_id_for("comments", run_ts)
    load_run(wh, run_id, None, labelled, run_ts)
    facts = wh.current("sentiment_fact", "platform_id", "comment_id", "sentiment_id", "sentiment_label", "sentiment_score")
    return comments_with_facts(wh.current("comment_dim"), facts)


def as_of_for(run_date: F.Column) -> F.Column:
    """22:00:00 UTC of a run date."""
    return F.to_timestamp(F.concat(run_date.cast("string"), F.lit(f" {RUN_HOUR:02d}:00:00")))


def daily_runs(wh: Warehouse, kind: str, posts: DataFrame, labelled: DataFrame,
               rejects: DataFrame | None = None) -> DataFrame:
    """Write one run per run_date, all days in one write, and return the runs' result rows.

    ``posts`` and ``labelled`` carry a ``run_date``; each day's version is its 22:00 UTC run
    time. Rerunning replaces each day's output; a day without rows writes nothing.
    """
    posts = cut_lineage(posts.withColumn("run_id", F.concat(F.lit(f"{kind}-"), F.date_format("run_date", "yyyyMMdd"))))
    labelled = cut_lineage(labelled.withColumn("run_id", F.concat(F.lit(f"{kind}-"), F.date_format("run_date", "yyyyMMdd"))))
    run_of = F.concat(F.lit(f"{kind}-"), F.date_format("run_date", "yyyyMMdd"))
    ids = posts.select("run_id").union(labelled.select("run_id"))
    if rejects is not None:
        rejects = cut_lineage(rejects.withColumn("run_id", run_of))
        ids = ids.union(rejects.select("run_id"))
    # A day that has no rows any more loses its earlier output, too.
    ids = ids.union(wh.commits().where(F.col("run_id").startswith(f"{kind}-")).select("run_id"))
    run_ids = sorted({r["run_id"] for r in ids.distinct().collect()})
    if run_ids:
        version = as_of_for(F.col("run_date"))
        tables = star_tables(posts, labelled, version, ("run_id",), run_ids)
        if rejects is not None:
            tables["rejects"] = rejects
        wh.commit_runs(run_ids, tables)
    comments = wh.rows("comment_dim").where(F.col("run_id").isin(run_ids)) if run_ids else wh.rows("comment_dim").limit(0)
    facts = wh.rows("sentiment_fact").where(F.col("run_id").isin(run_ids)) if run_ids else wh.rows("sentiment_fact").limit(0)
    f = facts.select("platform_id", "comment_id", "run_id", "sentiment_id", "sentiment_label", "sentiment_score")
    out = comments.join(f, ["platform_id", "comment_id", "run_id"])
    return out.select(*RESULT_COLUMNS, F.to_date(F.col("version")).alias("run_date"))


def forum_daily_selection(land: Landing, k: int = 30) -> DataFrame:
    """Per run date: that day's hits, capped per request, created in the 24 hours before the
    run, deduplicated. One row per (post, run_date)."""
    hits = top_posts_per_search(reddit_posts(land), k)
    as_of = as_of_for(F.col("run_date"))
    recent = hits.where((F.col("timestamp") >= as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("timestamp") < as_of))
    return dedup_posts(recent, None)


def video_daily_selection(land: Landing, max_results: int = 50) -> DataFrame:
    """Per run date: that day's video hits, first page, published in [previous run, this run)."""
    hits = top_videos_per_query(yt.youtube_videos(land), max_results)
    as_of = as_of_for(F.col("run_date"))
    window = (F.col("timestamp") >= as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("timestamp") < as_of)
    return dedup_posts(None, hits.where(window))


def reddit_daily(land: Landing, wh: Warehouse, models: Models | None = None, k: int = 30) -> DataFrame:
    """Replay the daily forum job for every landing day.

    Each day sees the nodes landed up to the end of that day. Nodes are keyed by (run_date, id),
    so every day's forest is walked in the same few joins, and only nodes of posts selected on
    a day are replicated to it.
    """
    models = models or fit_models(land)
    posts = forum_daily_selection(land, k)
    nodes = land.read("reddit_comment_nodes")
    picked = posts.select("post_id", "run_date").distinct()
    day_nodes = nodes.join(picked, "post_id").where(F.to_date("landed_at") <= F.col("run_date"))
    tag = F.concat(F.col("run_date").cast("string"), F.lit("/"))
    keyed = day_nodes.select(
        F.concat(tag, F.col("id")).alias("id"),
        F.when(F.col("parent_id").startswith("t1_"),
               F.concat(F.lit("t1_"), tag, F.substring(F.col("parent_id"), 4, 1 << 30)))
        .otherwise(F.col("parent_id")).alias("parent_id"),
        "author", "body", "created_utc", "score",
        F.concat(tag, F.col("post_id")).alias("post_id"),
        "kind", "seq", "landed_at",
    )
    comments = reddit_comments(keyed)
    strip = lambda c: F.when(F.col(c).isNotNull(), F.substring_index(F.col(c), "/", -1))
    comments = comments.select(
        "platform_id",
        strip("post_id").alias("post_id"),
        strip("id").alias("id"),
        strip("parent_id").alias("parent_id"),
        "depth", "author", "body", "timestamp", "score", "seq",
        F.to_date(F.substring_index(F.col("id"), "/", 1)).alias("run_date"),
    )
    labelled = label_comments(comments, models, key=["platform_id", "id", "run_date"])
    return daily_runs(wh, "reddit-daily", posts, labelled)


def youtube_daily(land: Landing, wh: Warehouse, models: Models | None = None, max_results: int = 50,
                  k: int = 100) -> DataFrame:
    """Replay the daily video job for every landing day: that day's pages only."""
    models = models or fit_models(land)
    posts = video_daily_selection(land, max_results)
    thread_pages = land.read("youtube_thread_pages").withColumn("run_date", F.to_date("requested_at"))
    reply_pages = land.read("youtube_reply_pages").withColumn("run_date", F.to_date("requested_at"))
    tag = lambda c: F.concat(F.col("run_date").cast("string"), F.lit("/"), F.col(c))
    # Key every page by its day, so each day's pages form their own crawl.
    tp = thread_pages.withColumn("video_id", tag("video_id"))
    rp = reply_pages.withColumn("video_id", tag("video_id")).withColumn("parent_id", tag("parent_id"))
    t_items = yt.thread_items(tp).withColumn("id", F.concat(F.substring_index("post_id", "/", 1), F.lit("/"), F.col("id")))
    r_items = yt.reply_items(rp).withColumn("id", F.concat(F.substring_index("post_id", "/", 1), F.lit("/"), F.col("id")))
    threads = yt.threads_from_items(t_items)
    replies = yt.replies_from_items(r_items)
    capped = top_comments_per_video(tp, rp, threads, replies, t_items, r_items, k)
    kept_threads = capped.where(F.col("depth") == 0)
    kept_replies = yt.replies_for_threads(capped.where(F.col("depth") == 1), kept_threads)
    day_comments = yt.union_youtube(kept_threads, kept_replies)
    strip = lambda c: F.when(F.col(c).isNotNull(), F.substring_index(F.col(c), "/", -1))
    comments = day_comments.select(
        "platform_id", strip("post_id").alias("post_id"), strip("id").alias("id"),
        strip("parent_id").alias("parent_id"), "depth", "author", "body", "timestamp", "score", "seq",
        F.to_date(F.substring_index(F.col("id"), "/", 1)).alias("run_date"),
    )
    comments = comments.join(posts.select("platform_id", "post_id", "run_date").distinct(),
                             ["platform_id", "post_id", "run_date"], "left_semi")
    labelled = label_comments(comments, models, key=["platform_id", "id", "run_date"])
    return daily_runs(wh, "youtube-daily", posts, labelled, video_rejects(land, with_day=True))
