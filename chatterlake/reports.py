"""Reports and checks as functions of (spark, landing_root) returning a DataFrame.

Reports over the star schema first load it from the landing folder with both backfills; within
one Spark application the loaded warehouse of a landing folder is built once and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import catalog
from chatterlake.functions.text import clean_text
from chatterlake.functions.timefmt import epoch_to_timestamp
from chatterlake.operators import graph
from chatterlake.operators.reading_order import reading_order
from chatterlake.operators.threads import flatten_comment_tree, reddit_comments, thread_subtree_sizes as subtree_sizes
from chatterlake.plans import jobs, runs
from chatterlake.plans import reports as r
from chatterlake.plans.reconcile import reconcile
from chatterlake.plans.relabel import relabel
from chatterlake.plans.warehouse import Warehouse
from chatterlake.sources import reddit, youtube
from chatterlake.sources.landing import Landing
from chatterlake.sources.validation import validate_landing as landing_checks

_LOADED: dict[tuple[str, str], Warehouse] = {}


def loaded_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The star schema loaded from ``root`` by both backfills (built once per application)."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _LOADED:
        land = Landing(spark, root)
        wh = catalog.warehouse_for(spark, "loaded", root)
        models = jobs.fit_models(land)
        jobs.reddit_backfill(land, wh, jobs.DEFAULT_RUN_TS, models)
        jobs.youtube_backfill(land, wh, jobs.DEFAULT_RUN_TS, models)
        _LOADED[key] = wh
    return _LOADED[key]


_STREAMED: dict[tuple[str, str], Warehouse] = {}


def streamed_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The star schema built by the incremental loader from ``root`` (once per application)."""
    from chatterlake.streaming.increment import run_increment

    key = (spark.sparkContext.applicationId, root)
    if key not in _STREAMED:
        wh = catalog.warehouse_for(spark, "streamed", root)
        run_increment(spark, Landing(spark, root), wh)
        _STREAMED[key] = wh
    return _STREAMED[key]


def _star(spark, root, *columns: str) -> DataFrame:
    return r.current_star(loaded_warehouse(spark, root), *columns)


def _comments(spark, root) -> DataFrame:
    return catalog.comments_of(Landing(spark, root))


def warehouse_current(spark, root):
    """The current star rows of the warehouse the incremental loader built from the landing."""
    return r.warehouse_current(streamed_warehouse(spark, root))


def reconcile_warehouse(spark, root):
    """Whether each landed comment is stored in the incrementally built warehouse, and why it must not be."""
    return reconcile(Landing(spark, root), catalog.selected_posts(Landing(spark, root)), warehouse_current(spark, root))


def sentiment_by_platform_weekday(spark, root):
    """Comments per platform, weekday and sentiment label, with mean confidence per label."""
    return r.sentiment_by_platform_weekday(_star(spark, root, "platform_name", "day_of_week", "sentiment_label", "sentiment_score"))


def sentiment_daily_trend(spark, root):
    """Daily sentiment mix per platform with each label's share of the day."""
    return r.sentiment_daily_trend(_star(spark, root, "platform_id", "time", "sentiment_label"))


def post_sentiment_summary(spark, root):
    """Per stored post: comments, their split across labels and the deepest reply."""
    return r.post_sentiment_summary(_star(spark, root, "platform_id", "post_id", "sentiment_label", "sentiment_score", "comment_depth"))


def search_term_sentiment(spark, root):
    """Per search term: selected posts found and their comments' label split."""
    land = Landing(spark, root)
    return r.search_term_sentiment(land.read("search_terms"), catalog.dedup_hits(land), _star(spark, root, "platform_id", "post_id", "sentiment_label"))


def language_mix(spark, root):
    """Stored comments per platform and detected language."""
    return r.language_mix(_star(spark, root, "platform_id", "language"))


def reply_sentiment_transition(spark, root):
    """Counts of (parent label, reply label) pairs per platform."""
    return r.reply_sentiment_transition(_star(spark, root, "platform_id", "comment_id", "parent_comment_id", "sentiment_label"))


def top_negative_posts(spark, root):
    """The 20 posts per platform with the most negative comments."""
    wh = loaded_warehouse(spark, root)
    return r.top_negative_posts(r.post_sentiment_summary(r.current_star(wh, "platform_id", "post_id", "sentiment_label", "sentiment_score", "comment_depth")), wh.current("post_dim", "platform_id", "post_id", "title"))


def thread_depth_profile(spark, root):
    """Comments and authors per post and depth."""
    return r.thread_depth_profile(_comments(spark, root))


def top_authors(spark, root):
    """The 100 most active commenters per platform."""
    return r.top_authors(_comments(spark, root))


def user_activity(spark, root):
    """Per-user activity profile across all landed comments."""
    return r.user_activity(_comments(spark, root))


def orphan_replies(spark, root):
    """Replies whose parent is missing from the comment table, and why."""
    land = Landing(spark, root)
    nodes = land.read("reddit_comment_nodes")
    return r.orphan_replies(nodes, flatten_comment_tree(nodes), youtube.youtube_replies(land),
                            youtube.youtube_threads(land))


def late_arrivals(spark, root):
    """Forum comments that landed runs late, or before their parent."""
    return r.late_arrivals(Landing(spark, root).read("reddit_comment_nodes"))


def comment_revisions(spark, root):
    """Forum comments landed in more than one version."""
    return r.comment_revisions(Landing(spark, root).read("reddit_comment_nodes"))


def search_overlap(spark, root):
    """Per post: how many searches, terms and days found it."""
    land = Landing(spark, root)
    return r.search_overlap(reddit.reddit_posts(land), youtube.youtube_videos(land))


def video_comment_coverage(spark, root):
    """Per video: how completely its comments were collected."""
    land = Landing(spark, root)
    return r.video_comment_coverage(land.read("youtube_thread_pages"), youtube.youtube_threads(land),
                                    youtube.youtube_replies(land))


def thread_subtree_sizes(spark, root):
    """Per forum comment: nodes below it, height of its subtree and its root."""
    return subtree_sizes(flatten_comment_tree(Landing(spark, root).read("reddit_comment_nodes")))


def reply_graph_components(spark, root):
    """Users grouped into connected components of the who-replied-to-whom graph."""
    return graph.reply_graph_components(_comments(spark, root))


def user_reply_rank(spark, root):
    """PageRank of users in the reply graph."""
    return graph.user_reply_rank(_comments(spark, root))


def approx_distinct_commenters_daily(spark, root):
    """Estimated distinct commenters per platform and UTC day."""
    return r.approx_distinct_commenters_daily(_comments(spark, root))


def approx_comment_length_quantiles(spark, root):
    """Estimated median, 90th and 99th percentile comment length per platform."""
    return r.approx_comment_length_quantiles(_comments(spark, root))


def approx_post_commenters(spark, root):
    """Estimated distinct commenters per post."""
    return r.approx_post_commenters(_comments(spark, root))


def review_sample(spark, root, seed: int = 42):
    """A reproducible sample of up to 10 comments per platform and UTC day."""
    return r.review_sample(_comments(spark, root), seed)


def copypasta_texts(spark, root):
    """Cleaned texts posted many times across posts."""
    c = _comments(spark, root).withColumn("comment_text", clean_text(F.col("body")))
    return r.copypasta_texts(c)


def post_engagement(spark, root):
    """Per selected post: its score and the discussion it drew."""
    land = Landing(spark, root)
    return r.post_engagement(catalog.selected_posts(land), catalog.comments_of(land))


def hourly_activity(spark, root):
    """Comments per platform, UTC weekday and hour of day."""
    return r.hourly_activity(_comments(spark, root))


def keyword_trend(spark, root):
    """Per search term and run day: hits and new posts."""
    land = Landing(spark, root)
    return r.keyword_trend(reddit.reddit_posts(land), youtube.youtube_videos(land))


def deleted_comment_share(spark, root):
    """Per forum post: deleted and removed comments."""
    return r.deleted_comment_share(Landing(spark, root).read("reddit_comment_nodes"))


def word_sentiment(spark, root):
    """Which words go with negative or positive comments, per platform."""
    return r.word_sentiment(_star(spark, root, "platform_id", "sentiment_label", "comment_text"))


def emerging_words(spark, root, min_comments: int = 10, min_rise: int = 3):
    """Words that suddenly turn up in far more comments than in the week before."""
    c = _comments(spark, root).withColumn("comment_text", clean_text(F.col("body")))
    return r.emerging_words(c, Landing(spark, root).read("search_terms"), min_comments, min_rise)


def recrawl_plan(spark, root):
    """What the next collection must fetch again or for the first time."""
    land = Landing(spark, root)
    return r.recrawl_plan(catalog.dedup_hits(land), land.read("reddit_comment_nodes"), land.read("youtube_thread_pages"),
                          land.read("youtube_reply_pages"), youtube.youtube_threads(land))


def reply_latency(spark, root):
    """Delay between a comment and its direct parent, per platform and depth."""
    return r.reply_latency(_comments(spark, root))


def validate_landing(spark, root):
    """Every rejected landed record with its reason."""
    land = Landing(spark, root)
    return landing_checks(land, flatten_comment_tree(land.read("reddit_comment_nodes")))


def discussion_transcript(spark, root):
    """Every discussion in reading order, each comment followed by its replies."""
    land = Landing(spark, root)
    nodes = land.read("reddit_comment_nodes")
    tree = flatten_comment_tree(nodes)
    times = reddit.current_nodes(nodes).select("id", epoch_to_timestamp(F.col("created_utc")).alias("timestamp"))
    forum = tree.join(times, "id").select(F.lit(reddit.REDDIT).alias("platform_id"), "post_id", "id", "parent_id", "timestamp",
                                          (~F.col("author_deleted")).alias("visible"))
    threads, replies = youtube.youtube_threads(land), youtube.youtube_replies(land)
    answers = replies.join(threads.select("post_id", F.col("id").alias("parent_id")), ["post_id", "parent_id"], "left_semi")
    video = youtube.union_youtube(threads, answers)
    places = reading_order(forum.unionByName(video.select("platform_id", "post_id", "id", "parent_id", "timestamp", F.lit(True).alias("visible"))))
    comments = reddit_comments(nodes, tree).unionByName(video)
    return comments.join(places, ["platform_id", "id"]).select("platform_id", "post_id", "position", "id", "depth", "author", "body")


def run_ledger(spark, root):
    """Per landing day and platform: how many posts and comments its run added, removed and left."""
    land = Landing(spark, root)
    return runs.run_ledger(land, catalog.dedup_hits(land))


def sentiment_shift_alerts(spark, root, min_rise: float = 0.2):
    """Posts whose share of negative comments rose sharply between two consecutive daily runs."""
    return runs.sentiment_shift_alerts(streamed_warehouse(spark, root), min_rise)


def relabel_warehouse(spark, root, models=None, run_ts=jobs.DEFAULT_RUN_TS):
    """Old and new labels of every comment of an incrementally loaded warehouse after a change of models."""
    from chatterlake.streaming.increment import run_increment

    land = Landing(spark, root)
    wh = catalog.warehouse_for(spark, "relabelled", root)
    loaded = jobs.fit_models(land)
    run_increment(spark, land, wh, models=loaded)
    return relabel(wh, models or loaded, run_ts)


def thread_activity_stream(spark, root):
    """Replies per hour of every thread, kept up to date as comments stream in."""
    from chatterlake.session import scratch_dir
    from chatterlake.streaming.activity import thread_activity

    return thread_activity(spark, Landing(spark, root), scratch_dir(spark, "activity"))


def stream_new_users(spark, root):
    """First-time commenters detected as landed rows stream in."""
    from chatterlake.session import scratch_dir
    from chatterlake.streaming.live import new_users

    return new_users(spark, Landing(spark, root), scratch_dir(spark, "new-users"))


def stream_post_comment_counts(spark, root):
    """Running comment count per post as landings stream in."""
    from chatterlake.session import scratch_dir
    from chatterlake.streaming.live import post_comment_counts

    return post_comment_counts(spark, Landing(spark, root), scratch_dir(spark, "post-counts"))


def stream_sentiment_hourly(spark, root):
    """Hourly sentiment counts kept up to date as the incremental loader commits runs."""
    from chatterlake.session import scratch_dir
    from chatterlake.streaming.live import sentiment_hourly

    return sentiment_hourly(spark, streamed_warehouse(spark, root), scratch_dir(spark, "hourly"))
