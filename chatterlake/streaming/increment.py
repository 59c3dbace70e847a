"""Daily incremental loading of the warehouse from the landed tables, read as streams.

All five landed tables are read as one stream (each row wrapped with its source table and
landing time) and processed with ``foreachBatch``. A run is one landing day of one micro-batch;
runs are numbered in the order in which they happen. Per micro-batch:

1. the raw rows are appended to a landed history under the warehouse, with their run;
2. new comment nodes attach to the stored forest, also those that waited for them;
3. the comments that may have changed are looked up, and their state after every run is worked
   out as validity intervals, so every run sees what had landed by then and nothing later;
4. each run's new and changed comments are labelled, with their parents' text of that run, and
   comments that disappeared get a tombstone;
5. all runs are written in one go and committed.

What a replayed micro-batch (after a failure) reads and writes doesn't depend on its first attempt.
The stream's checkpoint records which files were processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.text import clean_text
from chatterlake.operators.forest import grow
from chatterlake.operators.history import changes, forum_states, video_states
from chatterlake.operators.language import label_language
from chatterlake.operators.selection import (
    comments_for_posts, dedup_posts, select_posts, top_posts_per_search, top_videos_per_query,
)
from chatterlake.operators.sentiment import label_sentiment
from chatterlake.plans import jobs, star
from chatterlake.plans.warehouse import Warehouse
from chatterlake.session import cut_lineage
from chatterlake.sources.landing import Landing
from chatterlake.sources.reddit import reddit_posts
from chatterlake.sources.schemas import LANDED, LANDING_TIME
from chatterlake.sources.youtube import youtube_videos
from chatterlake.streaming.appended import Appended

STREAMED = list(LANDING_TIME)
# Columns whose change makes a stored comment or post be written again.
COMMENT_CONTENT = ["post_id", "username", "parent_comment_id", "comment_text", "engagement_score",
                   "comment_depth", "time_id"]
POST_CONTENT = ["title", "description", "url", "engagement_score", "time_id"]
# The same for comments that aren't in the warehouse's form yet.
RECORD_CONTENT = ["post_id", "author", "parent_id", "comment_text", "score", "depth", "timestamp"]
# A run's number: its micro-batch times this, and the days from 1970 to its landing day.
BATCH = 1_000_000
FOUND_SCHEMA = "platform_id int, post_id string, found long"


class Snapshot(Landing):
    """A landing zone whose tables are given DataFrames (history up to a run)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        object.__setattr__(self, "frames", frames)

    def read(self, table: str) -> DataFrame:
        return self.frames[table]


def landed_stream(spark: SparkSession, land: Landing, max_files_per_trigger: int | None = None,
                  tables: list[str] = STREAMED) -> DataFrame:
    """Landed tables as one stream of (src, landed_at, payload JSON), schemas declared."""
    parts = []
    for table in tables:
        reader = spark.readStream.schema(LANDED[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, name = land.stream_source(table)
        if name:
            reader = reader.option("pathGlobFilter", name)
        df = reader.parquet(folder)
        parts.append(df.select(
            F.lit(table).alias("src"),
            F.col(LANDING_TIME[table]).alias("landed_at"),
            F.to_json(F.struct(*df.columns)).alias("payload"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Incremental:
    """Daily runs into a warehouse; ``process_batch`` is the streaming query's batch function."""

    def __init__(self, spark: SparkSession, wh: Warehouse, models: jobs.Models, run_hour: int = jobs.RUN_HOUR):
        self.spark = spark
        self.wh = wh
        self.models = models
        self.run_hour = run_hour
        self.own = Appended(spark, wh.root)

    def history(self, table: str, batch_id: int) -> DataFrame:
        """The rows of ``table`` landed up to a micro-batch, each with its run in ``tick``."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LANDED[table].fields)
        return self.own.rows(f"landed/{table}", f"{fields}, tick long", batch_id).drop("batch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch to the landed history, then load every landing day it holds."""
        tick = (F.datediff(F.to_date("landed_at"), F.lit("1970-01-01")) + F.lit(batch_id * BATCH)).cast("long")
        batch = cut_lineage(batch.withColumn("tick", tick))
        fresh = {}
        for table in STREAMED:
            fresh[table] = batch.where(F.col("src") == table).select(F.from_json("payload", LANDED[table]).alias("r"), "tick").select("r.*", "tick")
            self.own.add(f"landed/{table}", fresh[table], batch_id)
        ticks = sorted(r["tick"] for r in batch.select("tick").distinct().collect())
        if ticks:
            self.run_days(ticks, fresh, batch_id)

    def run_days(self, ticks: list[int], fresh: dict[str, DataFrame], batch_id: int) -> None:
        """One run for every landing day of the micro-batch, all written and committed together.

        A day may be spread over several micro-batches, and a late file may bring rows of an
        earlier day: each adds runs of its own after the others and hides none.
        """
        first = batch_id * BATCH
        run_id = F.concat(F.lit("increment-"), F.date_format("day", "yyyyMMdd"), F.lit(f"-{batch_id:09d}"))
        version = F.to_timestamp(F.concat(F.col("day").cast("string"), F.lit(f" {self.run_hour:02d}:00:00")))
        day_of = lambda c: F.date_add(F.lit("1970-01-01"), (F.col(c) % BATCH).cast("int"))
        days = [dt.date(1970, 1, 1) + dt.timedelta(days=t - first) for t in ticks]

        posts = cut_lineage(self._posts_of(days, batch_id).withColumn("day", F.col("run_date")).withColumn("run_id", run_id))
        found = self.own.rows("found", FOUND_SCHEMA, batch_id - 1).groupBy("platform_id", "post_id").agg(F.min("found").alias("found"))
        new = posts.groupBy("platform_id", "post_id").agg((F.min(F.datediff("run_date", F.lit("1970-01-01"))) + first).cast("long").alias("found")) \
            .join(found, ["platform_id", "post_id"], "left_anti")
        new = cut_lineage(new)
        self.own.add("found", new, batch_id)
        found = found.unionByName(new)

        # Only the cleaned texts are stored, so the others go no further. States of either platform are
        # compared where they already lie, so they don't move once more for it.
        forum, videos = (changes(states.withColumn("comment_text", clean_text(F.col("body"))).drop("body"), RECORD_CONTENT)
                         for states in (self._forum(fresh, new, found, batch_id), self._videos(fresh, new, found, batch_id)))
        states = cut_lineage(forum.unionByName(videos))
        changed = states.where(F.greatest("start", "until") >= first)
        written = changed.where((F.col("added") | F.col("altered")) & (F.col("start") >= first)).withColumn("day", day_of("start"))
        labelled = self._labelled(written.drop("until", "added", "altered", "removed"), states).withColumn("run_id", run_id)
        labelled = cut_lineage(labelled)
        gone = changed.where(F.col("removed") & (F.col("until") >= first)).withColumn("day", day_of("until")).withColumn("run_id", run_id)

        run_ids = [f"increment-{d:%Y%m%d}-{batch_id:09d}" for d in days]
        tables = jobs.star_tables(posts, labelled, version, ("run_id",), run_ids)
        lost = gone.withColumn("language", F.lit(None).cast("string")).withColumn("sentiment", F.lit(None).cast("string")) \
            .withColumn("sentiment_score", F.lit(None).cast("double"))
        for name, build in (("comment_dim", star.comment_dim), ("sentiment_fact", star.sentiment_fact)):
            tables[name] = tables[name].unionByName(build(lost, version, ("run_id",)).withColumn("tombstone", F.lit(True)))
        self.wh.commit_runs(run_ids, tables)

    def _posts_of(self, days: list[dt.date], batch_id: int) -> DataFrame:
        """The posts that the searches of these days have found so far, one row for each day."""
        searches = {t: self.history(t, batch_id).where(F.to_date("requested_at").isin(days)).drop("tick")
                    for t in ("reddit_submissions", "youtube_search_pages")}
        snap = Snapshot(self.spark, searches)
        return dedup_posts(top_posts_per_search(reddit_posts(snap)), top_videos_per_query(youtube_videos(snap)))

    def _forum(self, fresh: dict[str, DataFrame], new: DataFrame, found: DataFrame, batch_id: int) -> DataFrame:
        """States of the forum comments that the micro-batch may have changed, and of their parents."""
        nodes = fresh["reddit_comment_nodes"]
        before = cut_lineage(self.own.forest(batch_id - 1))
        moved = grow(before, nodes)
        self.own.add("forest", moved, batch_id)
        forest = before.join(moved.select("id"), "id", "left_anti").unionByName(moved).where("top IS NULL")
        posts = new.where("platform_id = 1").select("post_id")
        ids = nodes.select("id").union(moved.where("top IS NULL").select("id")).union(forest.join(posts, "post_id", "left_semi").select("id"))
        placed = cut_lineage(forest.join(ids.distinct(), "id", "left_semi"))
        wanted = placed.select("id").union(placed.where("parent_id IS NOT NULL").select("parent_id")).distinct()
        wanted = cut_lineage(forest.join(wanted, "id", "left_semi"))
        rows = self.history("reddit_comment_nodes", batch_id).join(wanted.select("id"), "id", "left_semi")
        return forum_states(rows, wanted, found)

    def _videos(self, fresh: dict[str, DataFrame], new: DataFrame, found: DataFrame, batch_id: int) -> DataFrame:
        """States of all comments of the videos that the micro-batch has pages of, or has found."""
        touched = new.where("platform_id = 2").select(F.col("post_id").alias("video_id"))
        for table in ("youtube_thread_pages", "youtube_reply_pages"):
            touched = touched.union(fresh[table].select("video_id"))
        touched = cut_lineage(touched.distinct())
        pages = [self.history(t, batch_id).join(touched, "video_id", "left_semi") for t in ("youtube_thread_pages", "youtube_reply_pages")]
        return video_states(*pages, found)

    def _labelled(self, written: DataFrame, states: DataFrame) -> DataFrame:
        """``written`` with language and sentiment; a reply's context is its parent as stored in its run."""
        replies = written.where("parent_id IS NOT NULL").select("platform_id", F.col("parent_id").alias("id"), F.col("start").alias("run")).distinct()
        then = states.join(replies, ["platform_id", "id"]).where("start <= run AND (until IS NULL OR run < until)")
        parents = then.select("platform_id", "id", "comment_text", "timestamp", "author", F.col("run").alias("start"))
        with_language = label_language(written, self.models.language, "comment_text")
        return label_sentiment(with_language, self.models.sentiment, body_col="comment_text", scope=("start",), candidates=parents)

    def changes(self, history: dict[str, DataFrame], touched: DataFrame, before: dict[str, DataFrame],
                version, run_of: F.Column, run_ids: list[str], last_version: dt.datetime,
                last_run: str, scope: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> dict[str, DataFrame]:
        """The rows a run writes: new or changed posts and comments of the touched posts, new
        users and times, and tombstones for comments that disappeared.

        ``version`` and ``run_of`` may use the ``day`` column: the landing day of each row's data.
        A ``scope`` names (as platform_id and id) the comments and posts that may be written and
        the comments that may be dropped; its comments are labelled anew even where their content
        is equal.
        """
        frames = {}
        for table in STREAMED:
            h = history[table]
            key = {"reddit_comment_nodes": "post_id", "youtube_thread_pages": "video_id",
                   "youtube_reply_pages": "video_id"}.get(table)
            if key:
                plat = 1 if table.startswith("reddit") else 2
                h = h.join(touched.where(F.col("platform_id") == plat).select(F.col("post_id").alias(key)),
                           key, "left_semi")
            frames[table] = h
        snap = Snapshot(self.spark, frames)

        posts = select_posts(reddit_posts(snap), youtube_videos(snap)).join(
            touched, ["platform_id", "post_id"], "left_semi")
        comments = comments_for_posts(
            jobs.forum_comments(snap).unionByName(jobs.video_comments(snap)), posts)
        comments = comments.join(self._landing_days(snap), ["platform_id", "id"], "left")
        comments = cut_lineage(comments.withColumn("comment_text", clean_text(F.col("body"))))

        desired = star.comment_dim(comments.withColumn("language", F.lit(None).cast("string")), version)
        changed_keys = desired.select("platform_id", "comment_id", *COMMENT_CONTENT).join(
            before["comment_dim"].select("platform_id", "comment_id", *COMMENT_CONTENT),
            ["platform_id", "comment_id", *COMMENT_CONTENT], "left_anti",
        ).select("platform_id", F.col("comment_id").alias("id")) if scope is None else scope[0]
        changed = comments.join(changed_keys, ["platform_id", "id"], "left_semi")
        with_lang = label_language(changed, self.models.language, "comment_text")
        labelled = label_sentiment(with_lang, self.models.sentiment, body_col="comment_text",
                                   candidates=comments.select("platform_id", "id", "comment_text", "timestamp", "author"))
        labelled = cut_lineage(labelled.withColumn("run_id", run_of))
        posts = posts.withColumn("day", F.col("run_date")).withColumn("run_id", run_of)

        gone = before["comment_dim"].join(
            desired.select("platform_id", "comment_id"), ["platform_id", "comment_id"], "left_anti")
        if scope is not None:
            gone = gone.join(scope[2].withColumnRenamed("id", "comment_id"), ["platform_id", "comment_id"], "left_semi")
            posts = posts.join(scope[1].withColumnRenamed("id", "post_id"), ["platform_id", "post_id"], "left_semi")
        tables = jobs.star_tables(posts, labelled, version, ("run_id",), run_ids)
        tables["post_dim"] = tables["post_dim"].join(
            before["post_dim"].select("platform_id", "post_id", *POST_CONTENT),
            ["platform_id", "post_id", *POST_CONTENT], "left_anti")

        def tomb(df, cols):
            return (df.select(*cols).withColumn("version", F.lit(last_version))
                    .withColumn("tombstone", F.lit(True)).withColumn("run_id", F.lit(last_run)))

        tables["comment_dim"] = tables["comment_dim"].unionByName(tomb(gone, star.COMMENT_DIM_COLUMNS))
        tables["sentiment_fact"] = tables["sentiment_fact"].unionByName(tomb(
            before["sentiment_fact"].join(gone.select("platform_id", "comment_id"),
                                          ["platform_id", "comment_id"], "left_semi"), star.FACT_COLUMNS))
        tables["user_dim"] = tables["user_dim"].join(before["user_dim"].select("user_id"), "user_id", "left_anti")
        tables["time_dim"] = tables["time_dim"].join(before["time_dim"].select("time_id"), "time_id", "left_anti")
        return tables

    def _landing_days(self, snap: Snapshot) -> DataFrame:
        """(platform_id, id, day): the landing day of the row each comment record comes from."""
        nodes = snap.read("reddit_comment_nodes").groupBy("id").agg(
            F.max_by(F.to_date("landed_at"), "seq").alias("day")).select(F.lit(1).alias("platform_id"), "id", "day")
        threads = snap.read("youtube_thread_pages").select(
            F.to_date("requested_at").alias("d"), "seq", F.explode("items.id").alias("id"))
        replies = snap.read("youtube_reply_pages").select(
            F.to_date("requested_at").alias("d"), "seq", F.explode("items.id").alias("id"))
        video = threads.unionByName(replies).groupBy("id").agg(F.max_by("d", "seq").alias("day")).select(
            F.lit(2).alias("platform_id"), "id", "day")
        return nodes.unionByName(video)

    def _state_before(self, touched: DataFrame, runs: F.Column) -> dict[str, DataFrame]:
        """Current rows stored by the runs selected by ``runs`` (posts and comments: touched only)."""
        out = {}
        for table in ["comment_dim", "sentiment_fact", "post_dim", "user_dim", "time_dim"]:
            out[table] = _current(self.wh.rows(table).where(runs), table)
        out["comment_dim"] = out["comment_dim"].join(touched, ["platform_id", "post_id"], "left_semi")
        out["post_dim"] = out["post_dim"].join(touched, ["platform_id", "post_id"], "left_semi")
        return out

    def rerun_window(self, land: Landing, start: dt.datetime, end: dt.datetime, run_ts: dt.datetime) -> str:
        """Reprocess rows landed in [start, end) as one run replacing that window's earlier output.

        The comments and posts that landed last in the window are recomputed from everything
        landed before ``end`` and labelled anew; all others belong to other windows and stay as
        they are. The run id names the window, so running it again (or after a failure)
        replaces its rows.
        """
        run_id = f"window-{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"
        in_window = {t: land.read(t).where((F.col(LANDING_TIME[t]) >= F.lit(start)) & (F.col(LANDING_TIME[t]) < F.lit(end)))
                     for t in STREAMED}
        touched = cut_lineage(touched_posts(in_window))
        history = {t: land.read(t).where(F.col(LANDING_TIME[t]) < F.lit(end)) for t in STREAMED}
        before = self._state_before(touched, F.col("run_id") != F.lit(run_id))
        last_here = (F.col("last_landed_at") >= F.lit(start)) & (F.col("last_landed_at") < F.lit(end))
        comments, posts = (cut_lineage(d.where(last_here).select("platform_id", "id")) for d in (comment_landings(land), post_landings(land)))
        # A comment also lacks a record here if its post or parent landed later; only deleted ones are dropped.
        authors = history["reddit_comment_nodes"].groupBy("id").agg(F.max_by("author", "seq").alias("author"))
        deleted = authors.where(F.col("author").isNull()).select(F.lit(1).alias("platform_id"), "id")
        scope = comments, posts, comments.join(deleted, ["platform_id", "id"], "left_semi")
        tables = self.changes(history, touched, before, run_ts, F.lit(run_id), [run_id], run_ts, run_id, scope)
        self.wh.commit_runs([run_id], tables)
        return run_id


def touched_posts(frames: dict[str, DataFrame]) -> DataFrame:
    """(platform_id, post_id) of the posts that landed rows in ``frames`` refer to."""
    parts = [
        frames["reddit_comment_nodes"].select(F.lit(1).alias("platform_id"), "post_id"),
        frames["reddit_submissions"].select(F.lit(1).alias("platform_id"), F.col("id").alias("post_id")),
        frames["youtube_thread_pages"].select(F.lit(2).alias("platform_id"), F.col("video_id").alias("post_id")),
        frames["youtube_reply_pages"].select(F.lit(2).alias("platform_id"), F.col("video_id").alias("post_id")),
        frames["youtube_search_pages"].select(F.lit(2).alias("platform_id"), F.explode("items.id.videoId").alias("post_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("post_id").isNotNull()).distinct()


def post_landings(land: Landing) -> DataFrame:
    """(platform_id, id, last_landed_at): when each post was found last."""
    forum = land.read("reddit_submissions").select(F.lit(1).alias("platform_id"), "id", "requested_at")
    videos = land.read("youtube_search_pages").select(F.lit(2).alias("platform_id"), F.explode("items.id.videoId").alias("id"), "requested_at")
    return forum.unionByName(videos).groupBy("platform_id", "id").agg(F.max("requested_at").alias("last_landed_at"))


def comment_landings(land: Landing) -> DataFrame:
    """(platform_id, id, first_landed_at, last_landed_at): when each comment id first and last landed."""
    both = lambda at: (F.min(at).alias("first_landed_at"), F.max(at).alias("last_landed_at"))
    nodes = land.read("reddit_comment_nodes").where(F.col("kind") == "t1").groupBy("id").agg(
        *both("landed_at")).select(F.lit(1).alias("platform_id"), "id", "first_landed_at", "last_landed_at")
    threads = land.read("youtube_thread_pages").select("requested_at", F.explode("items.id").alias("id"))
    replies = land.read("youtube_reply_pages").select("requested_at", F.explode("items.id").alias("id"))
    video = threads.unionByName(replies).groupBy("id").agg(*both("requested_at")).select(
        F.lit(2).alias("platform_id"), "id", "first_landed_at", "last_landed_at")
    return nodes.unionByName(video)


def _current(rows: DataFrame, table: str) -> DataFrame:
    cols = [f.name for f in star.SCHEMAS[table].fields]
    key = star.KEYS[table]
    if "version" not in cols:
        return rows.select(*cols).dropDuplicates(key)
    rest = [c for c in cols if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct("version", "run_id")).alias("r")).select(
        *key, *[F.col("r")[c].alias(c) for c in rest])
    if "tombstone" in cols:
        latest = latest.where(~F.col("tombstone"))
    return latest


def run_increment(spark: SparkSession, land: Landing, wh: Warehouse, checkpoint: str | None = None,
                  models: jobs.Models | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet processed (``availableNow``), then stop."""
    models = models or jobs.fit_models(land)
    inc = Incremental(spark, wh, models)
    query = (
        landed_stream(spark, land, max_files_per_trigger).writeStream
        .foreachBatch(inc.process_batch)
        .option("checkpointLocation", checkpoint or f"{wh.root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
