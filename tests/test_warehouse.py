import datetime as dt
import os

from pyspark.sql import functions as F

from chatterlake.plans import jobs
from chatterlake.plans.reports import current_star
from chatterlake.plans.warehouse import Warehouse
from chatterlake.sources.landing import Landing

RUN = dt.datetime(2026, 3, 31)


def snapshot(wh):
    return {t: sorted(map(tuple, wh.current(t).collect()), key=repr)
            for t in ["post_dim", "comment_dim", "user_dim", "time_dim", "sentiment_fact", "platform_dim"]}


def test_backfill_is_repeatable_and_keys_are_unique(spark, data_dir, scratch):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    models = jobs.fit_models(land)
    first = jobs.reddit_backfill(land, wh, RUN, models)
    n = first.count()
    assert n > 0
    assert first.select("platform_id", "comment_id").distinct().count() == n
    assert first.where(F.col("user_id").isNull()).count() == 0
    before = snapshot(wh)
    jobs.reddit_backfill(land, wh, RUN, models)
    assert snapshot(wh) == before
    star = current_star(wh)
    assert star.count() == n
    assert star.where(F.col("day_of_week").isNull() | F.col("platform_name").isNull()).count() == 0


def test_empty_batch_writes_nothing(spark, scratch):
    root = os.path.join(scratch, "wh")
    wh = Warehouse(spark, root)
    empty = spark.createDataFrame([], "platform_id int, post_id string, title string, body string, url string, "
                                      "timestamp timestamp, score bigint")
    assert jobs.load_run(wh, "r1", empty, None, RUN) is False
    assert not os.path.exists(root)
    assert wh.current("post_dim").count() == 0


def test_empty_rerun_replaces_the_earlier_output(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    # A made-up post.
    posts = spark.createDataFrame([(1, "p", "t", "b", "u", RUN, 3)], "platform_id int, post_id string, title string, body string, "
                                                                    "url string, timestamp timestamp, score bigint")
    assert jobs.load_run(wh, "r1", posts, None, RUN) and jobs.load_run(wh, "r2", posts.withColumn("post_id", F.lit("q")), None, RUN)
    assert jobs.load_run(wh, "r1", posts.limit(0), None, RUN)
    assert [r.post_id for r in wh.current("post_dim").collect()] == ["q"]


def test_unfinished_run_stays_invisible(spark, data_dir, scratch):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    posts = jobs.forum_posts(land)
    # A run that wrote its table but never committed must not be read.
    (jobs.star_tables(posts, None, RUN)["post_dim"].withColumn("run_id", F.lit("lost"))
     .withColumn("attempt", F.lit("a0")).write.partitionBy("run_id", "attempt").parquet(wh._path("post_dim")))
    assert wh.current("post_dim").count() == 0


def test_star_reads_only_the_dimensions_that_are_asked_for(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    labelled = spark.createDataFrame(
        [(1, "p", "c", None, 0, "ann", RUN, 1, 1, "Great battery", "en", "positive", 0.5)],
        "platform_id int, post_id string, id string, parent_id string, depth int, author string, timestamp timestamp, score long, "
        "seq long, comment_text string, language string, sentiment string, sentiment_score double")
    assert jobs.load_run(wh, "r1", None, labelled, RUN)
    star = current_star(wh, "platform_name", "sentiment_label")
    assert [tuple(r) for r in star.collect()] == [("reddit", "positive")]
    assert not any("comment_dim" in f or "user_dim" in f for f in star.inputFiles())
    assert [tuple(r) for r in current_star(wh, "username", "comment_text").collect()] == [("ann", "Great battery")]
