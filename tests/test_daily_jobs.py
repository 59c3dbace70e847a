import datetime as dt
import os

from chatterlake.plans import jobs
from chatterlake.plans.warehouse import Warehouse
from chatterlake.sources.landing import Landing
from chatterlake.sources.schemas import LANDED
from chatterlake.streaming.increment import Snapshot

DAY = dt.datetime(2026, 3, 10, 22)
MADE = DAY.replace(tzinfo=dt.timezone.utc).timestamp() - 3600


def hit(post, made, day=DAY, rank=1):
    return post, f"title {post}", "", "url", made, 1, "sub", "word", 0, 0, rank, f"request {day}", day


def node(comment, parent, post, author, seq, landed=DAY):
    return comment, parent, author, f"good text {comment}", MADE, 3, post, "t1", seq, landed


def landing(spark, samples, hits, nodes):
    """A made-up landing zone of one forum."""
    frames = {"reddit_submissions": spark.createDataFrame(hits, LANDED["reddit_submissions"]),
              "reddit_comment_nodes": spark.createDataFrame(nodes, LANDED["reddit_comment_nodes"]), "language_samples": samples}
    return Snapshot(spark, frames)


def test_daily_runs_take_the_days_posts_and_replace_what_they_wrote(spark, data_dir, scratch):
    samples = Landing(spark, os.path.join(data_dir, "sf0.001")).read("language_samples")
    later = DAY + dt.timedelta(days=1)
    hits = [hit("new", MADE), hit("old", MADE - 2 * 86400, rank=2), hit("next", MADE + 86400, later)]
    nodes = [node("a", "t3_new", "new", "ann", 1), node("b", "t1_a", "new", "bob", 2), node("c", "t3_old", "old", "ann", 3),
             node("d", "t3_new", "new", None, 4), node("e", "t1_d", "new", "cy", 5), node("late", "t3_new", "new", "di", 6, later),
             node("f", "t3_next", "next", "ann", 7, later)]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    models = jobs.fit_models(landing(spark, samples, hits, nodes))
    found = jobs.reddit_daily(landing(spark, samples, hits, nodes), wh, models).collect()
    expected = {(DAY.date(), "a", None, 0), (DAY.date(), "b", "a", 1), (DAY.date(), "e", "d", 1), (later.date(), "f", None, 0)}
    assert {(r["run_date"], r["comment_id"], r["parent_comment_id"], r["comment_depth"]) for r in found} == expected
    assert {r["version"] for r in found} == {DAY, later}

    jobs.reddit_daily(landing(spark, samples, hits[:2], nodes), wh, models)  # the later day has no posts any more
    assert {r["comment_id"] for r in wh.current("comment_dim").collect()} == {"a", "b", "e"}


def test_comments_load_once_and_an_empty_batch_writes_nothing(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    schema = ("platform_id int, post_id string, id string, parent_id string, depth int, author string, body string, timestamp timestamp, "
              "score long, seq long, comment_text string, language string, sentiment string, sentiment_score double")
    rows = [(1, "p", "a", None, 0, "ann", "A", DAY, -4, 1, "a text", "en", "positive", 0.75), (2, "v", "a", None, 0, None, "B", DAY, 0, 1, "", "unknown", "neutral", 0.5)]
    assert jobs.load_comments(wh, spark.createDataFrame([], schema)).collect() == [] and wh.commits().count() == 0
    for _ in range(2):
        found = sorted(jobs.load_comments(wh, spark.createDataFrame(rows, schema)).collect())
        assert [(r["platform_id"], r["comment_id"], r["username"], r["comment_text"], r["engagement_score"], r["sentiment_label"], r["sentiment_score"])
                for r in found] == [(1, "a", "ann", "a text", -4, "positive", 0.75), (2, "a", None, "", 0, "neutral", 0.5)]
        assert [wh.current(t).count() for t in ("user_dim", "time_dim", "sentiment_fact", "post_dim")] == [1, 1, 2, 0]
