import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from chatterlake import catalog, reports
from chatterlake.plans import jobs
from chatterlake.sources.landing import Landing
from chatterlake.sources.schemas import LANDING_TIME
from chatterlake.streaming.increment import Snapshot

NODES = "id string, parent_id string, post_id string, kind string, seq long, tick long"


def test_transcript_has_every_comment_in_its_place(spark, data_dir):
    rows = reports.discussion_transcript(spark, os.path.join(data_dir, "sf0.001")).collect()
    places = {}
    for r in rows:
        places.setdefault((r["platform_id"], r["post_id"]), []).append(r["position"])
    assert rows and all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


@pytest.mark.parametrize("day", [dt.date(2026, 3, 9), dt.date(2026, 3, 19), dt.date(2026, 3, 30)])
def test_ledger_states_what_a_backfill_of_the_day_would_hold(spark, data_dir, day):
    root = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, root)
    ledger = {r["platform_id"]: r for r in reports.run_ledger(spark, root).where(F.col("run_date") == day).collect()}
    then = Snapshot(spark, {t: land.read(t).where(F.to_date(c) <= F.lit(day)) for t, c in LANDING_TIME.items()})
    posts = catalog.selected_posts(then)
    comments = jobs.forum_comments(then).unionByName(jobs.video_comments(then)).join(posts, ["platform_id", "post_id"], "left_semi")
    for rows, column in ((posts, "posts"), (comments, "comments")):
        held = {r["platform_id"]: r["count"] for r in rows.groupBy("platform_id").count().collect()}
        assert {p: r[column] for p, r in ledger.items()} == {p: held.get(p, 0) for p in ledger}


def test_ledger_counts_add_up(spark, data_dir):
    before = {}
    for r in reports.run_ledger(spark, os.path.join(data_dir, "sf0.01")).orderBy("run_date").collect():
        assert r["comments"] == before.get(r["platform_id"], 0) + r["new_comments"] - r["removed_comments"]
        before[r["platform_id"]] = r["comments"]
    assert min(before.values()) > 0


def version(comment, post, label, day, tombstone=False):
    at = dt.datetime(2026, 3, day, 22)
    return (comment, post, 1, None, None, None, "", "en", 0, 0, 0, at, tombstone), (comment, comment, 1, 0, 0.5, label, at, tombstone)
