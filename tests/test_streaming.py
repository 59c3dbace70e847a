import os

from chatterlake.plans import jobs
from chatterlake.plans.reports import warehouse_current
from chatterlake.plans.warehouse import Warehouse
from chatterlake.sources.landing import Landing
from chatterlake.streaming.increment import run_increment

FIXED = ["platform_id", "comment_id", "post_id", "username", "post_title", "day_of_week", "platform_name",
         "comment_text"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*FIXED).collect())


def test_stream_equals_backfill_and_restart_adds_nothing(spark, data_dir, scratch):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    models = jobs.fit_models(land)
    streamed = Warehouse(spark, os.path.join(scratch, "streamed"))
    checkpoint = os.path.join(scratch, "checkpoint")
    run_increment(spark, land, streamed, checkpoint, models)
    first = rows(warehouse_current(streamed))

    batch = Warehouse(spark, os.path.join(scratch, "batch"))
    jobs.reddit_backfill(land, batch, jobs.DEFAULT_RUN_TS, models)
    jobs.youtube_backfill(land, batch, jobs.DEFAULT_RUN_TS, models)
    assert first == rows(warehouse_current(batch))
    assert len(first) == len({(r[0], r[1]) for r in first})

    commits = streamed.commits().count()
    assert commits > 0
    run_increment(spark, land, streamed, checkpoint, models)
    assert rows(warehouse_current(streamed)) == first
    assert streamed.commits().count() == commits


def test_window_rerun_replaces_its_own_output(spark, data_dir, scratch):
    import datetime as dt

    from chatterlake.streaming.increment import Incremental

    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc = Incremental(spark, wh, jobs.fit_models(land))
    start, end = dt.datetime(2026, 3, 20), dt.datetime(2026, 3, 21)
    inc.rerun_window(land, start, end, dt.datetime(2026, 3, 20, 22))
    once = rows(warehouse_current(wh))
    inc.rerun_window(land, start, end, dt.datetime(2026, 3, 20, 22))
    assert rows(warehouse_current(wh)) == once
    assert wh.commits().count() == 1


def folders(spark, land, root, split):
    """The landed tables as folders of files: one file for each value of ``split`` (0 or 1)."""
    from chatterlake.streaming.increment import STREAMED

    for part in (0, 1):
        for table in STREAMED:
            land.read(table).where(split(table) == part).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
    return Landing(spark, root)


def test_days_split_over_micro_batches_and_late_files_lose_nothing(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    whole = Landing(spark, os.path.join(data_dir, "sf0.001"))
    models = jobs.fit_models(whole)
    post = {"reddit_comment_nodes": "post_id", "reddit_submissions": "id", "youtube_thread_pages": "video_id",
            "youtube_reply_pages": "video_id", "youtube_search_pages": "request_id"}
    land = folders(spark, whole, os.path.join(scratch, "landed"), lambda t: F.pmod(F.xxhash64(post[t]), F.lit(2)))
    streamed = Warehouse(spark, os.path.join(scratch, "streamed"))
    run_increment(spark, land, streamed, os.path.join(scratch, "checkpoint"), models, max_files_per_trigger=1)

    batch = Warehouse(spark, os.path.join(scratch, "batch"))
    jobs.reddit_backfill(whole, batch, jobs.DEFAULT_RUN_TS, models)
    jobs.youtube_backfill(whole, batch, jobs.DEFAULT_RUN_TS, models)
    keys = lambda wh: sorted((r.platform_id, r.comment_id) for r in wh.current("comment_dim").select("platform_id", "comment_id").collect())
    assert keys(streamed) == keys(batch)


def test_rerun_of_a_middle_window_leaves_other_comments_alone(spark, data_dir, scratch):
    import datetime as dt

    from chatterlake.streaming.increment import Incremental, comment_landings

    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    models = jobs.fit_models(land)
    run_increment(spark, land, wh, os.path.join(scratch, "checkpoint"), models)
    before = rows(warehouse_current(wh))
    versions = {(r.platform_id, r.comment_id): r.version for r in wh.current("comment_dim").collect()}
    start, end = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 25)
    Incremental(spark, wh, models).rerun_window(land, start, end, jobs.DEFAULT_RUN_TS)
    assert rows(warehouse_current(wh)) == before
    inside = {(r.platform_id, r.id) for r in comment_landings(land).collect() if start <= r.last_landed_at < end}
    now = {(r.platform_id, r.comment_id): r.version for r in wh.current("comment_dim").collect()}
    written = {k for k, v in now.items() if v == jobs.DEFAULT_RUN_TS}
    assert written and written <= inside
    assert all(now[k] == versions[k] for k in now.keys() - written)


def test_files_in_landing_order_give_the_same_runs_as_one_file(spark, data_dir, scratch):
    """Also that no run sees what lands later: texts, labels and versions are equal run by run."""
    from pyspark.sql import functions as F

    from chatterlake.sources.schemas import LANDING_TIME

    whole = Landing(spark, os.path.join(data_dir, "sf0.001"))
    models = jobs.fit_models(whole)
    land = folders(spark, whole, os.path.join(scratch, "landed"), lambda t: (F.to_date(LANDING_TIME[t]) > "2026-03-16").cast("int"))
    stored = []
    for name, source, files in (("one", whole, None), ("two", land, 1)):
        wh = Warehouse(spark, os.path.join(scratch, name))
        run_increment(spark, source, wh, os.path.join(scratch, f"{name}-checkpoint"), models, max_files_per_trigger=files)
        facts = wh.rows("sentiment_fact").select("comment_id", "version", "sentiment_label", "sentiment_score", "tombstone")
        texts = wh.rows("comment_dim").select("comment_id", "version", "comment_text", "comment_depth", "tombstone")
        stored.append([sorted(map(tuple, t.collect())) for t in (facts, texts)])
        assert wh.current("comment_dim").count() == 527
    assert stored[0] == stored[1]
