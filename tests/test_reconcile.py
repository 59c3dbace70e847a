import os

from pyspark.sql import functions as F

from chatterlake import catalog, reports
from chatterlake.plans.reconcile import reconcile
from chatterlake.sources.landing import Landing


def test_every_landed_comment_is_accounted_for(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, root)
    rows = {(r["platform_id"], r["comment_id"]): r for r in reports.reconcile_warehouse(spark, root).collect()}
    assert all(r["stored"] == (r["reason"] is None) for r in rows.values())

    nodes = {}
    for n in sorted(land.read("reddit_comment_nodes").collect(), key=lambda n: n["seq"]):
        nodes[n["id"]] = n
    comments = {i: n for i, n in nodes.items() if n["kind"] == "t1"}
    chosen = {(p["platform_id"], p["post_id"]) for p in catalog.dedup_posts(spark, root).collect()}
    reachable = {r["id"] for r in catalog.flatten_comment_tree(spark, root).collect()}

    def reason(i, n):
        if (1, n["post_id"]) not in chosen:
            return "post_not_selected"
        return "unreachable" if i not in reachable else "author_deleted" if n["author"] is None else None

    assert {i: r["reason"] for (p, i), r in rows.items() if p == 1} == {i: reason(i, n) for i, n in comments.items()}
    pages = [*land.read("youtube_thread_pages").collect(), *land.read("youtube_reply_pages").collect()]
    assert {i for p, i in rows if p == 2} == {i["id"] for p in pages if p["error_reason"] is None for i in p["items"] or [] if i["id"]}
    timed = {r["id"] for r in catalog.union_youtube(spark, root).collect()}
    assert all(i not in timed for (_, i), r in rows.items() if r["reason"] == "bad_timestamp")
    assert all(i in timed for (p, i), r in rows.items() if p == 2 and r["reason"] in (None, "not_kept"))


def test_lost_and_wrongly_kept_comments_are_faults(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    sound = reports.reconcile_warehouse(spark, root)
    lost, kept = (sound.where(w).agg(F.min(F.struct("platform_id", "comment_id")).alias("c")).select("c.*") for w in ("stored", "NOT stored"))
    stored = sound.where("stored").select("platform_id", "comment_id").exceptAll(lost).unionByName(kept)
    faults = reconcile(Landing(spark, root), catalog.selected_posts(Landing(spark, root)), stored).where("stored != (reason IS NULL)")
    assert {tuple(r) for r in faults.select("platform_id", "comment_id").collect()} == {tuple(r) for r in lost.unionByName(kept).collect()}
