import datetime as dt

from pyspark.sql import functions as F

from chatterlake.operators.sentiment import label_sentiment
from chatterlake.operators.threads import (
    context_text, flatten_comment_tree, parent_context, reddit_comments, thread_subtree_sizes,
)
from chatterlake.sources.schemas import REDDIT_COMMENT_NODES

T0 = dt.datetime(2026, 3, 1, 22, 30)


def nodes(spark, rows):
    full = [(i, p, a, b, 1.0e9, s, "p1", k, n, T0) for n, (i, k, p, a, b, s) in enumerate(rows)]
    return spark.createDataFrame(full, REDDIT_COMMENT_NODES)


# Made-up comment tree: c2's author is deleted, m1 is a 'load more' placeholder.
TREE = [
    ("c1", "t1", "t3_p1", "alice", "Great battery", 12),
    ("c2", "t1", "t1_c1", None, "[deleted]", 1),
    ("c3", "t1", "t1_c2", "bob", "I disagree", -4),
    ("c4", "t1", "t1_c1", "carol", "Same here", 3),
    ("c5", "t1", "t1_c4", "alice", "Thanks", 0),
    ("m1", "more", "t1_c1", None, None, None),
]


def test_tree_depths_and_deleted_authors(spark):
    n = nodes(spark, TREE)
    tree = {r.id: (r.depth, r.parent_id) for r in flatten_comment_tree(n).collect()}
    assert tree == {"c1": (0, None), "c2": (1, "c1"), "c3": (2, "c2"), "c4": (1, "c1"), "c5": (2, "c4")}
    comments = {r.id: (r.depth, r.parent_id, r.score) for r in reddit_comments(n).collect()}
    assert comments == {"c1": (0, None, 12), "c3": (2, "c2", -4), "c4": (1, "c1", 3), "c5": (2, "c4", 0)}


def test_model_input_uses_direct_parent_only(spark):
    c = reddit_comments(nodes(spark, TREE))
    got = {r.id: r.m for r in parent_context(c).select("id", context_text().alias("m")).collect()}
    assert got == {
        "c1": "Great battery",
        "c3": "I disagree",
        "c4": "Same here [CONTEXT: Great battery]",
        "c5": "Thanks [CONTEXT: Same here]",
    }


def test_unreachable_and_cycles_are_left_out(spark):
    # Made-up dirty forest: a missing parent, a placeholder parent and a two-node cycle.
    rows = [
        ("r", "t1", "t3_p1", "a", "x", 1),
        ("x", "t1", "t1_nothere", "a", "x", 1),
        ("m", "more", "t1_r", None, None, None),
        ("y", "t1", "t1_m", "a", "x", 1),
        ("k1", "t1", "t1_k2", "a", "x", 1),
        ("k2", "t1", "t1_k1", "a", "x", 1),
        ("d", "t1", "t1_r", "a", "x", 1),
    ]
    got = {r.id: r.depth for r in flatten_comment_tree(nodes(spark, rows)).collect()}
    assert got == {"r": 0, "d": 1}


def test_deep_chain_depth_and_subtree_sizes(spark):
    depth = 40
    rows = [("n0", "t1", "t3_p1", "a", "x", 1)] + [
        (f"n{i}", "t1", f"t1_n{i - 1}", "a", "x", 1) for i in range(1, depth + 1)
    ]
    tree = flatten_comment_tree(nodes(spark, rows))
    got = {r.id: r.depth for r in tree.collect()}
    assert got == {f"n{i}": i for i in range(depth + 1)}
    sizes = {r.id: (r.descendants, r.height, r.root_id) for r in thread_subtree_sizes(tree).collect()}
    assert sizes["n0"] == (depth, depth, "n0")
    assert sizes[f"n{depth}"] == (0, 0, "n0")


def test_latest_landing_wins(spark):
    rows = [("c1", "t1", "t3_p1", "alice", "old", 1), ("c1", "t1", "t3_p1", "alice", "new", 5)]
    got = reddit_comments(nodes(spark, rows)).collect()
    assert [(r.body, r.score) for r in got] == [("new", 5)]


def test_labelling_keeps_rows_and_maps_labels(spark):
    c = reddit_comments(nodes(spark, TREE))
    out = label_sentiment(c)
    assert out.count() == c.count()
    assert {r.sentiment for r in out.collect()} <= {"negative", "neutral", "positive", "unknown"}
    assert all(0 <= r.sentiment_score <= 1 for r in out.collect())
    great = out.where(F.col("id") == "c1").first()
    assert great.sentiment == "positive"


def test_comments_without_parent_are_dealt_over_many_tasks(spark):
    c = reddit_comments(nodes(spark, [(f"c{i}", "t1", "t3_p1", "alice", "Great battery", 1) for i in range(200)]))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = parent_context(c).select("id", "parent_found", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == 200 and not any(r.parent_found for r in found)
    assert len({r.task for r in found}) > 1


def test_links_are_reduced_in_one_shuffle(spark):
    from chatterlake.operators.threads import forum_edges

    rows = [("a", "t3_p", "p", 1), ("b", "t1_a", "p", 2), ("b", "t1_a", "p", 3), ("c", "t1_a", "q", 4)]
    nodes = spark.createDataFrame(rows, "id string, parent_id string, post_id string, seq long").selectExpr(
        "*", "'u' AS author", "'t1' AS kind", "'x' AS body")
    edges = forum_edges(nodes)
    assert edges._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # A parent in another post is none.
    assert {r.id: r.depth for r in flatten_comment_tree(nodes).collect()} == {"a": 0, "b": 1}


def test_parents_stay_where_comments_were_reduced(spark):
    nodes = spark.createDataFrame([("a", None, 0, 1), ("b", "a", 1, 2)], "id string, parent_id string, depth int, seq long")
    latest = nodes.groupBy("id").agg(F.max_by(F.struct("parent_id", "depth"), "seq").alias("r")).select(F.lit(1).alias("platform_id"), "id", "r.*")
    c = latest.selectExpr("*", "id AS body", "NULL AS timestamp", "'u' AS author")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = parent_context(c).select("id", "parent_body")
        # Two reductions, and one shuffle of the comments to their parents.
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
        assert {tuple(r) for r in found.collect()} == {("a", None), ("b", "a")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
