import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from chatterlake.operators.graph import reply_edges, reply_graph_components, user_reply_rank, vertices
from chatterlake.plans import reports
from chatterlake.sources.landing import Landing
from chatterlake.catalog import comments_of

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def made_up_comments(spark):
    # Made-up reply threads: a and b reply to each other, c replies to b, d and e form their
    # own pair, f never replies, and a self-reply must not create an edge.
    rows = [
        ("1", None, 0, "a"), ("2", "1", 1, "b"), ("3", "2", 2, "a"), ("4", "2", 2, "c"),
        ("5", None, 0, "d"), ("6", "5", 1, "e"), ("7", None, 0, "f"), ("8", "7", 1, "f"),
        ("9", "missing", 1, "g"), ("10", "1", 1, None),
    ]
    return spark.createDataFrame(
        [(1, "p", i, p, d, a, "x", T0, 0, 0) for i, p, d, a in rows],
        "platform_id int, post_id string, id string, parent_id string, depth int, author string, "
        "body string, timestamp timestamp, score bigint, seq bigint")


def test_components_of_made_up_graph(spark):
    got = {r.author: (r.component, r.component_size) for r in reply_graph_components(made_up_comments(spark)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "g": ("g", 1)}


def union_find(verts, edges):
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            key = lambda v: (v[0], v[1].encode())
            parent[max(ra, rb, key=key)] = min(ra, rb, key=key)
    comp = {v: find(v) for v in verts}
    return comp


def test_components_match_union_find_on_landed_data(spark, data_dir):
    c = comments_of(Landing(spark, os.path.join(data_dir, "sf0.01")))
    got = {(r.platform_id, r.author): r.component for r in reply_graph_components(c).collect()}
    verts = [(r.platform_id, r.v) for r in vertices(c).collect()]
    edges = [((r.platform_id, r.src), (r.platform_id, r.dst)) for r in reply_edges(c).collect()]
    comp = union_find(verts, edges)
    # Components are named by their smallest member by code point.
    groups = {}
    for v, root in comp.items():
        groups.setdefault(root, []).append(v)
    expected = {}
    for members in groups.values():
        name = min((m[1] for m in members), key=lambda s: s.encode())
        for m in members:
            expected[m] = name
    assert got == expected


def test_pagerank_matches_dense_solution(spark, data_dir):
    c = comments_of(Landing(spark, os.path.join(data_dir, "sf0.01")))
    got = {(r.platform_id, r.author): r.rank_score for r in user_reply_rank(c).collect()}
    verts = [(r.platform_id, r.v) for r in vertices(c).collect()]
    edges = [(r.platform_id, r.src, r.dst, r.weight) for r in reply_edges(c).collect()]
    for pid in {p for p, _ in verts}:
        names = sorted(v for p, v in verts if p == pid)
        ix = {v: i for i, v in enumerate(names)}
        n = len(names)
        w = np.zeros((n, n))
        for p, s, d, wt in edges:
            if p == pid:
                w[ix[s], ix[d]] += wt
        out = w.sum(axis=1)
        m = np.zeros((n, n))
        for i in range(n):
            m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
        r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
        for v, i in ix.items():
            assert abs(got[(pid, v)] - r[i]) <= 1e-6 * r[i]
        assert abs(sum(got[(pid, v)] for v in names) - 1.0) < 1e-9


def test_sketches_within_their_bounds(spark, data_dir):
    c = comments_of(Landing(spark, os.path.join(data_dir, "sf0.01")))
    exact = {(r.platform_id, r.day): r.n for r in c.where(F.col("author").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("platform_id", F.to_date("timestamp").alias("day")).agg(F.countDistinct("author").alias("n")).collect()}
    for r in reports.approx_distinct_commenters_daily(c).collect():
        assert abs(r.commenters - exact[(r.platform_id, r.day)]) <= 0.05 * exact[(r.platform_id, r.day)]
    exact_post = {(r.platform_id, r.post_id): r.n for r in c.where(F.col("author").isNotNull())
                  .groupBy("platform_id", "post_id").agg(F.countDistinct("author").alias("n")).collect()}
    for r in reports.approx_post_commenters(c).collect():
        e = exact_post[(r.platform_id, r.post_id)]
        assert abs(r.commenters - e) <= (1 if e < 20 else 0.05 * e)
    lengths = {}
    for r in c.select("platform_id", F.length(F.coalesce("body", F.lit(""))).alias("n")).collect():
        lengths.setdefault(r.platform_id, []).append(r.n)
    for r in reports.approx_comment_length_quantiles(c).collect():
        s = sorted(lengths[r.platform_id])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            target = q * len(s)
            assert lo <= target + 0.01 * len(s) and hi >= target - 0.01 * len(s)


def test_review_sample_is_stratified_and_reproducible(spark, data_dir):
    c = comments_of(Landing(spark, os.path.join(data_dir, "sf0.01")))
    a = reports.review_sample(c, seed=7)
    b = reports.review_sample(c, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {(r.platform_id, r.day): r.n for r in c.where(F.col("timestamp").isNotNull())
             .groupBy("platform_id", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n")).collect()}
    got = {(r.platform_id, r.day): r.n for r in a.groupBy("platform_id", "day").agg(F.count("*").alias("n")).collect()}
    assert got == {k: min(10, v) for k, v in sizes.items()}
    other = {tuple(r) for r in reports.review_sample(c, seed=8).select("platform_id", "id").collect()}
    assert other != {tuple(r) for r in a.select("platform_id", "id").collect()}


def test_user_rank_reads_every_comment_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(author):
        read.add(1)
        return author

    comments = made_up_comments(spark).where("parent_id IS NULL")
    user_reply_rank(comments.withColumn("author", counted.asNondeterministic()("author"))).collect()
    assert read.value == comments.count()
