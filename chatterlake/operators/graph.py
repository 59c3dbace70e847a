"""Who-replied-to-whom graphs: connected components and PageRank as iterative Spark joins.

Vertices are (platform_id, author); edges come from a reply's author to its parent's author.
Every round is one join and one aggregation, combined map-side, so a user with a huge number of
edges never lands whole in one task; each round's state is written to the shared checkpoint
folder to keep plans short and recovery cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.threads import parent_context
from chatterlake.session import cut_lineage


def authored(comments: DataFrame) -> DataFrame:
    """What the reply graph needs of ``comments``, written once, since vertices and edges both come from it."""
    return cut_lineage(comments.select("platform_id", "id", "parent_id", "depth", "author", "timestamp"))


def reply_edges(comments: DataFrame) -> DataFrame:
    """(platform_id, src, dst, weight): replies by ``src`` to comments by ``dst`` (src != dst)."""
    c = parent_context(comments, "id").where(
        F.col("parent_found") & F.col("author").isNotNull() & F.col("parent_author").isNotNull()
        & (F.col("author") != F.col("parent_author"))
    )
    return c.groupBy("platform_id", F.col("author").alias("src"), F.col("parent_author").alias("dst")).agg(
        F.count("*").alias("weight")
    )


def vertices(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("author").isNotNull()).select("platform_id", F.col("author").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, root): the smallest vertex reachable from every vertex of the undirected ``edges``.

    ``edges`` has two columns, u and v, of any one orderable type; loops and repeats are fine.
    Alternates large-star steps (a vertex's larger neighbours are hung below its smallest
    neighbour) with small-star steps (the same for its smaller neighbours) until the edges no
    longer change; they are then one star per component. The number of rounds grows with the
    logarithm of the graph's size, not with its diameter.
    """
    def hang(larger, smaller):
        return F.struct(larger.alias("a"), smaller.alias("b"))

    def settle(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.where("a <> b").distinct())

    def mark(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = settle(edges.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b")))
    before, now = None, mark(links)
    while now != before:
        lowest = links.groupBy(F.col("b").alias("at")).agg(F.min("b").alias("low")).unionByName(
            links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        ).groupBy("at").agg(F.min("low").alias("low"))
        links = settle(links.join(lowest, links.b == lowest["at"]).select("a", F.col("low").alias("b")))
        lowest = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        links = settle(links.join(lowest, links.a == lowest["at"]).select(
            F.explode(F.array(hang(F.col("a"), F.col("low")), hang(F.col("b"), F.col("low")))).alias("e")
        ).select("e.*"))
        before, now = now, mark(links)
    roots = links.select(F.col("b").alias("v"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("v"), F.col("b").alias("root")).unionByName(roots)


def reply_graph_components(comments: DataFrame) -> DataFrame:
    """Per (platform, author): its component (smallest author in it) and the component's size.

    Authors compare by code point; an author without replies either way is its own component.
    """
    def vertex(name):
        return F.struct("platform_id", F.col(name).alias("author"))

    comments = authored(comments)
    verts = vertices(comments)
    found = connected_components(reply_edges(comments).select(vertex("src").alias("u"), vertex("dst").alias("v")))
    comps = cut_lineage(verts.join(
        found.select("v.platform_id", F.col("v.author").alias("v"), F.col("root.author").alias("label")),
        ["platform_id", "v"], "left"
    ).select("platform_id", "v", F.coalesce("label", "v").alias("label")))
    sizes = comps.groupBy("platform_id", "label").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, ["platform_id", "label"]).select(
        "platform_id", F.col("v").alias("author"), F.col("label").alias("component"), "component_size"
    )


def pagerank(verts: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6,
             max_rounds: int = 1000, check_every: int = 10) -> DataFrame:
    """Weighted PageRank per platform; dangling rank is spread evenly. Scores sum to 1 a platform.

    Iterates r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N). What is left of the error is
    about d/(1-d) times a round's change, so rounds stop once no score changes by more than
    ``rel_tol`` of itself over that factor. The rule is the same for graphs of every size.
    Vertices get numbers, and the links stay dealt by their source for all rounds, so that a round
    moves only numbers and scores. Every round's scores are written to the checkpoint folder; the
    stopping bound is checked every ``check_every`` rounds.
    """
    spark = verts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tol = rel_tol * (1 - damping) / damping / 10
    edges = cut_lineage(edges)
    n = verts.groupBy("platform_id").agg(F.count("*").alias("n"))
    out_w = edges.groupBy("platform_id", F.col("src").alias("v")).agg(F.sum("weight").alias("W"))
    named = cut_lineage(verts.join(F.broadcast(n), "platform_id").join(out_w, ["platform_id", "v"], "left").withColumn(
        "key", F.monotonically_increasing_id()))
    source = named.select("platform_id", F.col("v").alias("src"), F.col("key").alias("from"), "W")
    target = named.select("platform_id", F.col("v").alias("dst"), F.col("key").alias("to"))
    links = edges.join(source, ["platform_id", "src"]).join(target, ["platform_id", "dst"]).select(
        "from", "to", (F.col("weight") / F.col("W")).alias("p")).repartition(parts, "from").persist()
    base = named.select("key", "platform_id", "n", F.col("W").isNotNull().alias("has_out")).repartition(parts, "key").persist()
    rank = base.select("key", "platform_id", "has_out", (F.lit(1.0) / F.col("n")).alias("r"))
    try:
        for rounds in range(1, max_rounds + 1):
            before = rank
            dangling = rank.where(~F.col("has_out")).groupBy("platform_id").agg(F.sum("r").alias("D"))
            given = links.join(rank.select(F.col("key").alias("from"), "r"), "from").groupBy(F.col("to").alias("key")).agg(
                F.sum(F.col("r") * F.col("p")).alias("c"))
            rank = cut_lineage(base.join(given, "key", "left").join(F.broadcast(dangling), "platform_id", "left").select(
                "key", "platform_id", "has_out",
                ((1 - damping) / F.col("n") + damping * (F.coalesce("c", F.lit(0.0)) + F.coalesce("D", F.lit(0.0)) / F.col("n"))).alias("r")))
            if rounds % check_every == 0:
                change = F.abs(F.col("r") - F.col("r_prev")) / F.col("r")
                if (rank.join(before.select("key", F.col("r").alias("r_prev")), "key").agg(F.max(change)).first()[0] or 0.0) < tol:
                    break
        else:
            raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
    finally:
        links.unpersist()
        base.unpersist()
    return rank.join(named.select("key", F.col("v").alias("author")), "key").select("platform_id", "author", F.col("r").alias("rank_score"))


def user_reply_rank(comments: DataFrame) -> DataFrame:
    comments = authored(comments)
    return pagerank(vertices(comments), reply_edges(comments))
