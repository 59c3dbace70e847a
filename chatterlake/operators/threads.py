"""Comment forests: depths, parents, reply context and subtree statistics.

A forest is an adjacency list (one row per node with its parent's id). Nothing groups a whole
post: a megathread can hold a large share of all comments, so every step joins on node ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.timefmt import epoch_to_timestamp
from chatterlake.session import cut_lineage, scratch_dir
from chatterlake.sources.reddit import REDDIT, current_nodes

_DONE, _OPEN, _DEAD = 0, 1, 2


def _resolve_depths(edges: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given as (id, post_id, parent, is_root), by pointer jumping.

    ``parent`` is the id of the node's parent (NULL if it names none); only a node of the same post
    counts. Each round replaces a node's pointer by its target's pointer, doubling the distance
    covered, so a forest of depth D needs about log2(D) rounds of one join each. Nodes that never
    reach a root (missing parent, or a cycle) are marked dead. Returns (id, depth, root_id, reachable).
    """
    # ``anc`` is the ancestor reached so far, and the root once a node is done.
    state = edges.select(
        "id",
        "post_id",
        F.when(F.col("is_root"), F.lit(_DONE))
        .when(F.col("parent").isNotNull(), F.lit(_OPEN))
        .otherwise(F.lit(_DEAD)).alias("st"),
        F.when(F.col("is_root"), F.col("id")).otherwise(F.col("parent")).alias("anc"),
        F.when(F.col("is_root"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
    )
    total = state.count()
    max_rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 2
    rounds = 0
    while True:
        open_rows = state.where(F.col("st") == _OPEN)
        if open_rows.isEmpty():
            break
        rounds += 1
        if rounds > max_rounds:
            state = state.withColumn(
                "st", F.when(F.col("st") == _OPEN, F.lit(_DEAD)).otherwise(F.col("st"))
            )
            break
        target = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        met = F.col("t_id").isNotNull()
        if rounds == 1:
            # Further up, everything is known to be of one post.
            met = F.coalesce(F.col("post_id") == F.col("t_post_id"), F.lit(False))
        stepped = open_rows.join(target, open_rows["anc"] == target["t_id"], "left").select(
            "id",
            F.when(met, F.col("t_st")).otherwise(F.lit(_DEAD)).alias("st"),
            F.when(met, F.col("t_anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
        )
        # Settled nodes stay in the table of the round that settled them.
        settled = state.where(F.col("st") != _OPEN).select("id", "st", "anc", "dist")
        state = settled.unionByName(cut_lineage(stepped))
    return state.select(
        "id",
        F.when(F.col("st") == _DONE, F.col("dist")).alias("depth"),
        F.when(F.col("st") == _DONE, F.col("anc")).alias("root_id"),
        (F.col("st") == _DONE).alias("reachable"),
    )


def forum_edges(nodes: DataFrame) -> DataFrame:
    """Parent links of landed comment nodes as they are now: (id, post_id, parent, is_root, author_deleted).

    A node is a root when its raw parent starts with 't3_'; a node 't1_X' hangs under X.
    """
    # Only what the walk needs is reduced to the latest landing.
    links = nodes.select("id", "post_id", "parent_id", F.col("author").isNull().alias("author_deleted"), "kind", "seq")
    return current_nodes(links).select(
        "id",
        "post_id",
        F.when(F.col("parent_id").startswith("t1_"), F.substring(F.col("parent_id"), 4, 1 << 30)).alias("parent"),
        F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("is_root"),
        "author_deleted",
    )


def flatten_comment_tree(nodes: DataFrame) -> DataFrame:
    """Walk every forest from its roots: one row per reachable current comment node.

    ``nodes`` are landed comment nodes (any number of landings per id). Returns (id, post_id,
    parent_id, depth, author_deleted, root_id); parent_id is NULL for roots and the unprefixed
    parent id otherwise. Depth has no upper limit.
    """
    edges = cut_lineage(forum_edges(nodes))
    depths = _resolve_depths(edges)
    return (
        edges.join(depths.where("reachable"), "id")
        .select(
            "id",
            "post_id",
            F.when(~F.col("is_root"), F.col("parent")).alias("parent_id"),
            F.col("depth").cast("int").alias("depth"),
            "author_deleted",
            "root_id",
        )
    )


def reddit_comments(nodes: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """Flat forum comment records with depth and parent, deleted authors dropped after depths.

    Placeholders never count; replies of deleted-author comments keep their depth and a
    parent_id naming the dropped node.
    """
    # The walk reads no bodies; the columns that a caller uses are looked up afterwards.
    tree = flatten_comment_tree(nodes) if tree is None else tree
    walked = tree.where(~F.col("author_deleted")).select("id", "parent_id", "depth")
    return current_nodes(nodes.drop("parent_id", "landed_at")).join(walked, "id").select(
        F.lit(REDDIT).alias("platform_id"),
        "post_id",
        "id",
        "parent_id",
        "depth",
        "author",
        "body",
        epoch_to_timestamp(F.col("created_utc")).alias("timestamp"),
        "score",
        "seq",
    )


def drop_deleted_authors(tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes of the walked tree with an author, flagging those whose parent lost its author."""
    authors = current_nodes(nodes).select("id", "author")
    t = tree.join(authors, "id")
    parents = tree.select(F.col("id").alias("parent_id"), F.col("author_deleted").alias("pdel"))
    return (
        t.where(F.col("author").isNotNull())
        .join(parents, "parent_id", "left")
        .select(
            "id", "post_id", "depth", "author",
            F.coalesce(F.col("pdel"), F.lit(False)).alias("parent_dropped"),
        )
    )


def parent_context(comments: DataFrame, body_col: str = "body", scope: tuple[str, ...] = (),
                   candidates: DataFrame | None = None) -> DataFrame:
    """Attach the direct parent's body to every reply found in the same batch.

    A left self equi-join on (platform_id, parent_id = id); ``depth >= 1`` sits in the join
    condition, so roots never get context even if their parent_id matches a row. The right side
    holds one row per key, so no row is multiplied. ``scope`` columns (such as a run date) must
    also match. ``candidates`` (default: the comments themselves) is where parents are looked
    up. Adds parent_found, parent_body, parent_timestamp and parent_author.
    """
    source = comments if candidates is None else candidates
    parents = source.select(
        *[F.col(c).alias(f"p_{c}") for c in scope],
        F.col("platform_id").alias("p_platform"),
        F.col("id").alias("p_id"),
        F.coalesce(F.col(body_col), F.lit("")).alias("parent_body"),
        F.col("timestamp").alias("parent_timestamp"),
        F.col("author").alias("parent_author"),
    )
    # Comments without a parent are dealt by their own id, so that they don't all meet in one task.
    dealt_by = F.coalesce(comments["parent_id"], comments["id"])
    # Ids alone decide where rows meet, so comments that were reduced by id needn't move as parents.
    cond = (
        (comments["platform_id"] <= parents["p_platform"])
        & (comments["platform_id"] >= parents["p_platform"])
        & (dealt_by == parents["p_id"])
        & comments["parent_id"].isNotNull()
        & (comments["depth"] >= 1)
    )
    for c in scope:
        cond = cond & (comments[c] == parents[f"p_{c}"])
    return comments.join(parents, cond, "left").select(
        *[comments[c] for c in comments.columns],
        F.col("p_id").isNotNull().alias("parent_found"),
        "parent_body",
        "parent_timestamp",
        "parent_author",
    )


def context_text(body: str = "body") -> F.Column:
    """Model input: the body, then ' [CONTEXT: <parent body>]' when a parent was found."""
    b = F.coalesce(F.col(body), F.lit(""))
    return F.when(
        F.col("parent_found"),
        F.concat(b, F.lit(" [CONTEXT: "), F.coalesce(F.col("parent_body"), F.lit("")), F.lit("]")),
    ).otherwise(b)


def thread_subtree_sizes(tree: DataFrame) -> DataFrame:
    """Per node of a walked forest: descendants, height and root, computed bottom-up by level.

    The forest is written once partitioned by depth, then each level reads only its own
    partition and the aggregates of the level below, so the total work is linear in the node
    count whatever the shape of the threads.
    """
    spark = tree.sparkSession
    levels_path = scratch_dir(spark, "levels")
    tree.select("id", "post_id", "parent_id", "depth", "root_id").write.partitionBy("depth").parquet(levels_path)
    levels = spark.read.parquet(levels_path)
    max_depth = levels.agg(F.max("depth")).first()[0]
    if max_depth is None:
        return spark.createDataFrame([], "id string, post_id string, descendants bigint, height int, root_id string")
    below = None
    results = []
    for d in range(max_depth, -1, -1):
        level = levels.where(F.col("depth") == d)
        if below is None:
            stats = level.select(
                "id", "post_id", "parent_id", "root_id",
                F.lit(0).cast("bigint").alias("descendants"), F.lit(0).alias("height"),
            )
        else:
            agg = below.groupBy(F.col("parent_id").alias("id")).agg(
                F.sum(F.col("descendants") + 1).alias("d"),
                F.max(F.col("height") + 1).alias("h"),
            )
            stats = level.join(agg, "id", "left").select(
                "id", "post_id", "parent_id", "root_id",
                F.coalesce(F.col("d"), F.lit(0)).cast("bigint").alias("descendants"),
                F.coalesce(F.col("h"), F.lit(0)).cast("int").alias("height"),
            )
        stats = cut_lineage(stats)
        results.append(stats)
        below = stats
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("id", "post_id", "descendants", "height", "root_id")


# Reference SQL (DuckDB): the walk from the roots over current non-placeholder nodes.
_WALK_SQL = """
WITH RECURSIVE cur AS (
  SELECT * FROM reddit_comment_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
n AS (SELECT * FROM cur WHERE kind = 't1'),
walk(id, post_id, parent, depth, root_id) AS (
  SELECT id, post_id, CAST(NULL AS VARCHAR), 0, id FROM n WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, c.post_id, w.id, w.depth + 1, w.root_id
  FROM n c JOIN walk w ON c.post_id = w.post_id AND c.parent_id = 't1_' || w.id
)
"""

FLATTEN_COMMENT_TREE_SQL = _WALK_SQL + """
SELECT w.id, w.post_id, w.parent AS parent_id, w.depth, n.author IS NULL AS author_deleted
FROM walk w JOIN n USING (id)
"""

DROP_DELETED_AUTHORS_SQL = _WALK_SQL + """
SELECT w.id, w.post_id, w.depth, n.author, coalesce(p.author IS NULL AND p.id IS NOT NULL, false) AS parent_dropped
FROM walk w JOIN n USING (id) LEFT JOIN n AS p ON p.id = w.parent
WHERE n.author IS NOT NULL
"""

THREAD_SUBTREE_SIZES_SQL = _WALK_SQL + """,
anc(id, ancestor, dist) AS (
  SELECT id, parent, 1 FROM walk WHERE parent IS NOT NULL
  UNION ALL
  SELECT a.id, w.parent, a.dist + 1 FROM anc a JOIN walk w ON w.id = a.ancestor WHERE w.parent IS NOT NULL
)
SELECT w.id, w.post_id, CAST(count(a.id) AS BIGINT) AS descendants,
       CAST(coalesce(max(a.dist), 0) AS INTEGER) AS height, w.root_id
FROM walk w LEFT JOIN anc a ON a.ancestor = w.id
GROUP BY w.id, w.post_id, w.root_id
"""
