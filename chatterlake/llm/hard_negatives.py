"""Hard negatives for contrastive training: rows of other labels that score nearly like a positive.

Vectors become whole numbers, so scores are exact and the same on every machine. Anchors and
candidates are cut into blocks; each pair of blocks is multiplied by one task, and leaves only the best
rows of every anchor, which are then merged. The positives are found first, since their scores set the
windows in which negatives are sought.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.session import cut_lineage

#: Below this size, a side of a product isn't halved any more.
LEAF = 32
#: Anchors that are multiplied together with a block's candidates.
TILE = 512
#: Scaled components reach this size at most, so that scores fit into 64 bits for up to 2,048 dimensions.
LARGEST = 1 << 22


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters instead of eight.

    Sides of odd length are padded with zeros. All sums are of whole numbers, hence exact.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    (m, k), n = a.shape, b.shape[1]
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    r, s, t = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :s], a[:r, s:], a[r:, :s], a[r:, s:]
    b11, b12, b21, b22 = b[:s, :t], b[:s, t:], b[s:, :t], b[s:, t:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    flat, sizes = vectors.combine_chunks(), np.zeros(len(vectors), np.int64)
    sizes[:] = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return out


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` highest scores among ``allowed``, equal ones by smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > most:
        at = at[scores[at] >= np.partition(scores[at], -most)[-most]]
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def scored(anchors: DataFrame, rows: DataFrame, block: int, choose: Callable, schema: str) -> DataFrame:
    """``choose(anchor, scores, ids, labels)`` for every anchor and block of rows, as rows of ``schema``.

    ``choose`` gets the anchor as a dict and gives tuples. Every anchor meets every row once.
    """
    across, down = (max(1, -(-d.count() // block)) for d in (anchors, rows))
    deal = lambda d, own, n, other, m: d.withColumn(own, F.expr(f"pmod(xxhash64(id), {n}L)")).withColumn(
        other, F.explode(F.expr(f"sequence(0L, {m - 1}L)")))
    left = deal(anchors, "across", across, "down", down).groupBy("across", "down")
    right = deal(rows, "down", down, "across", across).groupBy("across", "down")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        out: list[tuple[int, ...]] = []
        if len(mine) and len(theirs):
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (mine, theirs))
            candidates = matrix(theirs["vector"], width).T
            ids, labels = (theirs[c].to_numpy() for c in ("id", "label"))
            for at in range(0, len(mine), TILE):
                part = mine.slice(at, TILE)
                scores = strassen(matrix(part["vector"], width), candidates)
                for anchor, row in zip(part.drop_columns("vector").to_pylist(), scores):
                    out += choose(anchor, row, ids, labels)
        columns = zip(*out) if out else [()] * len(names)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns)})

    return left.cogroup(right).applyInArrow(run, schema)


def top(found: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    """The ``most`` best rows of every key with their ``rank``; Spark drops others before the shuffle, too."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), for the rows that can take part."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256,
                        lowest: tuple[int, int] = (4, 5), block: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that match ``anchor``.

    ``vectors`` has vec_id, embedding and label; ``anchor`` is a condition on ``id``. An anchor's
    positives are the other rows of its label with the highest inner products. For each, the highest
    rows of other labels are returned whose score is at most the positive's and at least ``lowest``
    (a fraction) of it; so a positive with a negative score has none. Smaller ids win ties.

    Rows with a null id, label, vector or component take no part, nor do components that aren't finite
    or are larger than 16,384 at the given scale. Vectors of different length are compared as if the
    shorter went on with zeros. Rows with the same id are never each other's positives. An empty table
    gives an empty result; further columns are ignored.
    """
    rows = cut_lineage(whole_vectors(vectors, scale))
    anchors = rows.where(anchor)

    def like(anchor, scores, ids, labels):
        at = best(scores, ids, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        return [(anchor["id"], int(ids[i]), int(scores[i])) for i in at]

    def unlike(anchor, scores, ids, labels):
        other, out = labels != anchor["label"], []
        for positive in anchor["positives"]:
            score = positive["score"]
            least = -(-score * lowest[0] // lowest[1])
            at = best(scores, ids, other & (scores >= least) & (scores <= score), negatives)
            out += [(anchor["id"], positive["id"], int(ids[i]), score, int(scores[i])) for i in at]
        return out

    found = scored(anchors, rows, block, like, "anchor_id long, positive_id long, score long")
    chosen = top(found, ["anchor_id"], "score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    windows = cut_lineage(anchors.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    pairs = scored(windows, rows, block, unlike,
                   "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return top(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
