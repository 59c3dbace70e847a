"""SimHash near-duplicate detection with a self-join of binary tries.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles' hashes
have it. Fingerprints that differ in few bits are found by walking a binary trie of fingerprints
against itself: node pairs go down together, collect the bits in which their paths differ and
are dropped as soon as they differ in more bits than allowed.

The trie is spread over the cluster by pigeonhole: of ``2 * max_bits`` equal parts of the
fingerprint, two fingerprints that differ in at most ``max_bits`` bits agree on at least
``max_bits`` whole parts. For every choice of that many parts, fingerprints equal on the chosen
parts form one small trie, so every task walks its tries in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.row_keys import drop_rows, keyed, row_key
from chatterlake.operators.graph import connected_components
from chatterlake.session import cut_lineage

BITS = 64
#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK = 1 << 15


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The SimHash of ``text``: 0 without words; fewer words than ``width`` are one shingle.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - width + 1)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([digest(s, seed) for s in shingles], np.uint64)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) for every row; the fingerprint is a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    ids = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, fingerprint long")


def walk_tries(prints: np.ndarray, tries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, of one trie whose ``prints`` differ in at most ``max_bits`` bits.

    ``tries`` numbers each fingerprint's trie; rows are sorted by trie, then fingerprint, without
    repeats. A trie node is a range of rows that share their leading bits, so a level splits
    every range where the next bit turns to 1. All tries go down a level together.
    """
    starts = np.flatnonzero(np.r_[True, tries[1:] != tries[:-1]])
    ends = np.r_[starts[1:], len(tries)]
    many = ends - starts > 1
    a0, a1 = starts[many], ends[many]
    b0, b1, differing = a0, a1, np.zeros(len(a0), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(BITS - 1, -1, -1):
        if not len(a0):
            break
        ones = np.r_[0, np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        a = a1 - (ones[a1] - ones[a0])
        b = b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        down = [(a0, a, b0, b, differing), (a, a1, b, b1, differing), (a0, a, b, b1, differing + 1),
                tuple(x[~same] for x in (a, a1, b0, b, differing + 1))]
        a0, a1, b0, b1, differing = (np.concatenate(x) for x in zip(*down))
        # A node paired with itself goes on only while it holds two fingerprints.
        live = (a1 > a0) & (b1 > b0) & (differing <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, differing = (x[live] for x in (a0, a1, b0, b1, differing))
        # Two single fingerprints need no further levels: compare the bits that are left.
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        rest = (prints[a0[leaf]] ^ prints[b0[leaf]]) & np.uint64((1 << bit) - 1)
        near = differing[leaf] + np.bitwise_count(rest) <= max_bits
        found.append((a0[leaf][near], b0[leaf][near]))
        a0, a1, b0, b1, differing = (x[~leaf] for x in (a0, a1, b0, b1, differing))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (starts[:0], starts[:0])
    return np.minimum(i, j), np.maximum(i, j)


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(u, v): every pair of different fingerprints within ``max_bits`` bits, once or more often.

    ``prints`` has one column, fingerprint, without repeats.
    """
    parts = max(2 * max_bits, 1)
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(parts), max_bits)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    copies = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared")).select(
        F.xxhash64("choice", "shared").alias("trie"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if carried is None else pa.concat_tables([carried, pa.Table.from_batches([batch])])
            tries = rows["trie"].to_numpy()
            whole = int(np.searchsorted(tries, tries[-1])) if len(tries) else 0
            carried = rows.slice(whole)
            yield from join(rows.slice(0, whole))
        if carried is not None:
            yield from join(carried)

    def join(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows) > 1:
            tries, keys = rows["trie"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((keys, tries))
            tries, keys = tries[order], keys[order]
            i, j = walk_tries(keys, tries, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys[i].view(np.int64)), pa.array(keys[j].view(np.int64))], ["u", "v"])

    return copies.repartition("trie").sortWithinPartitions("trie").mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, the document itself included. Texts without words (null, empty, white space) have
    fingerprint zero and link like any other. Repeated rows get equal results; a null doc_id is
    never a component's id unless no other id is in it. Columns besides doc_id and text are
    ignored; an empty table gives an empty result.
    """
    prints = cut_lineage(with_fingerprints(docs, width, seed))
    smallest = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = connected_components(near_pairs(smallest.select("fingerprint"), max_bits))
    rooted = smallest.join(links, smallest.fingerprint == links.v, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    A null doc_id counts as the largest. Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicates(keyed(docs), width, max_bits)
    repeated = cut_lineage(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = drop_rows(docs, groups.where("doc_id <> component_id").select("doc_id").union(repeated))
    keys = repeated.select(F.col("doc_id").alias("key"))
    copies = docs.join(keys, row_key() == keys.key, "left_semi").select(F.struct("*").alias("row"), row_key().alias("key"))
    return once.union(copies.dropDuplicates(["key"]).select("row.*"))


def simhash_groups(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
