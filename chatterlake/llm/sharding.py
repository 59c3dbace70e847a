"""A reproducible shuffle of documents into shards, where every place can be computed.

The rows are numbered in an order of their own, and a keyed permutation gives each number its place in
the shuffled sequence. The permutation is a Feistel network over the smallest square of a power of two
that holds all numbers; results outside are permuted again until they fall inside. So no shuffled order
is stored: :func:`place_of` tells where a row went, :func:`row_at` which row lies at a place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.session import cut_lineage

ROUNDS = 6
#: Multipliers of the SplitMix64 generator, which mixes a half with its round's key.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in zip((30, 27), MIX):
        x = (x ^ (x >> np.uint64(shift))) * factor
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, applied to ``numbers``; ``back`` undoes it."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(1 << 32))
    out, open_ = np.asarray(numbers, np.uint64).copy(), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mixed(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mixed(right ^ key) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def place_of(rows: np.ndarray, total: int, shards: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(shard, slot) of the rows with these numbers."""
    at = permuted(rows, total, seed)
    return at % shards, at // shards


def row_at(shard: np.ndarray, slot: np.ndarray, total: int, shards: int, seed: int = 0) -> np.ndarray:
    """The numbers of the rows at these places; the inverse of :func:`place_of`."""
    return permuted(np.asarray(slot) * shards + shard, total, seed, back=True)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``row``, their number from 0 in the given order.

    Rows that are equal in ``order`` follow each other as they lie in storage. The sorted rows are dealt
    over many tasks; only one count for each of these is summed up in one place.
    """
    stored = rows.withColumn("_at", F.monotonically_increasing_id()).orderBy(*order, "_at")
    marked = cut_lineage(stored.drop("_at").withColumn("_part", F.spark_partition_id()).withColumn(
        "_nth", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    sizes = marked.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start")))
    return marked.join(starts, "_part").withColumn("row", F.col("_start") + F.col("_nth")).drop("_part", "_nth", "_start")


def shuffled(rows: DataFrame, order: list[str], shards: int = 40, seed: int = 0) -> DataFrame:
    """``rows`` with ``row``, ``shard`` (from 0) and ``slot``, gapless from 0 in every shard.

    Shard sizes differ by one row at most. The same rows, order, number of shards and seed give the same
    places, however the rows are stored; only rows that are equal in ``order`` may swap theirs. Nulls
    come first. Columns with the names that are added are replaced. No rows give no rows.
    """
    counted = numbered(rows.drop("row", "shard", "slot", "_at", "_part", "_nth", "_rows", "_start"), order)
    total = counted.count()

    @F.pandas_udf("shard int, slot long")
    def place(row: pd.Series) -> pd.DataFrame:
        shard, slot = place_of(row.to_numpy(), total, shards, seed)
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    return counted.withColumn("_place", place("row")).select(*counted.columns, "_place.shard", "_place.slot")


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 0) -> None:
    """Writes whole documents as Parquet, a folder for each shard, with their slots."""
    shuffled(docs, ["doc_id", "text"], shards, seed).repartition("shard").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark, root: str) -> DataFrame:
    """The place of every document under ``root`` in 40 shards, with its size and checksum.

    A document's size is its text's bytes and 16 for its record; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffled(cut_lineage(docs), ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
