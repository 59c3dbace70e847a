"""Packing of tokenized documents into training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut into pieces. The pieces are dealt at random into blocks
of bounded size. Several islands evolve packings of each block: a crossover puts whole
well-filled sequences of one parent into the other, drops the sequences that hold the same pieces
again and gives the displaced pieces the best fit. Between epochs every island's best packing
migrates to the next island. Sequences with almost no room left are final; pieces of the others
meet in new blocks of the next level, so that only the last block leaves much room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.tokens import WordTokenizer
from chatterlake.session import cut_lineage

#: Characters tokenized together.
TOGETHER_CHARS = 32_000_000

#: The pieces of every sequence, and the room left in each.
Packing = tuple[list[list[int]], list[int]]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(row_id, doc_id, piece, start, length, ids_crc32): documents as pieces of at most ``capacity`` tokens.

    Every document ends with ``end_id``, so a null or empty text is one piece of one token.
    """
    def pieces(ids: pa.Array, texts: pa.Array, state: list[WordTokenizer]) -> pa.RecordBatch:
        if not state:
            state.append(WordTokenizer(tokenizer))
        rows, names = [], []
        for n, tokens in enumerate(state[0].encode(texts)):
            tokens = np.r_[tokens, end_id].astype("<u4")
            for k, at in enumerate(range(0, len(tokens), capacity)):
                part = tokens[at:at + capacity]
                names.append(n)
                rows.append((k, at, len(part), zlib.crc32(part.tobytes())))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(names, pa.int64())), pa.array(columns[0].astype(np.int32)), *(pa.array(c) for c in columns[1:])],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list[WordTokenizer] = []
        for batch in batches:
            step = max(1, int(len(batch) * TOGETHER_CHARS / max(1, batch.nbytes)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                yield pieces(part.column(0), part.column(1), state)

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    ).withColumn("row_id", F.monotonically_increasing_id())


def best_fit(bins: list[list[int]], free: list[int], pieces: list[int], lengths: list[int], capacity: int) -> None:
    """Puts ``pieces`` in the given order where each leaves the least room, or in new bins."""
    by_room: dict[int, list[int]] = {}
    for b, room in enumerate(free):
        by_room.setdefault(room, []).append(b)
    rooms = sum(1 << r for r in by_room)
    for p in pieces:
        size = lengths[p]
        # A room of exactly this size needs no search.
        if size in by_room:
            room = size
        elif fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
        else:
            room = 0
        if room:
            same = by_room[room]
            b = same.pop()
            if not same:
                rooms ^= 1 << room
                del by_room[room]
            bins[b].append(p)
        else:
            b, room = len(bins), capacity
            bins.append([p])
            free.append(capacity)
        free[b] = left = room - size
        by_room.setdefault(left, []).append(b)
        rooms |= 1 << left


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among as many, more uneven fill, which leaves room in one place."""
    fill = 1 - np.array(packing[1]) / capacity
    return -len(fill), float(fill @ fill)


def crossover(giver: Packing, taker: Packing, lengths: list[int], places: list[int], capacity: int, rng: np.random.Generator) -> Packing:
    """The taker's packing with about half of the giver's well-filled sequences put in whole.

    ``places`` are the pieces' places in the order from longest to shortest.
    """
    chosen = np.flatnonzero((np.array(giver[1]) <= 0.005 * capacity) & (rng.random(len(giver[1])) < 0.5)).tolist()
    bins, free, displaced = [list(giver[0][b]) for b in chosen], [giver[1][b] for b in chosen], []
    moved = {p for b in bins for p in b}
    for b, room in zip(*taker):
        if room <= 0.02 * capacity and moved.isdisjoint(b):
            bins.append(list(b))
            free.append(room)
        else:
            displaced += [p for p in b if p not in moved]
    displaced.sort(key=places.__getitem__)
    best_fit(bins, free, displaced, lengths, capacity)
    return bins, free


def evolve(lengths: list[int], migrants: list[Packing], capacity: int, population: int, generations: int, seed: int) -> Packing:
    """An island's best packing after some generations that start from ``migrants`` and fresh packings."""
    rng = np.random.default_rng(seed)
    people = list(migrants)
    places = np.argsort(np.argsort(-np.array(lengths), kind="stable")).tolist()
    while len(people) < population:
        # The first packs longest first, the others after a little noise.
        noise = rng.random(len(lengths)) * 0.1 * len(people)
        order = np.argsort(-np.array(lengths) * (1 + noise), kind="stable").tolist()
        packing: Packing = [], []
        best_fit(*packing, order, lengths, capacity)
        people.append(packing)
    ranked = sorted(((fitness(p, capacity), p) for p in people), key=lambda x: x[0], reverse=True)
    for _ in range(generations):
        a, b = rng.permutation(len(ranked))[:2] if len(ranked) > 1 else (0, 0)
        child = crossover(ranked[a][1], ranked[b][1], lengths, places, capacity, rng)
        ranked.append((fitness(child, capacity), child))
        ranked.sort(key=lambda x: x[0], reverse=True)
        ranked.pop()
    return ranked[0][1]


def pack_level(pending: DataFrame, blocks: int, capacity: int, islands: int, epochs: int, population: int,
               generations: int) -> DataFrame:
    """(block, row_id, length, bin, offset, room) of the best island's packing of every block."""
    def live(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One island's epoch. ``home`` tells packings that arrive apart; -1 where there is none yet."""
        block, island = key
        rows = rows.sort_values(["home", "row_id"], kind="stable")
        own = rows[rows["home"] == rows["home"].iloc[0]]
        lengths, migrants = own["length"].tolist(), []
        for home, part in rows.groupby("home"):
            if home >= 0:
                bins: dict[int, list[int]] = {}
                for p, b in enumerate(part["bin"].tolist()):
                    bins.setdefault(b, []).append(p)
                migrants.append((list(bins.values()), [capacity - sum(lengths[p] for p in b) for b in bins.values()]))
        packing = evolve(lengths, migrants, capacity, population, generations, seed=int(island) + 1000 * int(rows["epoch"].iloc[0]))
        best = packing[0]
        order = [p for b in best for p in b]
        sizes = capacity - np.array(packing[1])
        taken = own.iloc[order]
        number = np.repeat(np.arange(len(best)), [len(b) for b in best])
        before = taken["length"].cumsum().to_numpy() - taken["length"].to_numpy()
        score = fitness(packing, capacity)
        return pd.DataFrame({
            "block": block, "island": island, "row_id": taken["row_id"].to_numpy(), "length": taken["length"].to_numpy(), "bin": number,
            "offset": before - np.r_[0, np.cumsum(sizes)][:-1][number], "room": (capacity - sizes)[number],
            "score": score[0] + score[1] / (1 + len(best))})

    schema = "block long, island int, row_id long, length long, bin long, offset long, room long, score double"
    state = pending.select(
        F.pmod(F.xxhash64("row_id", F.lit(blocks)), F.lit(blocks)).alias("block"), "row_id", "length",
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.lit(-1).alias("home"), F.lit(0).cast("long").alias("bin"))
    for epoch in range(epochs):
        if epoch:
            state = state.select("block", "row_id", "length", "bin", F.col("island").alias("home"), F.explode(
                F.array("island", F.pmod(F.col("island") + 1, F.lit(islands)))).alias("island")).distinct()
        state = cut_lineage(state.withColumn("epoch", F.lit(epoch)).groupBy("block", "island").applyInPandas(live, schema))
    best = state.groupBy("block").agg(F.max(F.struct("score", "island")).alias("best")).select("block", "best.island")
    return state.join(best, ["block", "island"]).select("block", "row_id", "length", "bin", "offset", "room")


def pack(pieces: DataFrame, capacity: int = 4096, block_size: int = 20_000, islands: int = 4, epochs: int = 3,
         population: int = 6, generations: int = 16) -> DataFrame:
    """(row_id, sequence_id, offset) for every piece; no sequence holds more than ``capacity`` tokens.

    ``pieces`` has row_id, unique, and length, from 1 to ``capacity``.
    """
    full = pieces.where(F.col("length") == capacity).select(
        "row_id", (-F.col("row_id") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed, pending, room, level = full, cut_lineage(pieces.where(F.col("length") < capacity).select("row_id", "length")), capacity // 1024, 0
    while n := pending.count():
        blocks = -(-n // block_size)
        packed = cut_lineage(pack_level(pending, blocks, capacity, islands, epochs, population, generations))
        final = F.lit(True) if blocks == 1 or room >= capacity else F.col("room") <= room
        placed = placed.unionByName(packed.where(final).select(
            "row_id", (F.lit(level << 58) + F.col("block") * (1 << 22) + F.col("bin")).alias("sequence_id"), "offset"))
        pending, room, level = packed.where(~final).select("row_id", "length"), room * 8, level + 1
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of every document: where it lies in its document and in which sequence.

    Null texts count as empty and are packed as their end token. Repeated rows are packed each.
    An empty table gives an empty result. Columns besides doc_id and text are ignored.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity, end_id))
    return pieces.join(pack(pieces, capacity), "row_id").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark, root: str) -> DataFrame:
    """All documents under ``root`` packed into sequences of 4096 tokens; the vocabulary is in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
