"""Benchmark decontamination with suffix arrays over the training documents.

Documents are read in shards of bounded size. A shard's texts become one sequence of word
numbers, and its suffixes are sorted into a suffix array. Every suffix of the benchmark items is
then looked up by binary search, which gives all verbatim occurrences of its first words and
their places. The suffixes found on both sides are then sorted together, where neighbours share
the most words, which gives the longest verbatim match at every place. Benchmark items go to the tasks in blocks of bounded size, one after another, so
neither side has to fit into memory. Suffixes that start with two words that stand next to each
other in no benchmark item cannot match and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.row_keys import drop_rows, keyed

#: Every ASCII character that is neither letter nor digit separates words; A-Z become a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Words of documents in one suffix array, and characters of benchmark text in one block.
SHARD_WORDS, BLOCK_CHARS = 1_000_000, 16_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return (text or "").encode().translate(FOLD).split()


class Block(NamedTuple):
    """Windows of some benchmark items, ready to be looked up."""

    vocabulary: dict[bytes, int]
    #: Sorted numbers of the first two words of windows, and of whole one-word windows.
    pairs: np.ndarray
    singles: np.ndarray
    #: By window length: the distinct windows as sort keys, and the items of each.
    windows: dict[int, tuple[np.ndarray, list[list[str]]]]
    #: For every word of the items, laid end to end with a gap, the full window that starts there, or -1.
    window_at: np.ndarray
    #: The items, and where each begins in ``window_at``.
    item_ids: list[str]
    begins: np.ndarray


def keys_of(numbers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word numbers from each place as byte strings that sort as the words do."""
    out = np.empty((len(at), length), ">u4")
    for i in range(length):
        out[:, i] = numbers[at + i]
    return out.view(f"S{4 * length}").ravel()


def prepare_block(items: list[tuple[str, str]], window: int) -> Block:
    vocabulary: dict[bytes, int] = {}
    found: dict[int, dict[bytes, list[str]]] = {}
    pairs, singles, texts = set(), set(), []
    for item_id, text in items:
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.int64)
        if not len(numbers):
            continue
        length = min(window, len(numbers))
        texts.append((item_id, numbers))
        if length == 1:
            singles.update(numbers.tolist())
        else:
            starts = numbers[:len(numbers) - length + 1]
            pairs.update((starts << 32 | numbers[1:len(starts) + 1]).tolist())
        at = np.arange(len(numbers) - length + 1)
        for key in set(keys_of(numbers, at, length).tolist()):
            found.setdefault(length, {}).setdefault(key, []).append(item_id)
    windows = {}
    for length, by_key in found.items():
        keys = sorted(by_key)
        windows[length] = np.array(keys, f"S{4 * length}"), [by_key[k] for k in keys]
    begins = np.cumsum([0, *(len(numbers) + 1 for _, numbers in texts)])
    window_at = np.full(begins[-1], -1)
    for start, (_, numbers) in zip(begins.tolist(), texts):
        if len(numbers) >= window:
            at = np.arange(len(numbers) - window + 1)
            window_at[start + at] = np.searchsorted(windows[window][0], keys_of(numbers, at, window))
    return Block(vocabulary, np.array(sorted(pairs), np.int64), np.array(sorted(singles), np.int64), windows,
                 window_at, [item_id for item_id, _ in texts], begins[:-1])


def longest_matches(at: np.ndarray, windows: np.ndarray, item_at: np.ndarray, item_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place in documents, how many windows in a row match an item's, and where in the items.

    Places are ascending and come with the number of the window that starts there; every window of
    a document stands in an item too. All suffixes are sorted by doubling: each level
    ranks them by twice as many windows as the one before.
    """
    here = len(at)
    places = np.concatenate([at, item_at + (at[-1] + 2 if here else 0)])
    ranks, follower = [np.concatenate([windows, item_windows])], []
    while True:
        goal = places + (1 << len(follower))
        after = np.minimum(np.searchsorted(places, goal), len(places) - 1)
        after = np.where(places[after] == goal, after, -1)
        follower.append(after)
        if (after < 0).all():
            break
        both = ranks[-1] * (len(places) + ranks[-1].max() + 2) + np.where(after < 0, 0, ranks[-1][after] + 1)
        ranks.append(np.unique(both, return_inverse=True)[1])
    # An unbroken row of windows ends before the next place that doesn't follow directly.
    ends = np.append(np.flatnonzero(np.diff(places) != 1), len(places) - 1)
    row = ends[np.searchsorted(ends, np.arange(here))] - np.arange(here) + 1
    order = np.argsort(ranks[-1], kind="stable")
    is_item, slots = order >= here, np.arange(len(order))
    best, source = np.zeros(here, np.int64), np.zeros(here, np.int64)
    before = np.maximum.accumulate(np.where(is_item, slots, -1))
    behind = np.minimum.accumulate(np.where(is_item, slots, len(order))[::-1])[::-1]
    for near in (before, behind):
        real = ~is_item & (near >= 0) & (near < len(order))
        mine, other = order[real], order[near[real]]
        a, b, same = mine, other, np.zeros(len(mine), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            equal = (a >= 0) & (b >= 0) & (ranks[level][a] == ranks[level][b])
            same += equal * (1 << level)
            a, b = np.where(equal, follower[level][a], a), np.where(equal, follower[level][b], b)
        same = np.minimum(same, row[mine])
        better = same > best[mine]
        best[mine[better]], source[mine[better]] = same[better], other[better] - here
    return best, source


class Hits(NamedTuple):
    """Occurrences in a shard: where each starts, how many words it has, which items hold it.

    ``reach`` is the number of words of the longest match that starts there, ``source`` an item with it.
    """

    at: np.ndarray
    length: np.ndarray
    items: list[list[str]]
    reach: np.ndarray
    source: list[str]


def search(shard: list[list[bytes]], block: Block, window: int) -> Hits:
    """All occurrences of the block's windows in the shard's documents, laid end to end.

    Documents are followed by ``window`` zeros, a number that no benchmark word has, so that no
    occurrence crosses from one document into the next.
    """
    number = block.vocabulary.get
    gap = [0] * window
    numbers = np.array([n for words in shard for n in (*(number(w, 0) for w in words), *gap)], np.int64)
    codes = numbers[:-1] << 32 | numbers[1:]
    likely = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    starts = likely[np.isin(codes[likely], block.pairs)]
    if len(block.singles):
        starts = np.union1d(starts, np.flatnonzero(np.isin(numbers, block.singles)))
    suffixes = keys_of(numbers, starts, window)
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]
    at, lengths, items, reach, source = [], [], [], [], []
    for length, (keys, owners) in block.windows.items():
        # All suffixes that begin with a key lie between the key followed by the least and by the greatest words.
        low = np.searchsorted(suffixes, keys.astype(f"S{4 * window}"))
        last = np.array([k.ljust(4 * length, b"\0") + b"\xff" * 4 * (window - length) for k in keys.tolist()], f"S{4 * window}")
        high = np.searchsorted(suffixes, last, side="right")
        found = np.flatnonzero(high > low)
        if not len(found):
            continue
        places = np.concatenate([starts[low[i]:high[i]] for i in found])
        windows = np.repeat(found, high[found] - low[found])
        order = np.argsort(places)
        places, windows = places[order], windows[order]
        at.append(places)
        lengths.append(np.full(len(places), length))
        items += [owners[i] for i in windows.tolist()]
        if length == window:
            item_at = np.flatnonzero(np.isin(block.window_at, found))
            rows, where = longest_matches(places, windows, item_at, block.window_at[item_at])
            reach.append(rows + window - 1)
            source += [block.item_ids[i] for i in (np.searchsorted(block.begins, item_at[where], side="right") - 1).tolist()]
        else:
            reach.append(lengths[-1])
            source += [owners[i][0] for i in windows.tolist()]
    nothing = [starts[:0]]
    return Hits(np.concatenate(at or nothing), np.concatenate(lengths or nothing), items, np.concatenate(reach or nothing), source)


def judge(shard: list[list[bytes]], blocks: Iterator[Block], window: int) -> list[tuple]:
    """Per document: words, hit words, items, the hit stretches as (start, end) in words, and the longest match."""
    offsets = np.cumsum([0, *(len(words) + window for words in shard)])
    touched = np.zeros(offsets[-1] + 1, np.int32)
    items: list[set[str]] = [set() for _ in shard]
    longest: list[tuple | None] = [None] * len(shard)
    for block in blocks:
        hits = search(shard, block, window)
        np.add.at(touched, hits.at, 1)
        np.add.at(touched, hits.at + hits.length, -1)
        owner = np.searchsorted(offsets, hits.at, side="right") - 1
        for d, owners in zip(owner.tolist(), hits.items):
            items[d].update(owners)
        order = np.lexsort((hits.at, -hits.reach, owner))
        for i in order[np.flatnonzero(np.diff(owner[order], prepend=-1))].tolist():
            d, start = int(owner[i]), int(hits.at[i] - offsets[owner[i]])
            if longest[d] is None or (-hits.reach[i], start) < (longest[d][0] - longest[d][1], longest[d][0]):
                longest[d] = (start, start + int(hits.reach[i]), hits.source[i])
    covered = np.cumsum(touched) > 0
    rows = []
    for d, words in enumerate(shard):
        edges = np.flatnonzero(np.diff(covered[offsets[d]:offsets[d] + len(words)].astype(np.int8), prepend=0, append=0))
        spans = [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]
        rows.append((len(words), sum(b - a for a, b in spans), sorted(items[d]), spans, longest[d]))
    return rows


def benchmark_blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcasts of the benchmark's windows, each built from at most BLOCK_CHARS of text or one item."""
    sc, blocks, items, chars = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL").toLocalIterator():
        items.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            blocks.append(sc.broadcast(prepare_block(items, window)))
            items, chars = [], 0
    return [*blocks, sc.broadcast(prepare_block(items, window))]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, items, spans and longest.

    A word is hit if it lies in a passage of ``window`` words that also stands in a benchmark
    item; an item with fewer words counts as one passage. ``items`` lists the items found,
    ``spans`` the hit stretches as word positions (end exclusive). ``longest`` is the longest
    passage that one item has word for word, the first of several, with one such item; null
    without hits. Null and empty texts have no words. Repeated
    documents are judged each; repeated or null items change nothing. Columns besides doc_id,
    text and item_id are ignored; an empty benchmark hits nothing.
    """
    blocks = benchmark_blocks(benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(ids: list, shard: list[list[bytes]]) -> pa.RecordBatch:
            *columns, longest = zip(*judge(shard, (b.value for b in blocks), window))
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                     pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string())])]
            to_struct = lambda row: row and dict(zip(("start", "end", "item_id"), row))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *(pa.array(list(c), t) for c, t in zip([*columns, map(to_struct, longest)], types))],
                ["doc_id", "n_words", "n_hit", "items", "spans", "longest"])

        ids, shard, size = [], [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                shard.append(words_of(text.as_py()))
                size += len(shard[-1]) + window
                if size >= SHARD_WORDS:
                    yield out(ids, shard)
                    ids, shard, size = [], [], 0
        if ids:
            yield out(ids, shard)

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
             "spans array<struct<start:long,end:long>>, longest struct<start:long,end:long,item_id:string>")


def contaminated(share: int = 20):
    """Whether hit words make up at least 1/``share`` of a document, as a condition on overlaps."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without those of which at least a twentieth stands in the benchmark."""
    return drop_rows(docs, find_overlaps(keyed(docs), benchmark, window).where(contaminated()))


def benchmark_overlap(spark, root: str) -> DataFrame:
    """How much of each document under ``root`` was taken over from the benchmark, and from which items."""
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_overlaps(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        (F.col("longest.end") - F.col("longest.start")).alias("longest_match"), F.col("longest.start").alias("longest_start"),
        F.col("longest.item_id").alias("longest_item"))
