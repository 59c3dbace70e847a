"""Removal of passages that other documents have already, with repeated-phrase automata.

1. Every window of ``length`` words names one of its short phrases, the one with the smallest hash.
   Equal windows name equal phrases, so only phrases named by several documents can lie in
   repeated passages.
2. The windows around those phrases are compared across documents. Runs of windows that stand in
   an earlier document are the confirmed passages.
3. Documents stream by in shards of bounded size. A shard's passages are compiled into an
   Aho-Corasick automaton over words, which finds every occurrence in all of its documents.

Windows are compared by a 64-bit hash of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.session import cut_lineage

#: Words of the phrases that windows name, and characters of documents in one shard.
PHRASE, SHARD_CHARS = 8, 8_000_000
#: An odd factor and its inverse modulo 2**64, for hashes that roll over the words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, int(len(batch) * SHARD_CHARS / max(1, batch.nbytes)))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, every word's number among them, and where each text's words begin and end."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = split.flatten()
    offsets = split.offsets.to_numpy()
    # Splitting leaves an empty string before leading and after trailing white space.
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.r_[0, np.cumsum(real)][offsets - offsets[0]]
    coded = words.filter(pa.array(real)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the input over the output."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Rolling hashes over the words of several texts laid end to end."""

    def __init__(self, texts: pa.Array) -> None:
        words, at, self.bounds = split_words(texts)
        one = np.array([xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()], np.uint64)
        n = len(at)
        power = np.full(n, FACTOR, np.uint64)
        power[:1] = 1
        self.back = np.full(n, INVERSE, np.uint64)
        self.back[:1] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.back, out=self.back)
        self.sums = np.r_[np.uint64(0), np.cumsum(one[at] * power, dtype=np.uint64)]

    def windows(self, text: int, length: int) -> np.ndarray:
        """The hash of every ``length`` consecutive words of a text."""
        a, b = self.bounds[text:text + 2]
        if b - a < length:
            return np.empty(0, np.uint64)
        return mixed((self.sums[a + length:b + 1] - self.sums[a:b + 1 - length]) * self.back[a:b + 1 - length])

    def named(self, text: int, length: int) -> np.ndarray:
        """For every window, the smallest hash of the phrases in it."""
        phrases, width = self.windows(text, PHRASE), length - PHRASE + 1
        least, covered = phrases, 1
        while 2 * covered <= width:
            least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
        return np.minimum(least[:len(least) - (width - covered)], least[width - covered:]) if len(phrases) >= width else phrases[:0]


def named_phrases(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, phrase): the phrases that a document's windows name, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in shards(batches):
            hashes = Hashes(part.column(1))
            found = [np.unique(hashes.named(t, length)) for t in range(len(part))]
            rows = np.repeat(np.arange(len(part)), [len(f) for f in found])
            phrases = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(phrases)], ["doc_id", "phrase"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, phrase long")


def likely_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, window) of windows that name one of their document's ``phrases``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in shards(batches):
            part = part.filter(part.column("phrases").is_valid())
            hashes, ids, columns = Hashes(part.column("text")), [], []
            for t, phrases in enumerate(part.column("phrases")):
                named = hashes.named(t, length)
                starts = np.flatnonzero(np.isin(named, phrases.values.to_numpy(zero_copy_only=False).view(np.uint64)))
                ids.append(np.full(len(starts), t))
                columns.append((starts.astype(np.int32), mixed(hashes.windows(t, length)[starts] + named[starts]).view(np.int64)))
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate(ids))), *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                    ["doc_id", "start", "window"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, window long")


def passages(starts: np.ndarray, owners: list, length: int) -> list[tuple[int, int, object]]:
    """Runs of consecutive windows as (first word, end, last of the first owners of its windows)."""
    order = np.argsort(starts)
    starts = starts[order]
    cuts = np.r_[0, np.flatnonzero(np.diff(starts) > 1) + 1, len(starts)]
    return [(int(starts[a]), int(starts[b - 1]) + length, max(owners[i] for i in order[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]


def locate(part: pa.RecordBatch, length: int) -> Iterator[tuple[int, bytes]]:
    """For every document of a shard: its number of words, and which of them to remove, a byte each."""
    _, at, bounds = split_words(part.column("text"))
    ids, numbers = part.column("doc_id").to_pylist(), at.tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for t, windows in enumerate(part.column("windows")):
        if windows.is_valid:
            starts, owners = (windows.values.field(i) for i in (0, 1))
            for a, b, owner in passages(starts.to_numpy(), owners.to_pylist(), length):
                key = tuple(numbers[bounds[t] + a:bounds[t] + b])
                known = automaton.get(key, None)
                automaton.add_word(key, (b - a, owner if known is None else min(owner, known[1])))
    if len(automaton):
        automaton.make_automaton()
    for t, doc_id in enumerate(ids):
        gone = np.zeros(bounds[t + 1] - bounds[t], np.uint8)
        if len(automaton) and len(gone) >= length and doc_id is not None:
            for end, (size, owner) in automaton.iter(tuple(numbers[bounds[t]:bounds[t + 1]])):
                if owner < doc_id:
                    gone[end + 1 - size:end + 1] = 1
        yield len(gone), gone.tobytes()


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row: its words without repeated passages.

    A word goes if it lies in ``length`` consecutive words that also stand in a document with a
    smaller doc_id. Words are runs of characters other than ASCII white space, joined by single
    spaces in the result. Null texts have no words. Rows without a doc_id keep all their words
    and take none from others; rows with equal doc_id take none from each other. Columns besides
    doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    named = cut_lineage(named_phrases(docs, length).where("doc_id IS NOT NULL"))
    repeated = named.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    phrases = named.join(repeated, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    # Both joins with the texts are alike, so that Spark shuffles the texts once for them.
    windows = likely_windows(docs.join(phrases, "doc_id", "left"), length)
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("b")).where("owner < b").drop("b")
    found = windows.join(owners, "window").where("owner < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "owner")).alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in shards(batches):
            rows = []
            for text, (n, gone) in zip(part.column("text"), locate(part, length)):
                words = (text.as_py() or "").encode().split()
                rows.append((n, sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
            n, removed, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(found, "doc_id", "left").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")


def repeated_passages(spark, root: str) -> DataFrame:
    """How much of every document under ``root`` earlier documents have already, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
