"""Groups of words that differ by one letter, each led to its most usual spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an edit
changes how often the letters of a group occur: one group gains a letter, one loses a letter, or both.
So words are arranged in a trie by their letter counts, one group a level, and a depth-first search
from a word may spend one surplus and one deficit on its way down. The words at the leaves that it
reaches are then compared letter by letter.

The trie is cut at the first depth where no branch holds more than ``branch_words`` words. Every branch
is searched by one task, from the words that reach it with what is left of their budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.exact_dedup import fold_ascii_case
from chatterlake.session import cut_lineage

#: Letters of the Latin-1 range make up words, each one byte.
LETTERS = "[a-zÀ-ÿ]+"
#: These letters are groups of their own, the upper levels of the trie; the others share the rest.
COMMON, GROUPS = "eanirotslhdu", 20
GROUP_OF = np.array([COMMON.find(chr(c)) if chr(c) in COMMON else len(COMMON) + c % (GROUPS - len(COMMON)) for c in range(256)])
#: What a search has spent. It looks for the pair's greater counts, so its surplus comes first.
NOTHING, SURPLUS, BOTH = 0, 1, 2
MOVES = [(NOTHING, 0, NOTHING), (NOTHING, 1, SURPLUS), (SURPLUS, 0, SURPLUS), (SURPLUS, -1, BOTH), (BOTH, 0, BOTH)]
#: Places in the trie, or pairs of words, that are looked at together.
STEP = 1 << 19


class Words:
    """Words as one array of letters; each word's letters start at its number in ``starts``."""

    def __init__(self, words: pa.Array):
        coded = [w.encode("latin-1") for w in words.to_pylist()]
        self.sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self.letters = np.frombuffer(b"".join(coded) + b"\0\0", np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self) -> np.ndarray:
        """How many letters of every group each word has."""
        n = len(self.sizes)
        place = np.repeat(np.arange(n) * GROUPS, self.sizes) + GROUP_OF[self.letters[:-2]]
        return np.bincount(place, minlength=n * GROUPS).reshape(n, GROUPS)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b), numbers of words of four or more letters, are one edit apart."""
        pair = lambda at: self.letters[at].astype(np.uint16) << 8 | self.letters[at + 1]
        heads, tails = pair(self.starts), pair(self.starts + self.sizes - 2)
        # An edit leaves the first or the last two letters alone, which rules most pairs out.
        out = (heads[a] == heads[b]) | (tails[a] == tails[b])
        left = np.flatnonzero(out)
        a, b = a[left], b[left]
        longest, shortest = np.maximum(self.sizes[a], self.sizes[b]), np.minimum(self.sizes[a], self.sizes[b])
        same = np.zeros(len(left), np.int64)
        for start, step in ((0, 1), (-1, -1)):  # equal letters from the front, then from the end
            first_a, first_b = ((self.starts[w] if step > 0 else self.starts[w] + self.sizes[w] + start) for w in (a, b))
            going, i = np.arange(len(left)), 0
            while len(going):
                going = going[self.letters[first_a[going] + i * step] == self.letters[first_b[going] + i * step]]
                same[going] += 1
                i += 1
                going = going[shortest[going] > i]
        out[left] = (longest - shortest <= 1) & (same >= longest - 1)
        return out


class Trie:
    """The letter counts below one branch, from ``depth`` on; nodes are numbered level by level."""

    def __init__(self, counts: np.ndarray, depth: int):
        self.depth, self.most = depth, int(counts.max(initial=0))
        self.order = np.lexsort(counts.T[::-1])
        self.keys, node = [], np.zeros(len(counts), np.int64)
        for level in range(depth, GROUPS):
            self.keys.append(np.unique(self.key(node, counts[self.order, level])))
            node = np.searchsorted(self.keys[-1], self.key(node, counts[self.order, level]))
        self.bounds = np.searchsorted(node, np.arange(node.max(initial=-1) + 2))

    def key(self, node: np.ndarray, count: np.ndarray) -> np.ndarray:
        """A child's key: its parent and its count. Counts next to one that occurs have keys of their own."""
        return node * (self.most + 5) + np.minimum(count, self.most + 2) + 1

    def search(self, counts: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(searching word, word found) for all words whose counts lie within the budget."""
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), spent)]
        while stack:
            level, word, node, spent = stack.pop()
            if level == len(self.keys):
                yield from self.words_at(word, node, spent)
                continue
            key, found = self.key(node, counts[word, self.depth + level]), []
            for before, change, after in MOVES:
                here = np.flatnonzero(spent == before)
                child = np.minimum(np.searchsorted(self.keys[level], key[here] + change), len(self.keys[level]) - 1)
                hit = self.keys[level][child] == key[here] + change
                found.append((word[here[hit]], child[hit], np.full(np.count_nonzero(hit), after)))
            columns = [np.concatenate(c) for c in zip(*found)]
            stack += [(level + 1, *(c[i:i + STEP] for c in columns)) for i in range(0, len(columns[0]), STEP)]

    def words_at(self, word: np.ndarray, leaf: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every searching word with every word at its leaf; words with equal counts are paired once."""
        sizes = self.bounds[leaf + 1] - self.bounds[leaf]
        done = np.cumsum(sizes)
        for i in range(0, int(done[-1]) if len(done) else 0, STEP):
            place = np.arange(i, min(i + STEP, done[-1]))
            at = np.searchsorted(done, place, "right")
            a, b = word[at], self.order[self.bounds[leaf[at] + 1] - (done[at] - place)]
            once = (spent[at] != NOTHING) | (a < b)
            yield a[once], b[once]


def with_counts(words: DataFrame, rows_of, schema: str) -> DataFrame:
    """``words`` (word, n) turned into the arrays that ``rows_of`` makes of a batch and its letter counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(rows_of(batch, Words(batch.column(0)).counts()))

    return words.select("word", "n").mapInArrow(run, schema)


def branch_names(counts: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(counts, np.int32)], pa.binary())


def branch_depth(words: DataFrame, branch_words: int) -> int:
    """The first depth at which no branch holds more than ``branch_words`` words, or else the last."""
    for depth in range(2, GROUPS):
        def sizes(batch, counts, depth=depth):
            branches, n = np.unique(counts[:, :depth], axis=0, return_counts=True)
            return {"branch": branch_names(branches), "words": pa.array(n, pa.int64())}

        largest = with_counts(words, sizes, "branch binary, words long").groupBy("branch").agg(
            F.sum("words").alias("words")).agg(F.max("words")).first()[0]
        if (largest or 0) <= branch_words:
            return depth
    return GROUPS


def reached_branches(batch: pa.RecordBatch, counts: np.ndarray, depth: int) -> dict[str, pa.Array]:
    """Each word at its own branch, and at every other one that it reaches within its budget."""
    n, top = len(counts), counts[:, :depth]
    rows, branches, spent = [np.arange(n)], [top], [np.zeros(n, np.int32)]
    for more in range(depth):
        for less in range(more, depth):  # at ``more`` itself: nothing is taken back yet
            able = np.arange(n) if less == more else np.flatnonzero(top[:, less])
            change = np.zeros(depth, np.int64)
            change[less], change[more] = -1, 1
            rows.append(able)
            branches.append(top[able] + change)
            spent.append(np.full(len(able), SURPLUS if less == more else BOTH, np.int32))
    row = pa.array(np.concatenate(rows))
    return {"branch": branch_names(np.concatenate(branches)), "spent": pa.array(np.concatenate(spent)),
            "word": batch.column(0).take(row), "n": batch.column(1).take(row)}


def near_words(words: DataFrame, branch_words: int = 20_000) -> DataFrame:
    """(word, near, near_n) for every word and each word near to it, given distinct (word, n)."""
    depth = branch_depth(words, branch_words)
    placed = with_counts(words, lambda batch, counts: reached_branches(batch, counts, depth),
                         "branch binary, spent int, word string, n long")

    def search(group: pa.Table) -> pa.Table:
        spent = group["spent"].to_numpy()
        own, a, b = np.flatnonzero(spent == NOTHING), [], []
        if len(own):
            order = np.r_[own, np.flatnonzero(spent != NOTHING)]  # the branch's own words come first
            group, spent = group.take(pa.array(order)), spent[order]
            found = Words(group["word"])
            counts = found.counts()
            for x, y in Trie(counts[:len(own)], depth).search(counts, spent):
                near = found.near(x, y)
                a.append(x[near])
                b.append(y[near])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        one, other = pa.array(np.r_[a, b]), pa.array(np.r_[b, a])
        return pa.table({"word": group["word"].take(one), "near": group["word"].take(other), "near_n": group["n"].take(other)})

    return placed.groupBy("branch").applyInArrow(search, "word string, near string, near_n long")


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): how often each word occurs in all texts, A-Z lower-cased; rarer and shorter ones are left out."""
    runs = docs.select(F.explode(F.regexp_extract_all(fold_ascii_case(F.col("text")), F.lit(f"({LETTERS})"), 1)).alias("word"))
    return runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def roots_of(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms, the word itself without one.

    Every round doubles the distance covered. A form is at least twice as frequent as its word, so
    chains are short and have no circles.
    """
    state = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(state.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        state = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return state


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts of ``docs``.

    A word's form is its most frequent near word (of equals, the first in code-point order), if that
    is at least ``times`` as frequent; its root is the end of the chain of forms. ``least_letters`` is
    4 or more. Null and empty texts have no words, repeated rows count each time, and an empty table
    gives an empty result. Only the column text is read.
    """
    words = cut_lineage(word_counts(docs, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= times * F.col("n")
    forms = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.order")).alias("form_n")))
    return forms.join(roots_of(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
