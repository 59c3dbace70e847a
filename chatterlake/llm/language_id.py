"""Language identification by cross-parsing with suffix automata.

Each language is represented by a suffix automaton of labelled sample text. A text is cut
greedily into the longest phrases that occur in the sample; the fewer phrases it takes, measured
in bits per letter, the closer the text is to the language. An automaton is stored as a table of
next states, so that many stretches of text are parsed side by side with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: ASCII characters other than letters separate words; letters beyond ASCII keep their bytes.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: Letters parsed as one stretch: phrases end there in every language alike.
STRETCH, TOGETHER_CHARS = 256, 8_000_000


def letters_of(text: str) -> bytes:
    """Lower-cased UTF-8 of the text's words with single spaces between them."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def suffix_automaton(sample: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``sample``."""
    following: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in sample.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and symbol not in following[p]:
            following[p][symbol] = new
            p = link[p]
        if p < 0:
            continue
        q = following[p][symbol]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        copy = len(following)
        following.append(dict(following[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = link[new] = copy
        while p >= 0 and following[p].get(symbol) == q:
            following[p][symbol] = copy
            p = link[p]
    return following


class Model(NamedTuple):
    """All automata in one table; a state is the place where its row begins."""

    languages: list[str]
    #: Byte to column; the last column but one is for bytes of no sample, the last for padding.
    symbols: np.ndarray
    #: Place of the next state; ``~place`` if a phrase ended and the next one begins there.
    table: np.ndarray
    roots: np.ndarray
    #: Bits that name a phrase of the sample.
    bits: np.ndarray


def train(samples: dict[str, str]) -> Model:
    """The model of ``samples``, one text per language."""
    texts = {lang: np.frombuffer(letters_of(text), np.uint8) for lang, text in sorted(samples.items())}
    texts = {lang: text for lang, text in texts.items() if len(text)}
    used = np.unique(np.concatenate([*texts.values(), np.empty(0, np.uint8)]))
    width = len(used) + 2
    symbols = np.full(256, width - 2, np.uint8)
    symbols[used] = np.arange(len(used))
    tables, roots, at = [], [], 0
    for text in texts.values():
        automaton = suffix_automaton(symbols[text])
        first = np.full(width, ~at, np.int32)
        for symbol, state in automaton[0].items():
            first[symbol] = ~(at + state * width)
        table = np.tile(first, (len(automaton), 1))
        for state, following in enumerate(automaton):
            table[state, list(following)] = [at + s * width for s in following.values()]
        table[:, -1] = at + np.arange(len(automaton)) * width
        tables.append(table.ravel())
        roots.append(at)
        at += table.size
    return Model(list(texts), symbols, np.concatenate([*tables, np.empty(0, np.int32)]), np.array(roots, np.int32),
                 np.log2([max(2, len(t)) for t in texts.values()]))


def phrase_bits(texts: list[bytes], model: Model) -> np.ndarray:
    """For every text and language, the phrases of its parse times the bits of a phrase."""
    sizes = np.array([len(t) for t in texts])
    stretches = -(-sizes // STRETCH)
    padded = np.full((int(stretches.sum()), STRETCH), model.symbols.max() + 1, np.uint8)
    flat = padded.ravel()
    starts = (np.cumsum(stretches) - stretches) * STRETCH
    joined = model.symbols[np.frombuffer(b"".join(texts), np.uint8)]
    flat[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(joined))] = joined
    states = np.tile(model.roots[:, None], (1, len(padded)))
    phrases = np.ones(states.shape, np.int32)
    for column in np.ascontiguousarray(padded.T):
        states = model.table[states + column]
        ended = states < 0
        phrases += ended
        states ^= -ended.astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), stretches)
    return np.array([np.bincount(owner, p, len(texts)) for p in phrases]).T * model.bits


def sample_texts(docs: DataFrame, excerpts: int = 150, excerpt_chars: int = 400, total_chars: int = 400_000) -> dict[str, str]:
    """Bounded sample text per language of labelled ``docs``.

    Takes excerpts from up to ``excerpts`` documents per language, chosen by a hash of doc_id, and
    at most ``total_chars`` characters over all languages together.
    """
    rank = Window.partitionBy("lang").orderBy("at", "excerpt")
    at = F.xxhash64(F.col("doc_id").cast("string"))
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", at.alias("at"), F.substring(
            "text", (F.pmod(at, F.greatest(F.length("text") - excerpt_chars, F.lit(1))) + 1).cast("int"), F.lit(excerpt_chars)).alias("excerpt")
    ).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= excerpts).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: " ".join(parts)[:total_chars // len(found)] for lang, parts in found.items()}


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    ``score`` is the winner's share when every bit more halves a language's weight per 16
    letters. A null text or one without a letter is ``und`` with score 0, as is every text if
    the model has no language. Ties go to the first language by name. Repeated rows get equal
    results; columns besides doc_id and text are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> tuple[list[str], np.ndarray]:
        bits = phrase_bits([letters_of(t) for t in texts], held.value)
        weight = np.exp2((bits.min(axis=1, keepdims=True) - bits) / 16)
        return [held.value.languages[i] for i in bits.argmin(axis=1)], 1 / weight.sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(len(batch) * TOGETHER_CHARS / max(1, batch.nbytes)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                texts, known = part.column(1).to_pylist(), np.array(part.column(2).to_pylist(), bool)
                langs, scores = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known.any() and held.value.languages:
                    langs[known], scores[known] = judge([t for t, k in zip(texts, known) if k])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", has_letter).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark, root: str) -> DataFrame:
    """The language of every document under ``root``; two thirds of them may serve as samples."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict_language(docs, train(sample_texts(docs.where(fold("doc_id", 3) != 1))))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
