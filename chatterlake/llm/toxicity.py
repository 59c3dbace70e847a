"""Toxicity scores from a support vector machine with a subsequence string kernel.

Words are compared by the triples of letters they share in the same order, also with other
characters in between; wider triples count less. So a gapped or padded insult ("st-upid",
"i.d.i.o.t") stays close to the plain one, and one with a new ending close to its stem. The
kernel is mapped to a bounded number of landmark words (Nyström), on which a linear machine is
trained. Since the machine is linear in the triples, a trained model is one table of their
weights. A text is as toxic as its most toxic word.

Labels belong to whole documents. The words that speak for toxicity are those that toxic documents
use in several contexts and clean ones hardly ever, so that some wrong labels and quotations do no
harm; then the machine is trained in rounds that add the clean words it found most toxic.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.language_id import fold
from chatterlake.llm.row_keys import drop_rows, keyed
from chatterlake.session import cut_lineage

#: Letters known apart; the rest share one symbol. 0 is no letter, 1 and 2 are a word's ends.
SYMBOLS, START, END, RARE = 40, 1, 2, 3
#: Distance from a triple's first to its last character, and a triple's loss for each step of it.
SPAN, DECAY = 5, 0.8
#: Longer words are looked at in overlapping parts of this many characters.
PART = 24
TOGETHER_CHARS = 8_000_000
#: Least share of toxic documents among those with a word that speaks for toxicity.
TELLING = 0.8
#: Left out at the ends of words that are counted.
MARKS = string.punctuation + string.digits
#: Counted words that are handed on together.
COUNTED = 50_000
#: Three or more letters with one space between them.
LONE_LETTERS = re.compile(r"\b[^\W\d_](?: [^\W\d_]\b){2,}")


class Kernel(NamedTuple):
    """Symbols by code point; code points beyond the table are rare."""

    symbols: np.ndarray

    def triples(self, words: list[str]) -> Iterator[tuple[np.ndarray, float]]:
        """For each shape of triple, its codes at every place of every word (0: none), and its weight."""
        chars = np.array(words, f"U{PART}").view(np.uint32).reshape(len(words), PART)
        longest = max(1, int((chars > 0).sum(axis=1).max(initial=1)))
        chars = chars[:, :longest]
        body = self.symbols[np.minimum(chars, len(self.symbols) - 1)]
        coded = np.zeros((len(words), longest + 2 + SPAN), np.int32)
        coded[:, 0], coded[:, 1:longest + 1] = START, body
        coded[np.arange(len(words)), (chars > 0).sum(axis=1) + 1] = END
        n = longest + 2
        for far in range(2, SPAN + 1):
            for near in range(1, far):
                a, b, c = coded[:, :n], coded[:, near:n + near], coded[:, far:n + far]
                yield np.where((a > 0) & (b > 0) & (c > 0), (a * SYMBOLS + b) * SYMBOLS + c, 0), DECAY ** (far + 1)

    def score(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """The weighted sum of every word's triples, over the norm of their own weights.

        ``weights`` has a row for each triple: a number, or one for each of several sums.
        """
        total, norm = np.zeros((len(words), *weights.shape[1:]), np.float32), np.full(len(words), 1e-9)
        for codes, weight in self.triples(words):
            total += weight * weights[codes].sum(axis=1)
            norm += weight * weight * np.count_nonzero(codes, axis=1)
        return (total.T / np.sqrt(norm)).T

    def profile(self, word: str) -> np.ndarray:
        """One word's normalised weight of every triple."""
        out, norm = np.zeros(SYMBOLS ** 3, np.float32), 1e-9
        for codes, weight in self.triples([word]):
            np.add.at(out, codes.ravel(), weight * (codes.ravel() > 0))
            norm += weight * weight * np.count_nonzero(codes)
        return out / math.sqrt(norm)


class Model(NamedTuple):
    kernel: Kernel
    weights: np.ndarray
    bias: float
    #: Slope and offset of the logistic curve from a text's highest word to its score.
    slope: float = 4.0
    offset: float = 0.0


def parts_of(word: str) -> list[str]:
    return [word] if len(word) <= PART else [word[i:i + PART] for i in range(0, len(word) - PART // 2, PART // 2)]


def spelled_out(texts: pa.Array) -> pa.Array:
    """``texts`` with words spelled letter by letter ("i d i o t") joined."""
    spelled = pc.fill_null(pc.match_substring_regex(texts, r"\pL \pL \pL"), False)
    if not pc.any(spelled).as_py():
        return texts
    joined = [LONE_LETTERS.sub(lambda m: m[0].replace(" ", ""), t) for t in texts.filter(spelled).to_pylist()]
    return pc.replace_with_mask(texts, spelled, pa.array(joined, texts.type))


def highest_words(texts: pa.Array, model: Model) -> tuple[np.ndarray, list[str | None]]:
    """Each text's most toxic word and its distance from the boundary; -inf and None without words."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    split = pc.ascii_split_whitespace(spelled_out(lower))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    scores = np.full(len(words), -np.inf)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # Words of like length together, so that short ones aren't padded to the longest.
    for low, high in ((0, 8), (8, 12), (12, PART)):
        chosen = np.flatnonzero((sizes > low) & (sizes <= high))
        for at in range(0, len(chosen), 50_000):
            part = chosen[at:at + 50_000]
            scores[part] = model.kernel.score([words[i] for i in part], model.weights)
    for i in np.flatnonzero(sizes > PART):
        scores[i] = model.kernel.score(parts_of(words[i]), model.weights).max()
    at = coded.indices.to_numpy(zero_copy_only=False)
    bounds = split.offsets.to_numpy()
    bounds = bounds - bounds[0]
    best, names = np.full(len(texts), -np.inf), [None] * len(texts)
    for t, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a and sizes[w := at[a + scores[at[a:b]].argmax()]]:
            best[t], names[t] = scores[w] + model.bias, words[w]
    return best, names


def train_machine(kernel: Kernel, toxic: list[str], clean: list[str], landmarks: int = 256, penalty: float = 1e-4) -> Model:
    """A linear machine with squared hinge loss on Nyström features; both sides weigh the same."""
    step = lambda words, n: words[::max(1, -(-len(words) // n))]
    marks = np.array([kernel.profile(w) for w in (*step(toxic, landmarks // 2), *step(clean, landmarks // 2))])
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6 * values.max()
    to_features = vectors[:, good] / np.sqrt(values[good])
    words, by_triple = [*toxic, *clean], np.ascontiguousarray(marks.T)
    like = np.concatenate([kernel.score(words[i:i + 200], by_triple) for i in range(0, len(words), 200)])
    x = np.c_[like @ to_features, np.ones(len(like))]
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = np.r_[np.full(len(toxic), 0.5 / len(toxic)), np.full(len(clean), 0.5 / len(clean))]
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-9
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps settle once the set of words inside the margin does
        inside = y * (x @ beta) < 1
        xi = x[inside] * cost[inside, None]
        new = np.linalg.solve(xi.T @ x[inside] + np.diag(ridge), xi.T @ y[inside])
        if np.allclose(new, beta, atol=1e-9):
            break
        beta = new
    return Model(kernel, ((to_features @ beta[:-1]) @ marks).astype(np.float32), float(beta[-1]))


def telling_words(sample: DataFrame, clean_words: int, chance: float = 0.05) -> tuple[list[str], list[str]]:
    """All words that hardly any but toxic documents use, and ``clean_words`` others, drawn at random.

    A document counts once for a word, and documents with the same word before it count as one,
    so that copies, however many, do not make their words look telling. Toxic words need so many
    toxic documents that by chance ``chance`` words at most would have as many (Chernoff's bound).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str, str]] = []
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = [w.strip(MARKS) for w in text.as_py().lower().split()]
                rows += [(toxic, w, b) for w, b in dict(zip(reversed(words), [*reversed(words[:-1]), ""])).items() if w]
                if len(rows) > COUNTED:
                    yield counted(rows)
                    rows = []
        yield counted(rows)

    def counted(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.string()))],
                                          ["toxic", "word", "before"])

    counts = cut_lineage(sample.select("toxic", "text").mapInArrow(run, "toxic int, word string, before string").distinct()
                         .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    words, bad, good = counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    if not bad or not good:
        return [], []
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share * ((bad + good) / bad)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) * ((bad + good) / good))).otherwise(0.0)
    telling = (F.col("toxic") > 0) & (share >= max(TELLING, bad / (bad + good))) & (surprise >= math.log(words / chance))
    toxic = counts.where(telling).orderBy(F.desc("toxic"), "word").collect()
    clean = counts.where((F.col("clean") > 0) & ~telling).orderBy(F.xxhash64("word"), "word").limit(clean_words).collect()
    return [r["word"] for r in toxic], [r["word"] for r in clean]


def letters_of(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def padded(word: str) -> list[str]:
    """The word itself and with characters put between its letters."""
    return [word, ".".join(word), word[:2] + "*" + word[2:], word[:3] + "-" + word[3:]]


def train(labelled: DataFrame, most_documents: int = 20_000, clean_words: int = 4_000, rounds: int = 3) -> Model | None:
    """A model from ``labelled`` (text, toxic 0 or 1, at: any number that orders the rows at random).

    The training sample is bounded: it has ``most_documents`` labelled rows, and of their clean words
    ``clean_words`` at first; every round adds all those that the machine took for toxic. None if no word
    sets toxic documents apart.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IN (0, 1)")
    last = usable.select("at").orderBy("at").limit(most_documents).agg(F.max("at")).first()[0]
    sample = cut_lineage(usable.where(F.col("at") <= F.lit(last)).select("text", F.col("toxic").cast("int").alias("toxic")))
    toxic, clean = telling_words(sample, clean_words)
    if not toxic or not clean:
        return None
    letters, counts = np.unique([c for w in (*toxic, *clean) for c in w if c.isalpha()], return_counts=True)
    symbols = np.array([RARE if chr(i).isalpha() else 0 for i in range(0x3000)] + [RARE], np.int32)
    for i, c in enumerate(letters[np.argsort(-counts, kind="stable")][:SYMBOLS - RARE - 1]):
        if ord(c) < 0x3000:
            symbols[ord(c)] = RARE + 1 + i
    kernel, hard = Kernel(symbols), []
    known = set(map(letters_of, toxic))
    positive = [p for w in toxic for form in padded(w) for p in parts_of(form)]
    for _ in range(rounds):
        model = train_machine(kernel, positive, sorted({*(w[:PART] for w in clean), *hard}))
        found = [(r["toxic"], r["highest"], r["word"]) for r in score_words(sample, model, "toxic int").collect() if r["word"]]
        hard += sorted({p for t, h, w in found if not t and h > -0.8 and letters_of(w) not in known for p in parts_of(w)})
    return calibrated(model, np.array([h for _, h, _ in found]), np.array([t for t, _, _ in found]))


def calibrated(model: Model, highest: np.ndarray, toxic: np.ndarray) -> Model:
    """``model`` with the logistic curve that fits the labels best, by Newton's method.

    Steps that would make the fit worse are halved, since full ones may run away where the labels are
    nearly separable.
    """
    x, w = np.c_[np.clip(highest, -2, 2), np.ones(len(highest))], np.zeros(2)
    loss = lambda w: np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ w)).sum() + 0.005 * w @ w
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return model._replace(slope=float(w[0]), offset=float(w[1])) if w[0] > 0 else model


def score_words(docs: DataFrame, model: Model | None, key: str) -> DataFrame:
    """(key column, highest, word): each text's most toxic word; ``key`` is the column's name and type."""
    held, name = docs.sparkSession.sparkContext.broadcast(model), key.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(len(batch) * TOGETHER_CHARS / max(1, batch.nbytes)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                highest, words = highest_words(part.column(1), held.value) if held.value else ([-math.inf] * len(part), [None] * len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(highest, pa.float64()), pa.array(words, pa.string())], [name, "highest", "word"])

    return docs.select(name, "text").mapInArrow(run, f"{key}, highest double, word string")


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score, word) for every row: how likely its whole text is toxic, and its most toxic word.

    Null, empty and white texts, and all texts without a model, score 0. Repeated rows get equal
    results; columns besides doc_id and text are ignored.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    slope, offset = (model.slope, model.offset) if model else (1.0, 0.0)
    score = 1 / (1 + F.exp(-(F.greatest("highest", F.lit(-1e3)) * slope + offset)))
    return score_words(docs, model, f"doc_id {kind}").select(
        "doc_id", F.when(F.col("word").isNull(), 0.0).otherwise(score).alias("score"), "word")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model of the labelled documents whose fold of five is not 0; the others stay for tests."""
    known = labels.where(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("labelled_id"), "toxic")
    texts = docs.select("doc_id", "text")
    return train(texts.join(known, texts.doc_id == known.labelled_id).select("text", "toxic", F.xxhash64("doc_id").alias("at")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return drop_rows(docs, score_toxicity(keyed(docs), train_on_labels(docs, labels)).where(F.col("score") >= threshold))


def document_toxicity(spark, root: str) -> DataFrame:
    """How toxic every document under ``root`` is."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_on_labels(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
