"""Language identification: a multinomial naive Bayes model over words and character trigrams.

Features are hashed into a fixed number of buckets, so the model is a table of fixed size however
many distinct features the samples hold. Fitting is one Spark aggregation; scoring adds a
``language`` column where the rows are, with no shuffle, a whole block of texts at a time. All
log-probabilities are scaled integers, so sums, and therefore labels, do not depend on order or
partitioning; ties go to the lowest language code.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SCALE = 1_000_000
#: Rows of the weight table are 2 ** BITS; with six languages it takes 6 MB.
BITS = 18
#: Texts are looked at in blocks of about this many characters.
BLOCK_CHARS = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def character_kinds() -> np.ndarray:
    """For every code point: 2 for letters, 1 for combining marks, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)


def features(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it belongs to, and whether each text has a letter.

    Features are the words, which are runs of letters and marks, and the three characters around
    each letter, with a space before and after a word; all lower-cased.
    """
    lower = [t.lower() for t in texts]
    codes = np.frombuffer((" " + "".join(t + " " for t in lower)).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.r_[0, np.repeat(np.arange(len(lower)), [len(t) + 1 for t in lower])]
    kind = kinds[codes]
    codes = np.where(kind > 0, codes, 32).astype(np.uint64)
    at = np.flatnonzero(kind)
    trigrams = codes[at - 1] << np.uint64(42) | codes[at] << np.uint64(21) | codes[at + 1]
    first = np.flatnonzero(kind[at - 1] == 0)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    powers = np.cumprod(np.full(place.max(initial=0) + 1, FACTOR))
    words = np.add.reduceat(codes[at] * powers[place], first) if len(at) else trigrams
    hashes = np.concatenate([trigrams, ~words]) * FACTOR
    buckets = ((hashes ^ hashes >> np.uint64(32)) * FACTOR >> np.uint64(64 - BITS)).astype(np.int64)
    return buckets, owner[np.concatenate([at, at[first]])], np.bincount(owner[kind == 2], minlength=len(lower)) > 0


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in blocks of bounded size, each with its first place; null counts as empty."""
    block, first, size = [], 0, 0
    for i, t in enumerate(texts):
        block.append(t or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS or i + 1 == len(texts):
            yield first, block
            block, first, size = [], i + 1, 0


@dataclass
class LanguageModel:
    langs: list[str]
    priors: np.ndarray
    unseen: np.ndarray
    #: Scaled log(count + 1) for every language and bucket.
    weights: np.ndarray
    kinds: np.ndarray
    #: This model, as the workers hold it.
    shared: Broadcast | None = None

    def detect(self, texts: list[str | None]) -> list[str]:
        """The language of each text; 'unknown' without letters."""
        out = []
        for _, block in blocks(texts):
            buckets, owner, known = features(block, self.kinds)
            n = np.bincount(owner, minlength=len(block))
            # Sums of integers below 2 ** 53 are exact.
            scores = [p + n * u + np.bincount(owner, w[buckets], len(block)) for p, u, w in zip(self.priors, self.unseen, self.weights)]
            out += [self.langs[i] if k else UNKNOWN for i, k in zip(np.argmax(scores, axis=0), known)]
        return out

    def predict(self, text: Column) -> Column:
        """Language of ``text``; 'unknown' without letters, or if the model has no language."""
        if not self.langs:
            return F.lit(UNKNOWN)
        held = self.shared

        @F.pandas_udf("string")
        def detect(texts: pd.Series) -> pd.Series:
            return pd.Series(held.value.detect(texts.tolist()), dtype=object)

        return detect(text)


def fit_language_model(samples: DataFrame) -> LanguageModel:
    """Fit on labelled samples (text, lang); rows with NULL lang are ignored.

    One aggregation counts every language's buckets, with its number of documents under bucket -1.
    At most 2 ** BITS + 1 rows per language reach the driver, whatever the number of samples.
    """
    kinds = character_kinds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for first, block in blocks(batch.column(1).to_pylist()):
                buckets, owner, _ = features(block, kinds)
                rows = first + np.concatenate([owner, np.arange(len(block))])
                yield pa.RecordBatch.from_arrays([pa.array(langs[rows], pa.string()), pa.array(np.concatenate([buckets, np.full(len(block), -1)]))],
                                                 ["lang", "bucket"])

    counts = samples.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(run, "lang string, bucket long").groupBy(
        "lang", "bucket").count().toArrow().to_pandas()
    langs, rows = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    table = np.zeros((len(langs), 2 ** BITS + 1), np.int64)
    table[rows, counts["bucket"]] = counts["count"]
    docs, table = table[:, -1], table[:, :-1]
    scaled = lambda x: np.rint(np.log(x) * SCALE).astype(np.int64)
    used = np.count_nonzero(table.any(axis=0))
    model = LanguageModel(langs.tolist(), scaled(docs / max(1, docs.sum())), scaled(1 / np.maximum(1, table.sum(axis=1) + used)),
                          scaled(table + 1).astype(np.int32), kinds)
    model.shared = samples.sparkSession.sparkContext.broadcast(model)
    return model


def label_language(df: DataFrame, model: LanguageModel, text_col: str = "body", out_col: str = "language") -> DataFrame:
    """Add ``out_col`` with the detected language of ``text_col``; never filters or moves rows."""
    return df.withColumn(out_col, model.predict(F.col(text_col)))


def split_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (sample_id % 5 <> 0) and held-out rows (sample_id % 5 = 0), labelled only."""
    labelled = samples.where(F.col("lang").isNotNull())
    return labelled.where(F.col("sample_id") % 5 != 0), labelled.where(F.col("sample_id") % 5 == 0)


def evaluate_language_detection(samples: DataFrame) -> DataFrame:
    """Per true language of the held-out samples: samples, correct predictions and accuracy."""
    train, held = split_samples(samples)
    model = fit_language_model(train)
    pred = label_language(held, model, "text", out_col="predicted")
    return pred.groupBy("lang").agg(
        F.count("*").alias("samples"),
        F.sum((F.col("predicted") == F.col("lang")).cast("bigint")).alias("correct"),
    ).select("lang", "samples", "correct", (F.col("correct") / F.col("samples")).cast("double").alias("accuracy"))
