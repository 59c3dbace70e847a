"""Words of praise and of complaint, learned from comments alone.

Opinions keep company: a comment that praises uses several words of praise. Starting from a few known
words of each language, every round lets each comment lean as its known words do, and each word as
the comments around it do. What a comment's plain words lean towards anyway, such as those of a
language with more praise in it, is taken off, so articles and product names end near zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.sentiment import LexiconModel
from chatterlake.session import cut_lineage

# Known words in English, Spanish, French, German, Portuguese and Italian.
PRAISE = ("good", "great", "bueno", "perfecto", "bon", "parfait", "gut", "perfekt", "bom", "perfeito", "buono", "perfetto")
COMPLAINT = ("bad", "awful", "malo", "peor", "mauvais", "pire", "schlecht", "langsam", "ruim", "pior", "cattivo", "peggiore")


#: Texts are kept in blocks of up to this many, each with a list of its words.
BLOCK_TEXTS = 10_000
BLOCK = "words array<string>, places binary, lengths array<int>"


def _blocks(texts: DataFrame) -> DataFrame:
    """(block, words, places, lengths): many texts in each row.

    ``words`` has every word of the block once, ``places`` says where each text's words stand in it,
    one text after another, and ``lengths`` how many of them a text has. Blocks move in every round,
    so places are compressed numbers of the smallest type that counts the words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_TEXTS):
                column = batch.column(0).slice(first, BLOCK_TEXTS)
                found = column.flatten().dictionary_encode()
                places = found.indices.to_numpy().astype(np.min_scalar_type(len(found.dictionary)))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(found.dictionary), pa.array([zlib.compress(places.tobytes(), 1)]), one(pc.list_value_length(column))],
                    ["words", "places", "lengths"])

    return texts.select("words").mapInArrow(run, BLOCK).withColumn("block", F.monotonically_increasing_id())


def _word_sums(blocks: DataFrame, words: DataFrame, work: Callable[..., list[np.ndarray]], *names: str) -> DataFrame:
    """(word, *names): for every word, sums over all texts with it.

    ``work`` gets a block's texts, as the number of the text and the place of the word for all of its
    words, and the values that ``words`` has for each place (0 for words that it leaves out). It returns
    the block's sums for every place. Only a block's list of words meets ``words``, not every text's.
    """
    values = [c for c in words.columns if c != "word"]
    known = blocks.select("block", F.posexplode("words").alias("at", "word")).join(words, "word").groupBy("block").agg(
        F.collect_list(F.struct("at", *[F.col(c).cast("double").alias(c) for c in values])).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, places, lengths, known in zip(*batch.columns):
                places = np.frombuffer(zlib.decompress(places.as_py()), np.min_scalar_type(len(found.values))).astype(np.int64)
                lengths = lengths.values.to_numpy()
                given = np.zeros((len(values), len(found.values)))
                if known.is_valid:
                    at, *columns = (c.to_numpy(zero_copy_only=False) for c in known.values.flatten())
                    given[:, at] = columns
                sums = work(np.repeat(np.arange(len(lengths)), lengths), places, *given)
                yield pa.RecordBatch.from_arrays([found.values, *map(pa.array, sums)], ["word", *names])

    rows = blocks.join(known, "block", "left").select("words", "places", "lengths", "known")
    sums = rows.mapInArrow(run, ", ".join(["word string", *(f"{n} double" for n in names)]))
    return sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])


def _leaning(text: np.ndarray, place: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    # How a text leans for one of its words is decided by the others.
    lean = np.tanh(np.bincount(text, weight[place])[text] - weight[place])
    return [np.bincount(place, lean), np.bincount(place, np.abs(lean))]


def _usual(text: np.ndarray, place: np.ndarray, lean: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    # A text's usual lean is that of its words, where common words, which carry no opinion, count most.
    usual = np.bincount(text, lean[place]) / np.bincount(text, texts[place])
    return [np.bincount(place, usual[text])]


def _round(blocks: DataFrame, words: DataFrame, seeds: Column) -> DataFrame:
    """``words`` with the polarity and weight that follow from their present weights."""
    leaning = _word_sums(blocks, words.where("weight != 0").select("word", "weight"), _leaning, "lean", "opinion")
    leaning = cut_lineage(leaning.join(words.select("word", "comments", "texts"), "word"))
    usual = _word_sums(blocks, leaning.select("word", "lean", "texts"), _usual, "usual")
    surplus = F.col("lean") - F.col("usual")
    # Ten more opinions without any lean keep rare words near zero.
    polarity = F.coalesce(seeds, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), surplus / (F.col("opinion") + 10))))
    clear = (F.abs(surplus) > 3 * F.sqrt(F.col("opinion") + 1)) & (F.abs("polarity") > 0.2)
    return cut_lineage(leaning.join(usual, "word").withColumn("polarity", polarity).select(
        "word", "comments", "texts", "polarity", F.when(seeds.isNotNull() | clear, F.col("polarity")).otherwise(0.0).alias("weight")))


def learn_polarity(comments: DataFrame, praise: tuple[str, ...] = PRAISE, complaint: tuple[str, ...] = COMPLAINT, rounds: int = 3) -> DataFrame:
    """(word, comments, polarity) for every word in ``comment_text``.

    Words are runs of letters and digits, lower-cased. ``comments`` counts the comments with the
    word; polarity runs from -1 (complaint) to 1 (praise), and the given words keep 1 or -1.
    Comments with the same words, such as those of bots, are learned from once, however many there
    are. Null and wordless comments teach nothing; without any comment there are no words.
    """
    words = F.transform(F.regexp_extract_all("comment_text", F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)
    texts = comments.select(F.array_sort(F.array_distinct(words)).alias("words")).where(F.size("words") > 0)
    texts = cut_lineage(texts.groupBy("words").agg(F.count("*").alias("copies")))
    seeds = F.when(F.col("word").isin(*praise), 1.0).when(F.col("word").isin(*complaint), -1.0)
    known = cut_lineage(texts.select("copies", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("copies").alias("comments"), F.count("*").alias("texts")).withColumn("weight", F.coalesce(seeds, F.lit(0.0))))
    blocks = cut_lineage(_blocks(texts))
    for _ in range(rounds):
        known = _round(blocks, known, seeds)
    return known.select("word", "comments", "polarity")


def learned_model(polarity: DataFrame, least: float = 0.3, least_comments: int = 20, most_words: int = 5_000) -> LexiconModel:
    """A sentiment model that counts the learned words of praise and complaint.

    It knows the ``most_words`` most frequent words of either side whose polarity is ``least`` or
    more and that stand in ``least_comments`` comments, which bounds its size.
    """
    def side(sign: int) -> tuple[str, ...]:
        clear = polarity.where((F.col("polarity") * sign >= least) & (F.col("comments") >= least_comments))
        return tuple(r["word"] for r in clear.orderBy(F.desc("comments"), "word").limit(most_words).collect())

    return LexiconModel(side(1), side(-1))
