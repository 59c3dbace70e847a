"""Three-class sentiment with the parent comment as context.

The labelling chain is: parent context (one hop, same batch) -> model input text -> truncation
to the model's token limit -> model -> label mapping. The model is pluggable:

* :class:`LexiconModel` (default) scores in built-in Column expressions: it counts positive and
  negative lexicon words ``p`` and ``n``; the raw label is LABEL_2 if p > n, LABEL_0 if n > p,
  else LABEL_1, and the confidence is (|p - n| + 1) / (|p - n| + 3). It is a stand-in with the
  contract of a transformer classifier, not a trained model.
* :class:`BatchModel` wraps any batch predictor (for example a transformer loaded once per
  Python worker) with ``predict_batch_udf``, which feeds it Arrow batches of a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlake.functions.text import letter_words
from chatterlake.operators.threads import context_text, parent_context

# Raw model labels and the names stored in the warehouse; any other raw label is 'unknown'.
LABEL_NAMES = {"LABEL_0": "negative", "LABEL_1": "neutral", "LABEL_2": "positive"}
UNKNOWN = "unknown"

# The model's input limit, and the special tokens the tokenizer adds around the content.
MAX_TOKENS = 512
SPECIAL_TOKENS = 2

# Lexicon of the default scorer, in the six languages of the platforms (accents removed as
# well as kept, since informal writing often drops them).
POSITIVE_WORDS = [
    # en
    "love", "loved", "loving", "great", "amazing", "awesome", "excellent", "good", "nice",
    "brilliant", "perfect", "happy", "best", "fantastic", "wonderful", "solid", "smooth",
    "impressive", "recommend", "beautiful", "fast", "like", "enjoy", "worth",
    # es
    "genial", "bueno", "buena", "excelente", "increible", "increíble", "encanta", "perfecto",
    "mejor", "bonito", "rapido", "rápido", "feliz", "maravilloso",
    # fr
    "super", "excellent", "bon", "bonne", "parfait", "adore", "magnifique", "génial",
    "meilleur", "rapide", "top",
    # de
    "toll", "gut", "liebe", "großartig", "grossartig", "super", "perfekt", "schön", "schon",
    "beste", "schnell", "klasse",
    # pt
    "otimo", "ótimo", "bom", "boa", "excelente", "incrivel", "incrível", "amo", "adoro",
    "perfeito", "lindo", "melhor",
    # it
    "ottimo", "bello", "bella", "fantastico", "adoro", "buono", "perfetto", "migliore",
    "veloce", "stupendo",
]
NEGATIVE_WORDS = [
    # en
    "hate", "hated", "terrible", "awful", "horrible", "bad", "worst", "useless", "annoying",
    "disappointing", "disappointed", "broken", "slow", "poor", "trash", "garbage", "sucks",
    "waste", "overpriced", "buggy", "meh", "refund",
    # es
    "malo", "mala", "terrible", "horrible", "odio", "peor", "decepcionante", "lento", "roto",
    "basura", "inutil", "inútil",
    # fr
    "nul", "nulle", "mauvais", "mauvaise", "horrible", "terrible", "déteste", "deteste",
    "décevant", "decevant", "pire", "lent", "cassé",
    # de
    "schlecht", "schrecklich", "furchtbar", "hasse", "enttäuschend", "enttauschend",
    "langsam", "kaputt", "schlimmste", "nutzlos",
    # pt
    "ruim", "terrivel", "terrível", "horrivel", "horrível", "pessimo", "péssimo", "odeio",
    "decepcionante", "lento", "quebrado", "pior",
    # it
    "pessimo", "terribile", "orribile", "odio", "deludente", "brutto", "lento", "rotto",
    "peggiore", "inutile",
]

PREDICTION = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


# A token of models without a tokenizer: up to eight letters or digits, or one other character,
# with the white space after it.
TOKEN = r"(?:[\p{L}\p{M}\p{N}]{1,8}+|[^\p{L}\p{M}\p{N}\s])\s*+"
CUT = T.StructType([
    T.StructField("model_text", T.StringType()),
    T.StructField("tokens", T.IntegerType()),
    T.StructField("truncated", T.BooleanType()),
])


def truncate_tokens(text: Column, max_tokens: int = MAX_TOKENS, special: int = SPECIAL_TOKENS) -> Column:
    """The longest beginning of ``text`` that has at most ``max_tokens - special`` tokens.

    Returns a struct of the text kept, its tokens with the special ones, and whether something
    was cut. The parent context follows the body, so it is what gets cut first.
    """
    kept = F.regexp_extract(text, rf"^\s*+(?:{TOKEN}){{0,{max_tokens - special}}}+", 0)
    return F.struct(
        kept.alias("model_text"),
        (F.regexp_count(kept, F.lit(TOKEN)) + special).cast("int").alias("tokens"),
        (F.length(kept) < F.length(text)).alias("truncated"),
    )


def cut_at_token(text: str, spans: list[tuple[int, int]], most: int) -> tuple[str, int, bool]:
    """The beginning of ``text`` with at most ``most`` tokens, their number, and whether it was cut.

    ``spans`` are the tokens' first and last places in ``text``. Where the limit falls between two
    tokens of one character, the character is left out.
    """
    if len(spans) <= most:
        return text, len(spans), False
    while most and spans[most][0] < spans[most - 1][1]:
        most -= 1
    return text[:spans[most - 1][1]] if most else "", most, True


def sentiment_label(raw: Column) -> Column:
    """LABEL_0/1/2 -> negative/neutral/positive; anything else 'unknown'."""
    names = F.create_map(*[x for k, v in LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, raw), F.lit(UNKNOWN))


@dataclass
class LexiconModel:
    """Default scorer, entirely in JVM expressions."""

    positive: tuple[str, ...] = tuple(sorted(set(POSITIVE_WORDS)))
    negative: tuple[str, ...] = tuple(sorted(set(NEGATIVE_WORDS)))

    def predict(self, text: Column) -> Column:
        toks = letter_words(text)
        # isin over a literal list becomes a hash-set lookup (InSet) in the optimised plan.
        p = F.size(F.filter(toks, lambda t: t.isin(list(self.positive))))
        n = F.size(F.filter(toks, lambda t: t.isin(list(self.negative))))
        d = F.abs(p - n)
        label = F.when(p > n, F.lit("LABEL_2")).when(n > p, F.lit("LABEL_0")).otherwise(F.lit("LABEL_1"))
        score = (d + 1).cast("double") / (d + 3).cast("double")
        return F.struct(label.alias("label"), score.alias("score"))


@dataclass
class BatchModel:
    """A batch predictor run in Python workers on fixed-size Arrow batches.

    ``make_predict_fn`` is called once per Python worker; it returns a function from a numpy
    array of texts to a dict with 'label' (raw labels) and 'score' arrays of the same length.
    """

    make_predict_fn: Callable[[], Callable]
    batch_size: int = 32
    #: Called once per Python worker; returns a function that gives the (start, end) places of a
    #: text's tokens, without special ones. Without it, short pieces of words are counted.
    make_tokenize_fn: Callable[[], Callable[[str], list[tuple[int, int]]]] | None = None
    #: Tokens that the model's tokenizer adds to every text.
    special_tokens: int = SPECIAL_TOKENS

    def truncate(self, text: Column, max_tokens: int) -> Column:
        """The start of ``text`` that fits the model; context follows the body, so it is cut first."""
        if self.make_tokenize_fn is None:
            return truncate_tokens(text, max_tokens, self.special_tokens)
        make, special = self.make_tokenize_fn, self.special_tokens

        @F.pandas_udf(CUT)
        def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            tokenize = make()
            for texts in batches:
                rows = [cut_at_token(t, tokenize(t), max_tokens - special) for t in texts]
                out = pd.DataFrame(rows, columns=["model_text", "tokens", "truncated"])
                yield out.assign(tokens=out["tokens"] + special)

        return cut(text)

    def predict(self, text: Column) -> Column:
        from pyspark.ml.functions import predict_batch_udf

        udf = predict_batch_udf(
            self.make_predict_fn,
            return_type=PREDICTION,
            batch_size=self.batch_size,
            input_tensor_shapes=None,
        )
        return udf(text)


def model_inputs(comments: DataFrame, model=None, body_col: str = "body", max_tokens: int = MAX_TOKENS,
                 scope: tuple[str, ...] = (), candidates: DataFrame | None = None) -> DataFrame:
    """Add model_text, tokens and truncated to every comment: what the model gets to read of the
    comment and its parent."""
    with_ctx = parent_context(comments, body_col, scope, candidates)
    cut = getattr(model, "truncate", truncate_tokens)
    # The input is a column of its own, so that it is put together once and not for each use.
    return with_ctx.withColumn("_input", context_text(body_col)).withColumn("_cut", cut(F.col("_input"), max_tokens)).select(
        *comments.columns, "_cut.*")


def label_sentiment(comments: DataFrame, model=None, body_col: str = "body",
                    max_tokens: int = MAX_TOKENS, scope: tuple[str, ...] = (),
                    candidates: DataFrame | None = None) -> DataFrame:
    """Add ``sentiment`` and ``sentiment_score`` to every comment; the row count never changes.

    The parent's body (same batch, same platform, one hop) is appended as context, the input is
    cut to the model's token limit, and raw labels are mapped to names.
    """
    model = model or LexiconModel()
    inputs = model_inputs(comments, model, body_col, max_tokens, scope, candidates)
    scored = inputs.withColumn("_pred", model.predict(F.col("model_text")))
    return scored.select(
        *comments.columns,
        sentiment_label(F.col("_pred.label")).alias("sentiment"),
        F.col("_pred.score").cast("double").alias("sentiment_score"),
    )
