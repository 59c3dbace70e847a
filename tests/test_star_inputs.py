import os

from pyspark.sql import functions as F

from chatterlake import catalog
from chatterlake.operators.sentiment import BatchModel, cut_at_token, label_sentiment, model_inputs, truncate_tokens


def test_dimension_and_fact_hold_every_comment_of_the_selected_posts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    want = {(r.platform_id, r.id) for r in catalog.comments_for_posts(spark, root).select("platform_id", "id").collect()}
    for build in (catalog.comment_dim, catalog.sentiment_fact):
        got = [(r.platform_id, r.comment_id) for r in build(spark, root).select("platform_id", "comment_id").collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_model_input_is_cut_by_the_models_own_tokens(spark):
    # A made-up tokenizer: every two characters are one token, and two tokens are special.
    def make_tokenize():
        return lambda text: [(i, min(i + 2, len(text))) for i in range(0, len(text), 2)]

    def make_predict():
        import numpy as np

        return lambda texts: {"label": np.array(["LABEL_1"] * len(texts)), "score": np.array([float(len(t)) for t in texts])}

    comments = spark.createDataFrame(
        [(1, "p", "a", None, 0, "x", "parent " * 40), (1, "p", "b", "a", 1, "y", "short reply")],
        "platform_id int, post_id string, id string, parent_id string, depth int, author string, body string",
    ).withColumn("timestamp", F.lit("2026-03-01").cast("timestamp"))
    model = BatchModel(make_predict, make_tokenize_fn=make_tokenize)
    got = {r.id: r.sentiment_score for r in label_sentiment(comments, model, max_tokens=12).collect()}
    assert got == {"a": 20.0, "b": 20.0}
    cut = {r.id: (r.model_text, r.tokens, r.truncated) for r in model_inputs(comments, model, max_tokens=12).collect()}
    assert cut == {"a": (("parent " * 3)[:20], 12, True), "b": ("short reply [CONTEXT"[:20], 12, True)}


def test_characters_cut_in_half_are_left_out():
    # Made-up byte tokens: the character at place 1 is two tokens.
    spans = [(0, 1), (1, 2), (1, 2), (2, 3)]
    assert [cut_at_token("aéb", spans, n) for n in range(5)] == [
        ("", 0, True), ("a", 1, True), ("a", 1, True), ("aé", 3, True), ("aéb", 4, False)]


def test_texts_are_cut_after_whole_pieces(spark):
    texts = ["", "  ", "one two  three ", "a" * 20, "x" * 100_000, "😀😀😀😀", "é, ü! ", "w " * 5_000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for most in (5, 512):
        for r in df.select("t", truncate_tokens(F.col("t"), most).alias("c")).collect():
            assert r.t.startswith(r.c.model_text) and r.c.tokens <= most and r.c.truncated == (r.c.model_text != r.t)
            assert not r.c.truncated or r.c.tokens == most
    got = {r.t: r.c.model_text for r in df.select("t", truncate_tokens(F.col("t"), 4).alias("c")).collect()}
    assert got["one two  three "] == "one two  " and got["a" * 20] == "a" * 16 and got["😀😀😀😀"] == "😀😀"
