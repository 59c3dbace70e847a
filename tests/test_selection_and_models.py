import collections
import datetime as dt
import math
import os

import pandas as pd
import regex
from pyspark.sql import functions as F

from chatterlake.operators.language import character_kinds, evaluate_language_detection, features, fit_language_model, label_language
from chatterlake.operators.selection import dedup_posts, search_posts, top_posts_per_search
from chatterlake.operators.sentiment import BatchModel, label_sentiment
from chatterlake.sources.landing import Landing
from chatterlake.sources.reddit import reddit_posts


def landing(spark, data_dir, sf="sf0.01"):
    return Landing(spark, os.path.join(data_dir, sf))


def test_top_k_and_first_hit_match_brute_force(spark, data_dir):
    posts = reddit_posts(landing(spark, data_dir))
    pdf = posts.toPandas().drop_duplicates(["request_id", "rank"])
    capped = top_posts_per_search(posts, 30)
    expected = pdf.sort_values(["request_id", "rank"]).groupby("request_id").head(30)
    assert capped.count() == len(expected)
    got = dedup_posts(capped, None).toPandas()
    exp = (expected.sort_values(["scope_ord", "query_ord", "rank", "request_id"])
           .groupby(["post_id", "run_date"]).head(1))
    assert len(got) == len(exp)
    merged = got.merge(exp, on=["post_id", "run_date"], suffixes=("", "_e"))
    assert (merged["request_id"] == merged["request_id_e"]).all()
    assert (merged["score"] == merged["score_e"]).all()


def test_search_matching_against_brute_force(spark):
    # Made-up posts and terms, including a term that repeats another with case and spaces.
    posts = spark.createDataFrame([
        (1, "a", "sub", "Battery life is great", ""),
        (1, "b", "sub", "battery", "and the LIFE!"),
        (1, "c", "other", "battery life", None),
        (2, "v", None, "Phone review", "unboxing"),
    ], "platform_id int, post_id string, subreddit string, title string, body string")
    terms = spark.createDataFrame([
        (1, 1, "sub", "battery life", 0, 0), (2, 1, "sub", " Battery Life ", 0, 1),
        (3, 2, None, "phone review", 0, 0), (4, 2, None, "¿?", 0, 1), (5, 1, None, "life", 0, 2),
    ], "term_id int, platform_id int, scope string, term string, scope_ord int, query_ord int")
    got = {(r.term_id, r.post_id) for r in search_posts(posts, terms).collect()}
    assert got == {(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "v"), (5, "a"), (5, "b"), (5, "c")}


def test_language_identifier_accuracy_on_held_out(spark, data_dir):
    samples = landing(spark, data_dir, "sf0.1").read("language_samples")
    acc = {r.lang: r.accuracy for r in evaluate_language_detection(samples).collect()}
    assert len(acc) == 6
    assert min(acc.values()) >= 0.95


def test_language_scores_match_brute_force(spark, data_dir):
    rows = landing(spark, data_dir).read("language_samples").where("lang IS NOT NULL")

    def found(text):
        words = regex.findall(r"[\p{L}\p{M}]+", text.lower())
        return words + [("tri", f" {w} "[i:i + 3]) for w in words for i in range(len(w))]

    train, held = ([(r.sample_id, r.lang, found(r.text)) for r in rows.collect() if (r.sample_id % 5 != 0) == keep] for keep in (True, False))
    docs = collections.Counter(lang for _, lang, _ in train)
    counts = {lang: collections.Counter(f for _, x, fs in train if x == lang for f in fs) for lang in sorted(docs)}
    known = len({f for c in counts.values() for f in c})

    def score(lang, fs):
        return math.log(docs[lang] / len(train)) + sum(math.log((counts[lang][f] + 1) / (counts[lang].total() + known)) for f in fs)

    want = {i: max(counts, key=lambda lang: score(lang, fs)) for i, _, fs in held if fs}
    model = fit_language_model(rows.where("sample_id % 5 <> 0"))
    got = {r.sample_id: r.language for r in label_language(rows.where("sample_id % 5 = 0"), model, "text").collect()}
    # Features that share a bucket may tip a very short text.
    assert sum(got[i] == lang for i, lang in want.items()) >= 0.99 * len(want) > 0
    nothing = fit_language_model(rows.limit(0))
    assert {r.language for r in label_language(rows.limit(3), nothing, "text").collect()} == {"unknown"}


def test_language_features_are_words_and_trigrams():
    kinds = character_kinds()
    buckets, owner, letters = features(["Ab ab", "", "12 \u0301", "é", "ab"], kinds)
    of = lambda i: sorted(buckets[owner == i])
    assert [len(of(i)) for i in range(5)] == [6, 0, 2, 2, 3] and letters.tolist() == [True, False, False, True, True]
    assert of(0) == sorted(of(4) * 2)


def test_no_letters_is_unknown(spark, data_dir):
    model = fit_language_model(landing(spark, data_dir).read("language_samples"))
    df = spark.createDataFrame([("",), ("123 !!",), ("😀",), (None,)], "body string")
    assert {r.language for r in label_language(df, model).collect()} == {"unknown"}


def test_batch_model_sees_fixed_batches(spark):
    def make_stub_model():
        # Counts batch sizes; labels every other text LABEL_9 to exercise the 'unknown' mapping.
        import numpy as np

        def predict(texts):
            n = len(texts)
            labels = np.array(["LABEL_9" if i % 2 else "LABEL_2" for i in range(n)], dtype=object)
            return {"label": labels, "score": np.full(n, float(n))}
        return predict

    rows = [(1, "p", f"c{i}", None, 0, "a", "text", dt.datetime(2026, 3, 1), 0, i) for i in range(33)]
    df = spark.createDataFrame(rows, "platform_id int, post_id string, id string, parent_id string, depth int, "
                                     "author string, body string, timestamp timestamp, score bigint, seq bigint")
    out = label_sentiment(df.coalesce(1), BatchModel(make_stub_model, batch_size=32)).toPandas()
    assert len(out) == 33
    assert sorted(pd.unique(out["sentiment_score"])) == [1.0, 32.0]
    assert set(out["sentiment"]) == {"positive", "unknown"}
