import math
import random

from chatterlake.operators.polarity import _blocks, _leaning, _usual, _word_sums, learn_polarity, learned_model
from chatterlake.operators.sentiment import label_sentiment

# Made-up vocabulary of two languages: plain words, praise and complaint; the first of either is known.
PLAIN = ["the phone and screen is a very case with my".split(), "el precio y pantalla es la muy funda con mi".split()]
GOOD = ["good lovely superb neat".split(), "bueno bonito genial rico".split()]
BAD = ["bad ugly broken dull".split(), "malo feo roto soso".split()]


def made_up_comments(n: int) -> list[tuple[str]]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        tongue = i % 2
        # The second language praises far more often than the first.
        opinion = (GOOD if rng.random() < (0.3, 0.8)[tongue] else BAD)[tongue]
        words = rng.sample(PLAIN[tongue], 5) + rng.sample(opinion, 2)
        rng.shuffle(words)
        rows.append((" ".join(words).upper() if i % 3 else " ".join(words) + "!",))
    return rows


def test_opinions_are_learned_in_every_language(spark):
    bots = [("Good day, questions go to our helpdesk",)] * 500
    odd = [(None,), ("",), ("?!",), ("good " * 5_000,)]
    comments = spark.createDataFrame(made_up_comments(1_500) + bots + odd, "comment_text string")
    learned = learn_polarity(comments, ("good", "bueno"), ("bad", "malo"))
    rows = {r["word"]: r for r in learned.collect()}
    assert len(rows) == learned.count()
    polarity = {w: r["polarity"] for w, r in rows.items()}
    plain = max(abs(polarity[w]) for w in [*PLAIN[0], *PLAIN[1], "helpdesk"])
    assert plain < 0.1 and rows["helpdesk"]["comments"] == 500
    assert all(polarity[w] > plain for words in GOOD for w in words)
    assert all(polarity[w] < -plain for words in BAD for w in words)
    assert polarity["good"] == 1 and polarity["malo"] == -1

    replies = spark.createDataFrame(
        [(1, i, None, 0, None, None, body) for i, body in (("a", "superb and neat"), ("b", "Feo, roto"), ("c", "the case"), ("d", None))],
        "platform_id int, id string, parent_id string, depth int, author string, timestamp timestamp, body string")
    labels = {r["id"]: r["sentiment"] for r in label_sentiment(replies, learned_model(learned)).collect()}
    assert labels == {"a": "positive", "b": "negative", "c": "neutral", "d": "neutral"}


def test_no_comments_teach_no_words(spark):
    assert learn_polarity(spark.createDataFrame([], "comment_text string")).count() == 0


def test_texts_of_a_block_share_one_list_of_words(spark):
    texts = [["bad", "case"], ["case", "good"], ["case", "good", "neat"], ["case"]] * 50
    rows = spark.createDataFrame([(t,) for t in texts], "words array<string>").coalesce(1)
    blocks = _blocks(rows).cache()
    assert [sorted(r["words"]) for r in blocks.collect()] == [["bad", "case", "good", "neat"]]

    weight = {"good": 1.0, "bad": -1.0, "neat": 0.5}
    words = spark.createDataFrame(list(weight.items()), "word string, weight double")
    lean = {r["word"]: (r["lean"], r["opinion"]) for r in _word_sums(blocks, words, _leaning, "lean", "opinion").collect()}
    for word in ("bad", "case", "good", "neat"):
        leans = [math.tanh(sum(weight.get(w, 0) for w in t if w != word)) for t in texts if word in t]
        assert math.isclose(lean[word][0], sum(leans), abs_tol=1e-9)
        assert math.isclose(lean[word][1], sum(map(abs, leans)), abs_tol=1e-9)

    known = {"good": (3.0, 100), "bad": (-2.0, 50), "neat": (1.0, 50), "case": (0.5, 200)}
    words = spark.createDataFrame([(w, *v) for w, v in known.items()], "word string, lean double, texts long")
    usual = {r["word"]: r["usual"] for r in _word_sums(blocks, words, _usual, "usual").collect()}
    for word in known:
        assert math.isclose(usual[word], sum(sum(known[w][0] for w in t) / sum(known[w][1] for w in t) for t in texts if word in t))
