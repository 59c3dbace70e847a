import datetime as dt

from chatterlake.plans.reports import emerging_words, word_sentiment


def test_each_comment_counts_once_for_a_word(spark):
    # Made-up comments.
    rows = [(1, "Good, GOOD phone2!", "positive"), (1, "good_Éclair", "negative"), (2, "good", "unknown"), (2, "...", "neutral"), (2, None, "neutral")]
    got = {tuple(r) for r in word_sentiment(spark.createDataFrame(rows, "platform_id int, comment_text string, sentiment_label string")).collect()}
    assert got == {(1, "good", 2, 1, 0, 1, 0), (1, "phone2", 1, 0, 0, 1, 0), (1, "éclair", 1, 1, 0, 0, 0), (2, "good", 1, 0, 0, 0, 1)}


def test_words_emerge_at_exactly_the_limit(spark):
    # Made-up comments: eight a day for seven days, then ten.
    day = lambda n: dt.datetime(2026, 3, n, 23, 59, 59)
    rows = [(1, day(n), "old" if i else "Old new new") for n in range(1, 8) for i in range(8)]  # new: 7 of 56
    rows += [(1, day(8), "OLD") for _ in range(5)] + [(1, day(8), "new topic, old") for _ in range(3)]  # new: 3 of 8
    rows += [(2, day(8), "new"), (1, None, "topic"), (1, day(8), None)]
    comments = spark.createDataFrame(rows, "platform_id int, timestamp timestamp, comment_text string")
    terms = spark.createDataFrame([(1, "Some TOPIC"), (2, "new")], "platform_id int, term string")
    found = {tuple(r) for r in emerging_words(comments, terms, min_comments=3).collect()}
    assert found == {(1, dt.date(2026, 3, 8), "topic", 3, 0, True)}
    whole = {tuple(r) for r in emerging_words(comments.where("comment_text IS NOT NULL"), terms, min_comments=3).collect()}
    assert whole == found | {(1, dt.date(2026, 3, 8), "new", 3, 7, False)}
