import datetime as dt

from pyspark.sql import functions as F

from chatterlake.functions.keys import sentiment_id, user_key
from chatterlake.functions.text import clean_text
from chatterlake.functions.timefmt import day_of_week, epoch_to_timestamp, strict_timestamp, time_id

# Inputs and the cleaned text each must give.
CLEANING_CASES = [
    ("see [the review](https://example.com/a) now", "see the review now"),
    ("[a](http://x.io),[b](http://y.io)", "a"),
    ("go https://example.com/x?y=1, ok", "go ok"),
    ("> quoted\n\nreply", "quoted reply"),
    ("5 > 3 and a->b", "5 3 and a-b"),
    ("\\> escaped", "escaped"),
    ("thanks u/some_user!", "thanks !"),
    ("menu/settings", "men"),
    ("/u/some-user hi", "/-user hi"),
    ("a\u200bb", "ab"),
    ("@José hi", "hi"),
    ("@@bob hi", "@ hi"),
    ("me@example.com", "me.com"),
    ("@\u200bbob hi", "hi"),
    ("a\u00a0\u2003b\t", "a b"),
    ("https://example.com", ""),
    ("https://example.com\u00a0ok", "ok"),
    ("&gt; www.example.com", "&gt; www.example.com"),
    (None, ""),
]


def test_clean_text_rules(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANING_CASES)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", clean_text(F.col("body")).alias("t")).collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got[i] == expected, (CLEANING_CASES[i], got[i])


def test_strict_timestamps(spark):
    cases = [
        ("2024-11-20T12:34:56Z", dt.datetime(2024, 11, 20, 12, 34, 56)),
        ("2024-02-29T23:59:59Z", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2024-11-20T12:34:56.123Z", None),
        ("2024-11-20T12:34:56+07:00", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-1-5T00:00:00Z", None),
        ("2024-11-20 12:34:56Z", None),
        (" 2024-11-20T12:34:56Z", None),
        ("2024-11-20T24:00:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, raw string")
    got = {r.i: r.ts for r in df.select("i", strict_timestamp(F.col("raw")).alias("ts")).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, cases[i]


def test_time_fields_and_keys(spark):
    df = spark.createDataFrame([(1732106096.9, 1, "alice", "c1")], "e double, p int, u string, c string")
    r = df.select(
        time_id(epoch_to_timestamp(F.col("e"))).alias("tid"),
        day_of_week(epoch_to_timestamp(F.col("e"))).alias("dow"),
        user_key(F.col("p"), F.col("u")).alias("uid"),
        sentiment_id(F.col("p"), F.col("c")).alias("sid"),
    ).first()
    assert r.tid == 1732106096
    assert r.dow == "Wednesday"
    assert r.uid == 345428155462669698
    assert r.sid == "d72bb53c-93ba-1453-cbd7-099dd7fa6d8f"


def test_epoch_nan_is_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "e double")
    assert [r.t for r in df.select(epoch_to_timestamp(F.col("e")).alias("t")).collect()] == [None, None]
