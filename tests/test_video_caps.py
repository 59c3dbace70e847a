import datetime as dt

from chatterlake.operators.selection import top_comments_per_video
from chatterlake.sources import youtube
from chatterlake.sources.schemas import YOUTUBE_REPLY_PAGES, YOUTUBE_THREAD_PAGES

T = dt.datetime(2026, 3, 2, 22, 40)


def comment(text, author="a"):
    return (text, author, "2026-03-01T10:00:00Z", 1)


def test_landed_copy_of_a_reply_page_uses_no_extra_places(spark):
    # Made-up pages: one video with two threads; the reply page of t1 landed twice (a copy).
    threads = spark.createDataFrame([
        ("q1", "v1", 1, [("t1", (3, (comment("first"),))), ("t2", (0, (comment("second"),)))], None, T, 1),
    ], YOUTUBE_THREAD_PAGES)
    page = ("r1", "v1", "t1", [(f"t1.{i}", comment(f"reply {i}")) for i in range(3)], None, T, 2)
    replies = spark.createDataFrame([page, page], YOUTUBE_REPLY_PAGES)
    ti, ri = youtube.thread_items(threads), youtube.reply_items(replies)
    out = top_comments_per_video(threads, replies, youtube.threads_from_items(ti),
                                 youtube.replies_from_items(ri), ti, ri, k=2)
    ids = sorted(r.id for r in out.collect())
    assert ids == ["t1", "t1.0", "t1.1", "t2"]


def test_failed_crawl_keeps_no_threads_and_latest_crawl_wins(spark):
    later = T + dt.timedelta(days=1)
    threads = spark.createDataFrame([
        ("q1", "v1", 1, [("old", (0, (comment("old"),)))], None, T, 1),
        ("q2", "v1", 1, [("new", (0, (comment("new"),)))], None, later, 2),
        ("q3", "v2", 1, None, "commentsDisabled", later, 3),
    ], YOUTUBE_THREAD_PAGES)
    replies = spark.createDataFrame([], YOUTUBE_REPLY_PAGES)
    ti, ri = youtube.thread_items(threads), youtube.reply_items(replies)
    out = top_comments_per_video(threads, replies, youtube.threads_from_items(ti),
                                 youtube.replies_from_items(ri), ti, ri)
    assert sorted(r.id for r in out.collect()) == ["new"]
    failed = youtube.skip_failed_videos(threads.union(threads)).collect()
    assert [(r.video_id, r.error_reason) for r in failed] == [("v2", "commentsDisabled")]
