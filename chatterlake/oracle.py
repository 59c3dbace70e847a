"""Reference SQL for the queries whose result plain SQL states exactly (DuckDB dialect).

Each statement reads the landed tables registered as views under their table names.
"""

from chatterlake.catalog import (
    CLEAN_COMMENTS_SQL, COMMENTS_FOR_POSTS_SQL, STREAM_POST_COMMENT_COUNTS_SQL, CONTEXT_TEXT_SQL, PARENT_CONTEXT_SQL, SENTIMENT_ID_SQL,
    UNION_PLATFORMS_SQL, USER_KEY_SQL,
)
from chatterlake.operators.selection import (
    DEDUP_POSTS_SQL, PUBLISHED_TODAY_SQL, SEARCH_POSTS_SQL, RECENT_POSTS_SQL, TOP_COMMENTS_PER_VIDEO_SQL,
    TOP_VIDEOS_PER_QUERY_SQL,
)
from chatterlake.operators.threads import (
    DROP_DELETED_AUTHORS_SQL, FLATTEN_COMMENT_TREE_SQL, THREAD_SUBTREE_SIZES_SQL,
)
from chatterlake.plans.reports import (
    COMMENT_REVISIONS_SQL, COPYPASTA_TEXTS_SQL, DELETED_COMMENT_SHARE_SQL, ORPHAN_REPLIES_SQL, HOURLY_ACTIVITY_SQL, KEYWORD_TREND_SQL,
    EMERGING_WORDS_SQL, LATE_ARRIVALS_SQL, POST_ENGAGEMENT_SQL, RECRAWL_PLAN_SQL, REPLY_LATENCY_SQL, SEARCH_OVERLAP_SQL,
    THREAD_DEPTH_PROFILE_SQL, TOP_AUTHORS_SQL, USER_ACTIVITY_SQL, VIDEO_COMMENT_COVERAGE_SQL,
)
from chatterlake.plans.star import (
    PLATFORM_DIM_SQL, POST_DIM_SQL, REDDIT_POSTS_BACKFILL_SQL, TIME_DIM_SQL, USER_DIM_SQL,
)
from chatterlake.sources.reddit import (
    DROP_PLACEHOLDERS_SQL, LATEST_BY_ID_SQL, REDDIT_COMMENTS_SQL, REDDIT_POSTS_SQL, TIME_INFO_SQL,
    TOP_POSTS_PER_SEARCH_SQL,
)
from chatterlake.sources.youtube import (
    FORMAT_TIMESTAMP_SQL, REPLIES_FOR_THREADS_SQL, SKIP_FAILED_VIDEOS_SQL, UNION_YOUTUBE_SQL,
    YOUTUBE_REPLIES_SQL, YOUTUBE_THREADS_SQL, YOUTUBE_VIDEOS_SQL,
)

ORACLE_SQL = {
    "reddit_posts": REDDIT_POSTS_SQL,
    "top_posts_per_search": TOP_POSTS_PER_SEARCH_SQL,
    "latest_by_id": LATEST_BY_ID_SQL,
    "drop_placeholders": DROP_PLACEHOLDERS_SQL,
    "skip_failed_videos": SKIP_FAILED_VIDEOS_SQL,
    "deleted_comment_share": DELETED_COMMENT_SHARE_SQL,
    "platform_dim": PLATFORM_DIM_SQL,
    "youtube_videos": YOUTUBE_VIDEOS_SQL,
    "youtube_threads": YOUTUBE_THREADS_SQL,
    "youtube_replies": YOUTUBE_REPLIES_SQL,
    "union_youtube": UNION_YOUTUBE_SQL,
    "replies_for_threads": REPLIES_FOR_THREADS_SQL,
    "format_timestamp": FORMAT_TIMESTAMP_SQL,
    "reddit_comments": REDDIT_COMMENTS_SQL,
    "time_info": TIME_INFO_SQL,
    "union_platforms": UNION_PLATFORMS_SQL,
    "comments_for_posts": COMMENTS_FOR_POSTS_SQL,
    "user_key": USER_KEY_SQL,
    "sentiment_id": SENTIMENT_ID_SQL,
    "clean_comments": CLEAN_COMMENTS_SQL,
    "parent_context": PARENT_CONTEXT_SQL,
    "context_text": CONTEXT_TEXT_SQL,
    "dedup_posts": DEDUP_POSTS_SQL,
    "top_videos_per_query": TOP_VIDEOS_PER_QUERY_SQL,
    "recent_posts": RECENT_POSTS_SQL,
    "published_today": PUBLISHED_TODAY_SQL,
    "flatten_comment_tree": FLATTEN_COMMENT_TREE_SQL,
    "drop_deleted_authors": DROP_DELETED_AUTHORS_SQL,
    "thread_subtree_sizes": THREAD_SUBTREE_SIZES_SQL,
    "top_comments_per_video": TOP_COMMENTS_PER_VIDEO_SQL,
    "post_dim": POST_DIM_SQL,
    "user_dim": USER_DIM_SQL,
    "time_dim": TIME_DIM_SQL,
    "thread_depth_profile": THREAD_DEPTH_PROFILE_SQL,
    "top_authors": TOP_AUTHORS_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "reply_latency": REPLY_LATENCY_SQL,
    "search_overlap": SEARCH_OVERLAP_SQL,
    "keyword_trend": KEYWORD_TREND_SQL,
    "comment_revisions": COMMENT_REVISIONS_SQL,
    "video_comment_coverage": VIDEO_COMMENT_COVERAGE_SQL,
    "post_engagement": POST_ENGAGEMENT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "orphan_replies": ORPHAN_REPLIES_SQL,
    "copypasta_texts": COPYPASTA_TEXTS_SQL,
    "emerging_words": EMERGING_WORDS_SQL,
    "recrawl_plan": RECRAWL_PLAN_SQL,
    "search_posts": SEARCH_POSTS_SQL,
    "reddit_posts_backfill": REDDIT_POSTS_BACKFILL_SQL,
    "load_posts": POST_DIM_SQL,
    "stream_post_comment_counts": STREAM_POST_COMMENT_COUNTS_SQL,
}
