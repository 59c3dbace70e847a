"""Stable keys that any engine can recompute from the data alone, so reruns give equal keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(platform_id: Column, username: Column) -> Column:
    """60-bit user key: the first 15 hex digits of SHA-256('<platform_id>:<username>').

    NULL when the username is NULL. Example: platform 1, 'alice' -> 345428155462669698.
    """
    text = F.concat(platform_id.cast("string"), F.lit(":"), username)
    digits = F.substring(F.sha2(text, 256), 1, 15)
    return F.conv(digits, 16, 10).cast("bigint")


def sentiment_id(platform_id: Column, comment_id: Column) -> Column:
    """UUID-shaped id of a comment's fact row: MD5('<platform_id>:<comment id>') as 8-4-4-4-12."""
    h = F.md5(F.concat(platform_id.cast("string"), F.lit(":"), comment_id))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
