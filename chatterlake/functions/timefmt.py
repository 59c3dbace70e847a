"""Time parsing and the time dimension's derived fields (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted publication-time text: YYYY-MM-DDTHH:MM:SSZ, ASCII digits, zero padded.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
STRICT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strict_timestamp(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DDTHH:MM:SSZ`` text as a UTC timestamp; anything else gives NULL.

    The shape check rejects fractions, offsets, unpadded fields, a space for ``T`` and
    surrounding white space; the parse rejects impossible dates (Feb 30) and times (hour 24).
    Requires the session zone to be UTC (:func:`chatterlake.session.pin_utc`).
    """
    parsed = F.try_to_timestamp(text, F.lit(STRICT_TIMESTAMP_FORMAT))
    return F.when(text.rlike(STRICT_TIMESTAMP_PATTERN), parsed)


def timestamp_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` text (NULL stays NULL)."""
    return F.date_format(ts, TEXT_FORMAT)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double, maybe with a fraction) rounded down to a whole-second timestamp.

    NULL and NaN give NULL.
    """
    ok = seconds.isNotNull() & ~F.isnan(seconds)
    return F.when(ok, F.timestamp_seconds(F.floor(seconds)))


def time_id(ts: Column) -> Column:
    """The time dimension's key: Unix seconds of the timestamp."""
    return F.unix_seconds(ts)


def day_of_week(ts: Column) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday') in the session zone (UTC)."""
    return F.date_format(ts, "EEEE")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
