"""Columns over arrays of found spans (structs of kind, start and end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_kind(spans: str | Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: str | Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def listed_sha256(spans: str | Column) -> Column:
    return F.sha2(listed(spans).cast("binary"), 256)
