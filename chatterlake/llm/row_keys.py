"""Keys that tell documents apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A document's id and text digest, comparable with ``=``; null ids sort last.

    Only rows with the same id and the same text share a key.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    return F.struct(F.col("doc_id").isNull().alias("without_id"), F.col("doc_id").alias("id"),
                    F.col("text").isNull().alias("without_text"), digest.alias("digest"))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs``, with the row key in place of the id."""
    return docs.select(row_key().alias("doc_id"), "text")


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the column doc_id of ``keys``."""
    bad = keys.select(F.col("doc_id").alias("key"))
    return docs.join(bad, row_key() == bad.key, "left_anti")
