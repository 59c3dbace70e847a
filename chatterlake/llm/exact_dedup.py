"""Exact deduplication with disk-backed streaming state.

Every document's normalised text is reduced to a digest. The digests run as a stream through a
keyed aggregation whose state lives in RocksDB and never expires: per digest it retains the
largest document id, that document's content locator (the file that holds it) and the number of
copies. Digests that were hit more than once then have their full texts compared byte by byte;
should two different texts ever share a digest, they are grouped by the text itself.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.session import scratch_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null becomes empty.

    ``lower`` is several times faster than ``translate`` and gives the same on pure ASCII texts.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def stream_groups(digests_path: str, digests: DataFrame, files_per_trigger: int) -> DataFrame:
    """(digest, keep_id, locator, group_size) from streaming the stored digests.

    A micro-batch writes the groups it changed. Ids and counts only grow, so the largest
    values per digest over all micro-batches are the final state.
    """
    spark = digests.sparkSession
    changed, progress = scratch_dir(spark, "dedup-groups"), scratch_dir(spark, "dedup-state")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every partition's store takes some megabytes of disk in advance.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All stores of an executor share this much memory, however many partitions it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "128")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        session.readStream.schema(digests.schema).option("maxFilesPerTrigger", files_per_trigger)
        .parquet(digests_path).groupBy("digest")
        .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))
    )
    query = (
        groups.writeStream.outputMode("update").option("checkpointLocation", progress)
        .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{changed}/batch={i}"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = groups.select("digest", "keep", "group_size").schema
    return spark.read.schema(schema).parquet(changed).groupBy("digest").agg(
        F.max("keep.doc_id").alias("keep_id"), F.max("keep").getField("locator").alias("locator"),
        F.max("group_size").alias("group_size"))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                 files_per_trigger: int = 1000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest, locator.

    Texts are equal when identical after lower-casing A-Z; of equal texts the row with the
    largest doc_id is kept. A null text counts as empty. A null doc_id sorts below all others
    and is kept only where no other id shares the text. Repeated rows count as copies; rows
    that repeat the kept doc_id are all marked kept (:func:`drop_copies` leaves one). An empty
    table gives an empty result. Columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    stored = scratch_dir(spark, "dedup-digests")
    docs.select("doc_id", digest(fold_ascii_case(F.col("text"))).alias("digest"),
                F.input_file_name().alias("locator")).write.parquet(stored)
    members = spark.read.parquet(stored)
    groups = stream_groups(stored, members, files_per_trigger)
    grouped = members.select("doc_id", "digest").join(groups, "digest")

    hits = grouped.where("group_size > 1").select(F.col("doc_id").alias("hit_id")).distinct()
    folded = fold_ascii_case(F.col("text"))
    texts = docs.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi") \
        .select("doc_id", digest(folded).alias("digest"), folded.alias("folded"))
    collided = texts.groupBy("digest").agg(F.min("folded").alias("a"), F.max("folded").alias("b")) \
        .where("a <> b").select("digest")
    same_text = Window.partitionBy("digest", "folded")
    regrouped = texts.join(collided, "digest", "left_semi").select(
        "doc_id", "digest", F.max("doc_id").over(same_text).alias("text_keep_id"),
        F.count("*").over(same_text).alias("text_group_size")).distinct()
    matched = grouped.alias("g").join(
        regrouped.alias("r"), (F.col("g.digest") == F.col("r.digest")) & F.col("g.doc_id").eqNullSafe(F.col("r.doc_id")),
        "left")
    found = F.col("text_group_size").isNotNull()
    keep = F.when(found, F.col("text_keep_id")).otherwise(F.col("keep_id"))
    return matched.select(
        "g.doc_id", keep.alias("keep_id"),
        F.when(found, F.col("text_group_size")).otherwise(F.col("group_size")).alias("group_size"),
        F.col("g.doc_id").eqNullSafe(keep).alias("kept"), F.col("g.digest"), "locator")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without copies: one row per distinct text, all columns unchanged."""
    kept = exact_groups(docs).where("kept").select("doc_id", "digest")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       sha256(fold_ascii_case(F.col("text"))).alias("key"))
    return rows.join(kept, rows.id.eqNullSafe(kept.doc_id) & (rows.key == kept.digest), "left_semi") \
        .dropDuplicates(["id", "key"]).select("row.*")


def exact_duplicates(spark, root: str) -> DataFrame:
    """Which documents under ``root`` repeat another one's text, and which copy stays."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
