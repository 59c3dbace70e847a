"""The Parquet star schema: runs written as attempts, made visible by one commit marker.

Layout under the warehouse root::

    <table>/run_id=<run>/attempt=<attempt>/part-*.parquet   (the fact also by platform_id)
    _commits/part-*.json                                   one marker row per committed attempt

A run writes every table into a fresh attempt folder and then appends one marker. Readers take,
per run, the attempt of its latest marker only, so a run is visible with all its tables or not
at all, and rerunning a run replaces its rows without deleting any file. Within the visible
rows, the latest ``version`` wins per key, and tombstones hide comments that were removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlake.plans.star import KEYS, SCHEMAS

COMMITS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
])

# Order in which a run writes its tables: the fact last.
WRITE_ORDER = ["rejects", "platform_dim", "post_dim", "time_dim", "user_dim", "comment_dim", "sentiment_fact"]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commit_run(self, run_id: str, tables: dict[str, DataFrame]) -> str:
        """Write ``tables`` as one attempt of ``run_id`` and make it visible. Returns the attempt."""
        tagged = {k: v.withColumn("run_id", F.lit(run_id)) for k, v in tables.items()}
        return self.commit_runs([run_id], tagged)

    def commit_runs(self, run_ids: list[str], tables: dict[str, DataFrame]) -> str:
        """Write several runs at once; every table carries a ``run_id`` column.

        One Spark write per table places each run's rows in its own attempt folder; then one
        marker per run makes them visible. Each table is sorted within partitions by its key,
        and the fact is also split by platform.
        """
        attempt = uuid.uuid4().hex
        names = [t for t in WRITE_ORDER if t in tables]
        for name in names:
            df = tables[name].select(*[f.name for f in SCHEMAS[name].fields], "run_id")
            df = df.withColumn("attempt", F.lit(attempt))
            parts = ["run_id", "attempt"] + (["platform_id"] if name == "sentiment_fact" else [])
            (df.sortWithinPartitions(*parts, *[k for k in KEYS[name] if k not in parts])
             .write.mode("append").option("compression", "zstd").partitionBy(*parts).parquet(self._path(name)))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.createDataFrame([(r, attempt, now, names) for r in run_ids], COMMITS)
        marker.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        return attempt

    def commits(self) -> DataFrame:
        """The visible attempt of every committed run (its latest marker)."""
        try:
            marks = self.spark.read.schema(COMMITS).json(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMITS)
        return (
            marks.groupBy("run_id")
            .agg(F.max_by(F.struct("attempt", "committed_at", "tables"), "committed_at").alias("m"))
            .select("run_id", "m.attempt", "m.committed_at", "m.tables")
        )

    def rows(self, table: str) -> DataFrame:
        """All visible rows of ``table`` (every committed run), with their run_id."""
        schema = SCHEMAS[table]
        full = T.StructType(schema.fields + [
            T.StructField("run_id", T.StringType()), T.StructField("attempt", T.StringType()),
        ])
        try:
            df = self.spark.read.schema(full).parquet(self._path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], full).select(*[f.name for f in schema.fields], "run_id")
        visible = F.broadcast(self.commits().select("run_id", "attempt"))
        return df.join(visible, ["run_id", "attempt"], "left_semi").select(*[f.name for f in schema.fields], "run_id")

    def current(self, table: str, *columns: str) -> DataFrame:
        """One row per key: the latest version among visible rows; tombstoned keys disappear.

        Where ``columns`` are named, only these are read, and moved once together.
        """
        rows = self.rows(table)
        cols = [f.name for f in SCHEMAS[table].fields]
        wanted = list(columns) or [c for c in cols if c != "tombstone"]
        # A fact's id follows from its comment, whose key is shorter and what facts are joined by.
        key = KEYS["comment_dim"] if table == "sentiment_fact" else KEYS[table]
        if "version" not in cols:
            return rows.select(*cols).dropDuplicates(key).select(*wanted)
        rest = [c for c in cols if c not in key and c in (*wanted, "tombstone")]
        if not rest:
            return rows.select(*key).distinct().select(*wanted)
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct("version", "run_id")).alias("_latest"))
        if "tombstone" in cols:
            latest = latest.where(~F.col("_latest.tombstone"))
        return latest.select(*[F.col("_latest")[c].alias(c) if c in rest else c for c in wanted])

    def run_rows(self, table: str, run_id: str) -> DataFrame:
        """The visible rows one run wrote."""
        cols = [f.name for f in SCHEMAS[table].fields]
        return self.rows(table).where(F.col("run_id") == run_id).select(*cols)
