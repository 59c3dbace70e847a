import datetime as dt
import math
import os

import duckdb
import pytest

from chatterlake import catalog, reports
from chatterlake.oracle import ORACLE_SQL

TABLES = ["reddit_submissions", "reddit_comment_nodes", "youtube_search_pages", "youtube_thread_pages",
          "youtube_reply_pages", "search_terms", "language_samples"]
QUERIES = {k: getattr(catalog, k) if hasattr(catalog, k) else getattr(reports, k) for k in ORACLE_SQL}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    df = QUERIES[name](spark, root)
    got = [tuple(r) for r in df.collect()]
    # Spark returns session-zone (UTC) naive datetimes; DuckDB returns aware ones.
    key = lambda row: repr(tuple(norm(v) for v in row))
    assert sorted(map(key, got)) == sorted(map(key, expected))
