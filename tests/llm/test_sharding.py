import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlake.llm.sharding import permuted, place_of, row_at, shuffled, write_shards

SCHEMA = "doc_id long, text string, slot string"


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 5000), st.integers(0, 2**40))
def test_every_number_has_one_place_and_can_be_found_again(size, seed):
    numbers = np.arange(size)
    assert sorted(permuted(numbers, size, seed)) == list(numbers)
    shard, slot = place_of(numbers, size, 7, seed)
    assert (row_at(shard, slot, size, 7, seed) == numbers).all()


def test_neighbours_are_scattered():
    shard, _ = place_of(np.arange(10_000), 10_000, 10)
    assert 800 < np.count_nonzero(shard[1:] == shard[:-1]) < 1200


def places(docs, shards=7):
    return sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "", r["shard"], r["slot"]) for r in shuffled(docs, ["doc_id", "text"], shards).collect()))


def test_shards_are_even_gapless_and_independent_of_storage(spark):
    rows = [(i, f"text {i}", "old") for i in range(500)] + [(None, "no id", None), (7, "text 7", "copy"), (7, None, None), (3, "", "x" * 100_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = places(docs)
    slots = {}
    for *_, shard, slot in found:
        slots.setdefault(shard, []).append(slot)
    assert len(found) == len(rows) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert places(docs.repartition(13, "text")) == found


def test_no_rows_and_more_shards_than_rows(spark):
    assert places(spark.createDataFrame([], SCHEMA)) == []
    assert {r[-1] for r in places(spark.createDataFrame([(1, "a", None), (2, "b", None)], SCHEMA))} == {0}


def test_written_shards_hold_all_documents(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(100)], SCHEMA)
    write_shards(docs, os.path.join(scratch, "shards"), 4)
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert sorted((r["doc_id"], r["text"]) for r in back.collect()) == [(i, f"text {i}") for i in range(100)]
    assert back.where("shard = 2").count() == 25
