"""Brute-force comparisons on small made-up rows, with null, empty, repeated and very long texts."""

import os
import random
import re
import zlib

import pytest

from chatterlake.llm import decontamination, exact_dedup, packing, simhash, substring_dedup, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "naïve", "x,", "Don't"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = text(60), text(3000)
    texts = [None, "", "  \n\t ", "one", "ONE", "two words", long, long + " end", passage, text(20) + " " + passage + "\n" + text(30),
             passage[:200] + " " + text(70), text(55) + " " + passage, text(49), text(50), passage.upper(), long.replace("w7 ", "W7 ")]
    return list(enumerate(texts * 2)) + [(3, "one"), (None, passage)]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column clashes with a name that the operators use inside.
    rows = [(i, t, "x") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(3)


@pytest.fixture()
def nothing(docs):
    return docs.limit(0)


def test_exact_groups(docs, nothing):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, t in made_up_texts():
        groups.setdefault(lower(t), []).append(i)
    want = sorted(((i, max(x for x in groups[lower(t)] if x is not None), len(groups[lower(t)])) for i, t in made_up_texts()), key=str)
    by_sha = exact_dedup.exact_groups(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in by_sha), key=str) == want
    # A digest under which most texts collide gives the same groups, by their full texts.
    by_length = exact_dedup.exact_groups(docs, digest=lambda c: (exact_dedup.F.length(c) % 2).cast("string")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in by_length), key=str) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    got = simhash.near_duplicates(docs).collect()
    prints = {(r.doc_id, r.fingerprint & (2 ** 64 - 1)) for r in got}
    assert len(got) == len(made_up_texts())
    group = {p: {i for i, q in prints if q == p and i is not None} for _, p in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = group[a] | group[b]
                    changed = True
    assert all(r.component_id == min(group[r.fingerprint & (2 ** 64 - 1)]) for r in got)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_rows_with_null_and_repeated_ids_are_dropped_alone(spark, broadcast):
    # Made-up texts; "grumbold" stands for an insult.
    rng = random.Random(8)
    words = [a + b for a in ("ta", "lo", "mi", "ren", "sul") for b in ("na", "ko", "ver", "dim", "pas")]
    text = lambda: " ".join(rng.choice(words) for _ in range(40))
    clean, other, leaked, toxic = text(), text(), text(), text() + " grumbold"
    rows = lambda texts: spark.createDataFrame([(i, t, "x") for i in (None, 7) for t in texts], "doc_id long, text string, key string")
    left = lambda docs: sorted(((r.doc_id, r.text, r.key) for r in docs.collect()), key=str)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        benchmark = spark.createDataFrame([(1, leaked)], "item_id long, text string")
        assert left(decontamination.drop_contaminated(rows([clean, leaked]), benchmark)) == left(rows([clean]))
        labelled = [(100 + i, text() + " grumbold" * (i % 4 == 0), "x") for i in range(400)]
        labels = spark.createDataFrame([(i, int("grumbold" in t)) for i, t, _ in labelled], "doc_id long, toxic int")
        docs = rows([clean, toxic]).union(spark.createDataFrame(labelled, "doc_id long, text string, key string"))
        assert left(toxicity.drop_toxic(docs, labels).where("doc_id IS NULL OR doc_id = 7")) == left(rows([clean]))
        kept = left(simhash.drop_near_duplicates(rows([clean, other, clean, clean.upper()])))
        assert [i for i, _, _ in kept] == [7, 7] and {t.lower() for _, t, _ in kept} == {clean, other}
        without = rows([clean, other, clean]).where("doc_id IS NULL")
        assert left(simhash.drop_near_duplicates(without)) == left(rows([clean, other]).where("doc_id IS NULL"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_benchmark_overlap(spark, docs, nothing):
    items = [(1, made_up_texts()[8][1]), (2, "two, WORDS"), (10, "one"), (None, "w1"), (4, None), (5, ""), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(0, len(w) - 13) + 1 if w and i is not None else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    want = []
    for i, t in made_up_texts():
        w, hit, found = words(t), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want.append((i, len(w), len(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_overlaps(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r.n_hit == 0 for r in decontamination.find_overlaps(docs, benchmark.limit(0)).collect())
    assert decontamination.drop_contaminated(nothing, benchmark).count() == 0


def test_repeated_passages(docs, nothing):
    rows = made_up_texts()
    first = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        for k in range(len(w) - 49 if i is not None else 0):
            key = tuple(w[k:k + 50])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, t in rows:
        w = WORD.findall(t or "")
        gone = {k + j for k in range(len(w) - 49 if i is not None else 0) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_packing_keeps_every_token(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, want = Tokenizer.from_file(path), []
    for i, t in made_up_texts():
        ids = [*model.encode(t or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 512):
            part = ids[k:k + 512]
            want.append((i, k // 512, k, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))))
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=str) == sorted(want, key=str)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_packing_improves_on_the_first_packings(spark):
    # Lengths of 40 sequences that three pieces each fill exactly; longest first needs 44.
    rng, lengths = random.Random(6), []
    for _ in range(40):
        a, b = rng.randrange(26, 37), rng.randrange(26, 37)
        lengths += [a, b, 100 - a - b]
    rng.shuffle(lengths)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "row_id long, length long")
    placed = packing.pack(pieces, capacity=100).select("sequence_id").distinct().count()
    assert placed <= 42
