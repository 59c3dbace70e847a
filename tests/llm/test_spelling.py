import itertools
import random
from collections import Counter, defaultdict

from chatterlake.llm.spelling import group_spellings, near_words


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = defaultdict(set)
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_groups_equal_a_comparison_of_all_words(spark):
    dice = random.Random(5)
    words = {"".join(dice.choices("abeé", k=dice.randint(5, 7))) for _ in range(300)} | {"grande" * 300, "grande" * 299 + "grand"}
    counts = {w: dice.choice([3, 3, 4, 6, 7, 12, 13, 40]) for w in words}
    texts = [w.upper().replace("É", "é") if i % 2 else w for w, n in counts.items() for i in range(n)]
    rows = [(" ".join(texts[i:i + 50]), i) for i in range(0, len(texts), 50)] + [(None, 1), ("", 2), ("rare abcd abcd abcd ябло", 3)]
    found = group_spellings(spark.createDataFrame(rows, "text string, word int"))
    assert Counter(map(tuple, found.collect())) == Counter(expected(counts))


def test_small_branches_lose_no_pair(spark):
    words = ["".join(w) for w in itertools.product("en", repeat=6)] + ["enenen" + c for c in "enxyz"]
    pairs = near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long"), branch_words=2)
    found = Counter((r["word"], r["near"]) for r in pairs.collect())
    assert found == Counter((a, b) for a in words for b in words if one_edit(a, b))


def test_no_words_give_no_groups(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
