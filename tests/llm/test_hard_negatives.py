import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlake.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 150), st.integers(1, 150), st.integers(1, 150), st.integers(0, 9))
def test_products_are_exact_for_every_shape(m, k, n, seed):
    dice = np.random.default_rng(seed)
    a, b = dice.integers(-2**22, 2**22, (m, k)), dice.integers(-2**22, 2**22, (k, n))
    assert (strassen(a, b) == a @ b).all()


def expected(rows, every):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows]
    out = set()
    for anchor, mine, v in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in whole if i != anchor)
        for p, positive, _ in [r for r in scored if r[2] == mine][:5]:
            window = [r for r in scored if r[2] != mine and -80 * p <= -100 * r[0] <= -100 * p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(window[:5], 1)}
    return out


def test_negatives_equal_a_comparison_with_every_row(spark):
    dice = random.Random(3)
    rows = [(i, [dice.choice([-0.5, 0.1, 0.25, 0.5]) for _ in range(dice.choice([6, 6, 5]))], dice.randint(0, 2), "x") for i in range(150)]
    odd = [(None, [0.5] * 6, 1, None), (200, None, 1, None), (201, [0.5, None], 1, None), (202, [0.5] * 6, None, None),
           (203, [0.5, math.nan], 0, None), (204, [math.inf], 0, None), (205, [1e9], 0, None)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    for block in (8192, 20):
        found = [tuple(r) for r in mine_hard_negatives(vectors, F.col("id") % 10 == 0, block=block).collect()]
        assert set(found) == expected(rows, 10) and len(found) == len(set(found)) > 100


def test_without_rows_or_partners_there_are_no_negatives(spark):
    for rows in ([], [(0, [0.5], 1, None)], [(0, [], 1, None), (1, [], 1, None)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect() == []
