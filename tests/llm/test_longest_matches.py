"""Longest verbatim matches against a comparison of all places."""

import random

import pytest

from chatterlake.llm.decontamination import judge, prepare_block, words_of


def longest(words: list[bytes], items: dict[str, str], window: int) -> tuple[int, int] | None:
    """First word and end of the longest passage that an item has too, the first of several."""
    best = None
    for item in map(words_of, items.values()):
        for p in range(len(words)):
            for q in range(len(item)):
                n = 0
                while p + n < len(words) and q + n < len(item) and words[p + n] == item[q + n]:
                    n += 1
                if n >= min(window, len(item)) and (best is None or (-n, p) < (best[0] - best[1], best[0])):
                    best = p, p + n
    return best


@pytest.mark.parametrize("window", [1, 2, 4, 13])
def test_matches_reach_as_far_as_an_item_does(window):
    rng = random.Random(window)
    for _ in range(60):
        # Made-up texts of few different words, so that passages repeat and overlap.
        text = lambda n: " ".join(rng.choice("abcdef"[:rng.choice([2, 6])]) for _ in range(n))
        items = {str(i): text(rng.randrange(26)) for i in range(4)}
        shard = [words_of(f"{text(rng.randrange(30))} {rng.choice(['', items['0'], items['3']])}") for _ in range(4)]
        blocks = [prepare_block(list(items.items())[part], window) for part in (slice(2), slice(2, None))]
        for words, (*_, found) in zip(shard, judge(shard, iter(blocks), window)):
            assert (found and found[:2]) == longest(words, items, window)
            if found:
                assert f" {b' '.join(words[found[0]:found[1]]).decode()} " in f" {items[found[2]]} "


def test_neighbouring_items_do_not_join():
    first, second = " ".join(f"a{i}" for i in range(20)), " ".join(f"b{i}" for i in range(15))
    [(_, n_hit, items, spans, found)] = judge([words_of(f"{first} {second}")], iter([prepare_block([("1", first), ("2", second)], 13)]), 13)
    assert (n_hit, items, spans, found) == (35, ["1", "2"], [(0, 35)], (0, 20, "1"))
