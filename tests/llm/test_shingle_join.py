"""The similarity join against a comparison of all pairs, over made-up texts."""

import random

import numpy as np
import pytest

from lakeloom.llm.shingle_join import PrefixTree, shingle_set, similar_documents

ROWS = "doc_id long, text string, name string, node long"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    """Smallest index that each set reaches over pairs at least 80% similar."""
    reached = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((reached[i], reached[j]))
                reached = [low if r == high else r for r in reached]
    return reached


def edited(pick, text):
    words = text.split(" ")
    for _ in range(pick.randrange(3)):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    passage = " ".join(f"common{i}" for i in range(60))
    out = [None, "", " \n ", "One two", "one TWO", "one two three four five", "One two\tthree four  five"]
    for i in range(60):
        first = " ".join(f"w{pick.randrange(10**6)}" for _ in range(pick.choice([6, 30, 80, 200])))
        out += [first] + [edited(pick, first) for _ in range(pick.randrange(4))] + [f"{first[:40]} {passage}"] * (i % 3)
    # Very many near copies of one text, and one text repeated as it is.
    out += [edited(pick, passage) for _ in range(150)] + [passage] * 50
    pick.shuffle(out)
    return out


@pytest.mark.parametrize("split_above", [1 << 22, 1500])
def test_equals_comparing_all_pairs(spark, texts, split_above):
    want = components([shingles(t) for t in texts])
    assert len(set(want)) < 0.6 * len(texts)
    docs = spark.createDataFrame([(i, t, "x", -i) for i, t in enumerate(texts)], ROWS).repartition(5)
    got = similar_documents(docs, split_above=split_above).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(shingles(t)), c) for i, (t, c) in enumerate(zip(texts, want))]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "a b c", "", 0), (1, "a b c", "", 0), (None, "a b c", "", 0), (None, None, "", 0), (2, "A b  c", None, None), (3, long, "", 0), (4, long + " end", "", 0)]
    got = sorted((tuple(r) for r in similar_documents(spark.createDataFrame(rows, ROWS)).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 29_996, 3), (4, 29_997, 3), (None, 0, None), (None, 1, None)]
    assert similar_documents(spark.createDataFrame([], ROWS)).count() == 0


def test_tree_finds_enough_links():
    pick = random.Random(9)
    for _ in range(300):
        sets = [{0, 1, 2}]
        for _ in range(pick.randrange(1, 12)):
            sets.append(set(pick.choice(sets)) ^ {pick.randrange(40) for _ in range(pick.randrange(8))} or {5})
        links = PrefixTree([np.array(sorted(s)) for s in sets]).links(80)
        reached = list(range(len(sets)))
        for i, j in links:
            assert 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
            low, high = sorted((reached[i], reached[j]))
            reached = [low if r == high else r for r in reached]
        assert reached == components(sets)


def test_shingles_keep_case_outside_ascii():
    assert len(shingle_set("É b c d e f")) == 2
    assert shingle_set("É").tolist() != shingle_set("é").tolist() and shingle_set("AB").tolist() == shingle_set("ab").tolist()
