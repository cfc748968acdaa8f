"""Near duplicates and repeated strings against brute force."""

import collections
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stepgate.llm.components import connected_components
from stepgate.llm.near_duplicates import _linked, near_duplicate_groups
from stepgate.llm.repeated_text import _dealt, remove_repeats, repeated_starts


def _set(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(rows, size):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, _set(t, size)) for i, t in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def test_components_reach_the_smallest_node(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)], "x int, y int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {50: 50, 60: 50}


def test_groups_equal_brute_force_on_chains_of_edits(texts):
    random.seed(3)
    rows, base = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "a b c")], [f"w{random.randrange(500)}" for _ in range(80)]
    for k in range(10, 70):  # each made-up copy differs from the last in one word
        base = base.copy()
        base[random.randrange(80)] = f"n{k}"
        rows.append((k, " ".join(base)))
    rows += [(k, rows[k - 90][1]) for k in range(100, 110)]
    rows.append((200, "long " + " ".join(str(k) for k in range(30_000))))
    found = {r.doc: (r.n_shingles, r.component) for r in near_duplicate_groups(texts([*rows, (None, "one")]), shingle_words=4).collect()}
    assert found == _groups(rows, 4)


def test_pairs_with_a_low_estimate_are_compared_in_full():
    minima = np.zeros((2, 128), "<u4")
    minima[1, 80:] = 1  # 80 of 128 agree, though the sets share 8 of 10 members
    sets = [np.arange(9, dtype=np.int64), np.arange(1, 10, dtype=np.int64)]
    rows = pd.DataFrame({"minima": [m.tobytes() for m in minima], "label": [1, 2], "band": 0, "query": [True, False], "shingles": sets})
    assert _linked(rows, [], 80).to_numpy().tolist() == [[1, 2]]


def test_repeated_and_missing_rows(texts):
    assert near_duplicate_groups(texts([])).collect() == []
    rows = near_duplicate_groups(texts([(1, "a b"), (1, "a b"), (2, "c")])).collect()
    assert {(r.doc, r.component, r.n_rows) for r in rows} == {(1, 1, 2), (2, 2, 1)}


@pytest.mark.parametrize("length", [3, 8])
def test_repeated_starts_equal_brute_force(length):
    random.seed(length)
    for _ in range(50):
        strings = [bytes(random.choices(b"ab\0", k=random.randint(1, 40))) for _ in range(random.randint(1, 12))]
        counts = collections.Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        expected = [[i for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1] for s in strings]
        assert [s.tolist() for s in repeated_starts(strings, length)] == expected


def test_strings_of_a_crowded_anchor_spread(spark):
    rows = spark.createDataFrame([(a, k, 0, b"s") for a in (1, 2) for k in range(200)], "anchor long, key long, start long, string binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = _dealt(rows, spark.createDataFrame([(1,)], "anchor long")).select("anchor", F.spark_partition_id().alias("task")).distinct()
        found = {r.anchor: r["count"] for r in dealt.groupBy("anchor").count().collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[1] > 1 and found[2] == 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000, 1])
def test_removed_bytes_equal_brute_force(texts, block_bytes):
    random.seed(5)
    word = lambda n: "".join(random.choices("abcdé ", k=n))
    shared = [word(260), word(199), word(400)]
    rows = [(1, None), (2, ""), (3, "z" * 900), (4, word(150) + shared[0] + word(90)), (5, shared[0] + word(30) + shared[1]), (6, shared[1] + word(300)),
            (7, shared[2]), (8, shared[2]), (8, shared[2]), (9, word(50) + shared[2][100:] + word(5000)), (None, shared[0][:240])]
    rows += [(k, word(150) + shared[1][:150] + word(k)) for k in range(100, 140)]  # one passage, other surroundings
    rows += [(k + 100, rows[k - 89][1][60:290] + word(50)) for k in range(100, 110)]
    data = [(i, (t or "").encode()) for i, t in rows]
    counts = collections.Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    expected = []
    for i, t in data:
        gone = {b for k in range(len(t) - 199) if counts[t[k : k + 200]] > 1 for b in range(k, k + 200)}
        expected.append((str(i), len(t), bytes(b for k, b in enumerate(t) if k not in gone)))
    found = [(str(r.doc), r.n_bytes, bytes(r.kept)) for r in remove_repeats(texts(rows), block_bytes=block_bytes).collect()]
    assert sorted(found) == sorted(expected)
    assert remove_repeats(texts([])).collect() == []
