"""Toxicity scores on sentences made up for the test: nonsense words and mild insults."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepgate.llm.toxicity import DECAY, SPAN, Alphabet, fit_scorer, strings_of, text_features, toxicity_of

INSULTS = ["blockhead", "nincompoop", "dimwit"]


def _sentence(draw, insult=None):
    words = ["".join(draw.choice(["ka", "lo", "mi", "re", "tun", "si"]) for _ in range(draw.randrange(1, 4))) for _ in range(12)]
    if insult:
        words[draw.randrange(12)] = insult
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def scorer(spark):
    draw = random.Random(1)
    rows = [(_sentence(draw, draw.choice(INSULTS) if k % 4 == 0 else None), int(k % 4 == 0)) for k in range(400)]
    rows += [(None, 1), ("", 0), ("unlabelled dimwit", None), (_sentence(draw), 1)]
    return fit_scorer(spark.createDataFrame(rows, "text string, toxic int"))


def _scores(spark, texts, scorer):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", toxicity_of(F.col("text"), scorer).alias("score"))
    return [r.score for r in rows.orderBy("id").collect()]


def test_held_out_sentences(spark, scorer):
    draw = random.Random(2)
    toxic = _scores(spark, [_sentence(draw, draw.choice(INSULTS)) for _ in range(100)], scorer)
    clean = _scores(spark, [_sentence(draw) for _ in range(100)], scorer)
    assert np.mean(np.array(toxic) >= 0.5) > 0.97 and np.mean(np.array(clean) < 0.5) > 0.97


def test_disguised_insults(spark, scorer):
    """Inserted characters, gaps and capitals do not hide an insult."""
    draw = random.Random(4)
    disguises = ["n i n c o m p o o p", "b.l.o.c.k.h.e.a.d", "dim*wit", "nin_compoop!", "BLOCKHEAD,", "block-head", "ninxcompoop", "dimzwit", "xx" * 30 + "nincompoop" + "yy" * 30]
    scores = _scores(spark, [_sentence(draw, d) for d in disguises], scorer)
    assert {d for d, s in zip(disguises, scores, strict=True) if s < 0.5} == set()


def test_odd_texts(spark, scorer):
    draw = random.Random(6)
    long = " ".join(_sentence(draw) for _ in range(3000))
    scores = _scores(spark, [None, "", " \n", "?!", "\x00\U0001f600", long, long + " You blockhead, nincompoop, dimwit. " * 300, "ka", "ka"], scorer)
    assert all(0 <= s <= 1 for s in scores) and scores[7] == scores[8]
    assert max(scores[:6]) < 0.5 <= scores[6]
    assert _scores(spark, [], scorer) == []


def test_without_labels(spark):
    none = spark.createDataFrame([("a", None), (None, 1)], "text string, toxic int")
    assert fit_scorer(none) is None and fit_scorer(none.limit(0)) is None
    assert _scores(spark, ["blockhead", None], None) == [0.0, 0.0]


def test_triples_equal_all_gapped_subsequences():
    strings = [*strings_of("Dim*wit kakaka a 7"), ""]
    alphabet = Alphabet(strings)
    found = {}
    for owner, triple, weight in alphabet.triples(strings):
        for o, t in zip(owner.tolist(), triple.tolist(), strict=True):
            found[o, t] = found.get((o, t), 0) + weight
    wanted = {}
    for o, text in enumerate(strings):
        for i, j, k in itertools.combinations(range(len(text)), 3):
            a, b, c = (int(alphabet.codes[ord(text[x])]) for x in (i, j, k))
            if k - i < SPAN and a and b and c:
                key = o, (a * 64 + b) * 64 + c
                wanted[key] = wanted.get(key, 0) + DECAY ** (k - i - 2)
    assert found == pytest.approx(wanted)


def test_memory_does_not_grow_with_the_number_of_texts(scorer):
    draw = random.Random(5)
    texts = [_sentence(draw) for _ in range(2000)]
    peaks = []
    for times in (1, 4):
        tracemalloc.start()
        assert len(text_features(texts * times, scorer)) == 2000 * times
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
