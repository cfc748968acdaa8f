"""Scores texts for toxicity with a subsequence string kernel.

Short strings, a text's words, are compared by the letter triples that they
share. Gaps between the letters lower a triple's weight but do not break it, so
``idxiot`` or ``id*ot`` stay close to the insult they hide. A support vector
machine separates words of toxic texts from words of clean ones; it sees each
word through its kernel values with a few landmark words (Nyström features). As
a kernel value is a sum over triples, the fitted machine folds into one weight
per triple, and scoring reads a table instead of comparing with landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stepgate.session import materialize

#: Letters of one triple lie within so many characters; a gap costs this factor.
SPAN, DECAY = 5, 0.6
#: Characters with a code of their own; all others only widen gaps.
LETTERS = 62
#: Longer strings are cut to windows of this length that overlap by half.
LONGEST = 24
#: Bounds on what the fit sees: words with the most evidence, landmarks, labelled texts.
WORDS, LANDMARKS, TEXTS = 20_000, 200, 20_000
#: Texts that a task takes apart at a time.
AT_ONCE = 2000
#: How much likelier in toxic texts a word must be to count as toxic, after its
#: count there is lowered by so many standard errors.
ODDS, DOUBT = 3.0, 1.6

#: What is left out of words, so that it cannot part their letters.
SIGNS = re.compile(r"[^\w\s]+|_+")
#: A word whose characters stand apart: three or more single ones in a row.
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")

#: Offsets of a triple's second and third letter, and the weight of its gaps.
STEPS = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]


def strings_of(text: str | None) -> list[str]:
    """The strings of a text in lower case, without signs, each behind a mark of its start."""
    text = SIGNS.sub("", (text or "").lower())
    out = []
    for word in [*text.split(), *(re.sub(r"\s", "", m) for m in SPACED.findall(text))]:
        if len(word) <= LONGEST:
            out.append("^" + word)
        else:
            half = LONGEST // 2
            out += [("" if k else "^") + word[k : k + LONGEST] for k in range(0, len(word) - half, half)]
    return out


class Alphabet:
    """Codes of the most frequent letters; 0 is for every other character."""

    def __init__(self, strings: list[str]) -> None:
        found = pd.Series(list("".join(strings))).value_counts()
        letters = [c for c in found.index if c == "^" or c.isalpha()][: LETTERS - 1]
        letters = list(dict.fromkeys(["^", *letters]))
        self.codes = np.zeros(0x110000, np.uint8)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

    def triples(self, strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per gap pattern: the string and the code of every triple, and its weight."""
        flat = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.codes[flat].astype(np.int32)
        owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
        for j, k, weight in STEPS:
            a, b, c = codes[:-k], codes[j : len(codes) - k + j], codes[k:]
            whole = (a > 0) & (b > 0) & (c > 0) & (owner[:-k] == owner[k:])
            yield owner[:-k][whole], ((a * 64 + b) * 64 + c)[whole], weight


def _scale(strings: list[str]) -> np.ndarray:
    """Lets longer words weigh as much as short ones; a factor per string keeps a kernel a kernel."""
    return 1 / np.sqrt(np.clip([len(s) for s in strings], 4, 12) - 2.0)


class Scorer(NamedTuple):
    """A fitted scorer: the letters, a weight per triple, a threshold, and the
    weights that turn a text's words into a probability."""

    alphabet: Alphabet
    weights: np.ndarray
    offset: float
    text_weights: np.ndarray


def _string_scores(strings: list[str], scorer: Scorer) -> np.ndarray:
    """Above 0 for strings on the toxic side of the machine's boundary."""
    out = np.zeros(len(strings))
    for owner, triple, weight in scorer.alphabet.triples(strings):
        out += weight * np.bincount(owner, scorer.weights[triple], len(strings))
    return out * _scale(strings) + scorer.offset


def text_features(texts: list[str | None], scorer: Scorer) -> np.ndarray:
    """Per text: its highest string score, how much lies above 0 in all and in
    proportion to its length, and a constant.

    Strings take many times the memory of their text, so only some texts are taken apart at a time."""
    parts = [_features_of(texts[k : k + AT_ONCE], scorer) for k in range(0, len(texts), AT_ONCE)]
    return np.concatenate([np.zeros((0, 4)), *parts])


def _features_of(texts: list[str | None], scorer: Scorer) -> np.ndarray:
    found = [strings_of(t) for t in texts]
    sizes = np.array([len(s) for s in found])
    codes, unique = pd.factorize(np.array([s for part in found for s in part], object))
    scores = np.concatenate([[0.0], *[_string_scores(list(unique[k : k + 20_000]), scorer) for k in range(0, len(unique), 20_000)]])[1:]
    out = np.zeros((len(texts), 4))
    out[:, 3] = 1
    filled = sizes > 0
    if filled.any():
        each, starts = np.clip(scores[codes], -1, 2), (np.cumsum(sizes) - sizes)[filled]
        above = np.add.reduceat(np.maximum(each, 0), starts)
        out[filled, :3] = np.stack([np.maximum(np.maximum.reduceat(each, starts), 0), np.log1p(above), np.log1p(100 * above / sizes[filled])], 1)
    return out


def _machine(features: np.ndarray, side: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.column_stack([features, np.ones(len(features))])
    found, keep = np.zeros(x.shape[1]), ridge * weight.sum() * np.diag([1.0] * features.shape[1] + [1e-3])
    for _ in range(30):
        near = side * (x @ found) < 1
        part = x[near] * weight[near, None]
        new = np.linalg.solve(part.T @ x[near] + keep, part.T @ side[near])
        if np.abs(new - found).max() < 1e-6:
            break
        found = new
    return found


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    found, keep = np.zeros(features.shape[1]), ridge * np.diag([1.0] * (features.shape[1] - 1) + [0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (features * (p * (1 - p))[:, None]) + keep
        found = found + np.linalg.solve(slope, features.T @ (labels - p) - keep @ found)
    return found


def _fit_strings(words: pd.DataFrame, n_toxic: int, n_clean: int, landmarks: int) -> Scorer:
    """The machine over words, folded into weights of triples."""
    strings = list(words["string"])
    surely = words["toxic"] - DOUBT * np.sqrt(words["toxic"]) - 0.1
    evidence = surely / n_toxic - ODDS * words["clean"] / n_clean
    side, weight = np.where(evidence > 0, 1.0, -1.0), evidence.abs().to_numpy()
    for sign in (1, -1):  # both sides weigh the same in all
        weight[side == sign] /= max(weight[side == sign].sum(), 1e-9)
    order = np.argsort(-weight, kind="stable")
    marks = [strings[k] for sign in (1, -1) for k in order[side[order] == sign][: landmarks // 2]]
    alphabet = Alphabet(strings)

    used = np.unique(np.concatenate([triple for _, triple, _ in alphabet.triples(marks)]))
    place = np.full(64**3, -1)
    place[used] = np.arange(len(used))

    def rows(part: list[str]) -> np.ndarray:
        out = np.zeros(len(part) * len(used))
        for owner, triple, w in alphabet.triples(part):
            known = place[triple] >= 0
            out += w * np.bincount(owner[known] * len(used) + place[triple[known]], minlength=len(out))
        return out.reshape(len(part), -1) * _scale(part)[:, None]

    base = rows(marks)
    values, vectors = np.linalg.eigh(base @ base.T)
    top = values > 1e-6 * max(values.max(initial=0), 1e-9)
    project = vectors[:, top] / np.sqrt(values[top])
    features = np.concatenate([np.zeros((0, top.sum())), *[rows(strings[k : k + 1000]) @ base.T @ project for k in range(0, len(strings), 1000)]])
    solved = _machine(features, side, weight)
    weights = np.zeros(64**3)
    weights[used] = base.T @ (project @ solved[:-1])
    return Scorer(alphabet, weights.astype(np.float32), float(solved[-1]), np.zeros(4))


def fit_scorer(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", words: int = WORDS, landmarks: int = LANDMARKS, texts: int = TEXTS) -> Scorer | None:
    """Fits a scorer on texts or sentences labelled 1 (toxic) or 0.

    Words are counted over all labelled texts; the ``words`` most frequent ones of
    each side and ``texts`` of the texts, drawn by a hash, reach the fit. Rows
    without a text or label are left out. Returns None unless both labels occur.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None

    @pandas_udf("string")
    def distinct_strings(text: pd.Series) -> pd.Series:
        return text.map(lambda t: " ".join(set(strings_of(t))))  # one value per text takes far less memory than a list

    counts = rows.select("toxic", F.explode(F.split(distinct_strings("text"), " ")).alias("string")).where("string != ''").groupBy("string").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    counts = materialize(counts, "words")
    frequent = [F.col(side) >= _least_count(counts, side, words // 2) for side in ("toxic", "clean")]
    seen = counts.where(frequent[0] | frequent[1]).toPandas().sort_values("string")
    scorer = _fit_strings(seen, n[1], n[0], landmarks)

    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, texts / sum(n.values())))
    sample = rows.where(share).select("toxic", _features(scorer)(F.col("text")).alias("f")).toPandas()
    return scorer._replace(text_weights=_logistic(np.stack(sample["f"]), sample["toxic"].to_numpy()))


def _least_count(counts: DataFrame, side: str, most: int) -> int:
    """The smallest count that no more than ``most`` words reach on one side."""
    reached, least = 0, 10_001
    levels = counts.groupBy(F.least(side, F.lit(10_000)).alias("level")).agg(F.count("*").alias("n"))
    for level, n in levels.orderBy(F.desc("level")).collect():
        reached += n
        if reached > most:
            break
        least = level
    return least


def _features(scorer: Scorer) -> Callable[[Column], Column]:
    @pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(list(text), scorer)))

    return features


def toxicity_of(text: Column, scorer: Scorer | None) -> Column:
    """The probability that a text is toxic, 0 to 1; null and empty texts have one too.

    Without a scorer, as when no text was labelled, it is 0 for every text."""
    if scorer is None:
        return F.lit(0.0)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-np.clip(text_features(list(texts), scorer) @ scorer.text_weights, -30, 30))))

    return score(text)
