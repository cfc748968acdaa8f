"""Language of every word of code-switched text, by a linear-chain random field.

A word's evidence is its affixes, its byte trigrams and its entry in a learned
lexicon; learned transitions say how readily one language follows another. The
forward-backward pass over a text gives each word a distribution over languages,
and their mean is the document's. The field is fitted on a bounded sample of
labelled documents, then applied to every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.llm.hashing import prefix_hash, range_hash

#: Runs of letters.
WORD = re.compile(r"[^\W\d_]+")
#: Words in one chain; longer texts are several chains.
CHAIN = 64
#: Labelled documents a language may give to the fit, and characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 600, 2000
#: Rows of the weight table that features are hashed into.
BUCKETS = 1 << 17
UNDETERMINED = "und"


@dataclass
class WordTagger:
    """A fitted field: languages, feature weights, transition weights and lexicon."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids of the words, one after the other, and where each word's begin."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = np.cumsum(sizes + 1)
        starts = ends - sizes
        prefix = prefix_hash(data)
        fixed = [range_hash(prefix, starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in (1, 2, 3, 4)]
        fixed += [range_hash(prefix, np.maximum(ends - k, starts), ends) + np.uint64(k + 8) for k in (1, 2, 3, 4)]
        whole = range_hash(prefix, starts, ends)
        at = np.minimum(np.searchsorted(self.lexicon, whole), max(len(self.lexicon) - 1, 0))
        known = self.lexicon[at] == whole if len(self.lexicon) else np.zeros(len(words), bool)
        fixed.append(np.where(known, self.entries[at] if len(self.lexicon) else 0, 0).astype(np.uint64) + np.uint64(97))
        begins = np.concatenate([[0], np.cumsum(sizes + len(fixed))])[:-1]
        out = np.empty(int(sizes.sum()) + len(fixed) * len(words), np.uint64)
        for k, ids in enumerate(fixed):
            out[begins + k] = ids
        grams = np.ones(len(out), bool)
        grams[(begins[:, None] + np.arange(len(fixed))).ravel()] = False
        first = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(words)), sizes)  # a trigram starts before each letter
        out[grams] = range_hash(prefix, first, first + 3) + np.uint64(31)
        return (out % np.uint64(BUCKETS)).astype(np.int64), begins

    def evidence(self, words: list[str]) -> np.ndarray:
        """Summed feature weights of each word for each language."""
        out = [np.empty((0, len(self.languages)), np.float32)]
        for k in range(0, len(words), 20_000):
            ids, begins = self.features(words[k : k + 20_000])
            out.append(np.add.reduceat(self.weights[ids], begins, axis=0))
        return np.concatenate(out)


def forward_backward(evidence: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals of chains, and expected transitions summed over them.

    ``evidence`` is (chains, words, languages); ``mask`` tells real words, which
    come first in each chain.
    """
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True)) + 1e-30
    local[~mask] = 1
    step = np.exp(transitions - transitions.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(local.shape[1] - 2, -1, -1):
        later = local[:, t + 1] * behind[:, t + 1]
        now = np.where(mask[:, t + 1, None], later @ step.T, 1)
        joint = ahead[:, t, :, None] * step * later[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint[mask[:, t + 1]].sum(axis=0)
        behind[:, t] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True), pairs


def _lexicon(texts: list[list[str]], labels: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words seen at least twice, with their main language and its lead."""
    counts: dict[str, np.ndarray] = {}
    for words, label in zip(texts, labels, strict=True):
        for w in words:
            counts.setdefault(w, np.zeros(n, np.int64))[label] += 1
    kept = [(w.encode("utf-8", "surrogatepass"), c) for w, c in counts.items() if c.sum() > 1]
    if not kept:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(b"".join(w for w, _ in kept), np.uint8)
    ends = np.cumsum([len(w) for w, _ in kept])
    hashes = range_hash(prefix_hash(data), ends - [len(w) for w, _ in kept], ends)
    entries = np.array([1 + 3 * int(c.argmax()) + int(c.max() > 0.6 * c.sum()) + int(c.max() > 0.95 * c.sum()) for _, c in kept])
    order = np.argsort(hashes)
    return hashes[order], entries[order]


def fit_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS, epochs: int = 6,
) -> WordTagger | None:
    """Fits a tagger on a sample of labelled documents; None if there is none.

    At most ``per_language`` documents of a language, drawn by a hash of the id,
    give one excerpt of up to ``characters`` characters each. Half of them make
    the lexicon, the other half the weights. Some training chains join excerpts
    of two languages, from which the transitions learn to switch.
    """
    labelled = docs.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    place = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - characters, F.lit(1))) + 1
    drawn = drawn.select("lang", "draw", F.substring("text", place, F.lit(characters)).alias("text"))
    rows = drawn.orderBy("draw", "text").limit(2 * per_language * len(languages)).collect()
    texts = [WORD.findall(r["text"].lower()) for r in rows]
    labels = [languages.index(r["lang"]) for r in rows]
    n = len(languages)
    tagger = WordTagger(languages, np.zeros((BUCKETS, n), np.float32), np.zeros((n, n), np.float32), *_lexicon(texts[::2], labels[::2], n))

    flat = [w for words in texts[1::2] for w in words] or [w for words in texts for w in words]
    own = [label for words, label in zip(texts[1::2], labels[1::2], strict=True) for _ in words] or [label for words, label in zip(texts, labels, strict=True) for _ in words]
    chains = len(flat) // CHAIN
    if not chains:
        flat, own, chains = (flat * CHAIN)[:CHAIN], (own * CHAIN)[:CHAIN], min(len(flat), 1)
    if not chains:
        return tagger
    words, ids = np.unique(np.array(flat[: chains * CHAIN], dtype=object), return_inverse=True)
    ids, gold = ids.reshape(chains, CHAIN), np.array(own[: chains * CHAIN]).reshape(chains, CHAIN)
    random = np.random.default_rng(7)
    other, cut = random.permutation(chains), random.integers(0, 4 * CHAIN, chains)  # one in four chains switches
    swap = np.arange(CHAIN) >= cut[:, None]
    ids, gold = np.where(swap, ids[other], ids), np.where(swap, gold[other], gold)
    features, begins = tagger.features(list(words))
    sizes = np.diff(np.append(begins, len(features)))
    squares, moves = np.full_like(tagger.weights, 1e-3), np.full_like(tagger.transitions, 1e-3)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(chains), max(1, chains // 128)):
            used, inverse = np.unique(ids[part], return_inverse=True)
            spots = np.concatenate([np.arange(begins[u], begins[u] + sizes[u]) for u in used])
            spots, first = features[spots], np.concatenate([[0], np.cumsum(sizes[used])])[:-1]
            scores = np.add.reduceat(tagger.weights[spots], first, axis=0)[inverse.reshape(len(part), CHAIN)]
            marginals, pairs = forward_backward(scores, np.ones((len(part), CHAIN), bool), tagger.transitions)
            error = np.eye(n, dtype=np.float32)[gold[part]] - marginals
            slope = np.zeros((len(used), n), np.float32)
            np.add.at(slope, inverse.ravel(), error.reshape(-1, n))
            rows_hit, back = np.unique(spots, return_inverse=True)
            change = np.zeros((len(rows_hit), n), np.float32)
            np.add.at(change, back, np.repeat(slope, sizes[used], axis=0))
            squares[rows_hit] += change**2
            tagger.weights[rows_hit] += 0.1 * change / np.sqrt(squares[rows_hit])
            seen = np.zeros((n, n), np.float32)
            np.add.at(seen, (gold[part][:, :-1].ravel(), gold[part][:, 1:].ravel()), 1)
            moves += (seen - pairs) ** 2
            tagger.transitions += 0.1 * (seen - pairs) / np.sqrt(moves)
    return tagger


def language_of(text: Column, tagger: WordTagger | None) -> Column:
    """Labels the words of a whole text and the text itself.

    Returns a struct: ``lang`` (the language with most words by expectation, the
    first by name on a tie), ``score`` (its share of the words) and ``runs``, the
    languages in turn with their numbers of words. A null text, one without
    letters, and any text if there is no tagger, is ``und`` with score 0 and no runs.
    """
    run = pa.struct([("lang", pa.string()), ("words", pa.int64())])
    cache: dict[str, int] = {}
    store: list[np.ndarray] = []

    def evidence(words: list[str]) -> np.ndarray:
        if len(cache) > 400_000:
            cache.clear()
            store.clear()
        new = list({w for w in words if w not in cache})
        if new or not store:
            cache.update(zip(new, range(len(cache), len(cache) + len(new)), strict=True))
            room = store[0] if store else np.empty((0, len(tagger.languages)), np.float32)
            if len(cache) > len(room):
                room = np.concatenate([room, np.empty((max(len(room), len(new)), room.shape[1]), np.float32)])
            room[len(cache) - len(new) : len(cache)] = tagger.evidence(new)
            store[:] = [room]
        return store[0][np.fromiter(map(cache.__getitem__, words), np.int64, len(words))]

    def tag(texts: list[str | None]) -> list[tuple]:
        found = [WORD.findall(t.lower()) if t and tagger else [] for t in texts]
        found = [w if any(any(map(str.isalpha, x)) for x in w) else [] for w in found]
        sizes = np.array([len(w) for w in found])
        out: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not sizes.sum():
            return out
        chains = -(-sizes // CHAIN)
        place = np.arange(sizes.sum()) + np.repeat(np.cumsum(chains * CHAIN) - chains * CHAIN - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros((int(chains.sum()) * CHAIN, len(tagger.languages)), np.float32)
        mask = np.zeros(len(scores), bool)
        scores[place], mask[place] = evidence([x for w in found for x in w]), True
        shape = (-1, CHAIN, len(tagger.languages))
        marginals = forward_backward(scores.reshape(shape), mask.reshape(-1, CHAIN), tagger.transitions)[0].reshape(len(scores), -1)[place]
        best, end = marginals.argmax(axis=1), np.cumsum(sizes)
        for k in np.flatnonzero(sizes):
            own, turns = marginals[end[k] - sizes[k] : end[k]], best[end[k] - sizes[k] : end[k]]
            share = own.mean(axis=0, dtype=np.float64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(turns)) + 1, [len(turns)]])
            runs = [{"lang": tagger.languages[turns[a]], "words": int(b - a)} for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            out[k] = (tagger.languages[int(share.argmax())], min(1.0, float(share.max())), runs)
        return out

    @F.arrow_udf("struct<lang:string,score:double,runs:array<struct<lang:string,words:bigint>>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("runs", pa.list_(run))])
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 64):
                rows += [{"lang": a, "score": b, "runs": c} for a, b, c in tag(batch.slice(start, 64).to_pylist())]
            yield pa.array(rows, kind)

    return label(text)
