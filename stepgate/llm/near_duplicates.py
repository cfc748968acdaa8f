"""Near-duplicate groups: MinHash banding, exact verification, star components.

Documents are linked when their sets of word shingles overlap enough, and
linked documents form groups. The steps:

1. One pass over the texts hashes each document's shingles and keeps many
   universal hash minima. Documents with equal sets collapse to one
   representative, so exact copies cost one row each from here on.
2. The minima are cut into bands; representatives that agree on a whole band
   share a bucket.
3. Rounds of stars: every group of documents found so far proposes the bucket
   centre it shares most buckets with, the pair is confirmed on the full
   shingle sets, and confirmed links are merged by large-star and small-star
   steps. Work per round is one row per bucket member however large a bucket is.
4. Buckets that still hold several groups are searched pair by pair between
   different groups only, in blocks: first on the minima, then on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.llm.components import connected_components, written_links
from stepgate.llm.hashing import shingles
from stepgate.session import materialize

#: Minima per document, and how many of them make a band. At a similarity of
#: 0.8 two documents miss each other in all 32 bands once in 20 million pairs.
HASHES, BAND_ROWS = 128, 4
#: Estimates this far below the threshold (over five standard errors of 128 minima)
#: still go to the exact comparison. At a similarity of 0.8 that misses one in 13
#: million pairs; bands and estimates together miss about one in 8 million.
MARGIN = 0.2
#: Rounds of stars before the search between groups. They only make that search
#: short; the groups found do not depend on their number.
ROUNDS = 2
#: Members of one bucket that meet as one side of a block.
BLOCK = 256


def _minima(values: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    factors, shifts = np.random.default_rng(1).integers(0, 1 << 31, (2, hashes, 1), dtype=np.uint32)
    factors = factors * np.uint32(2) + np.uint32(1)
    values = (values >> np.uint64(32)).astype(np.uint32)
    out = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 512):  # small enough for a core's cache
        part = values[k : k + 512] * factors
        part += shifts
        np.minimum(out, part.min(axis=1), out=out)
    return out.astype("<u4")


def shingle_signatures(docs: DataFrame, shingle_words: int = 5, hashes: int = HASHES) -> DataFrame:
    """Per row of ``docs`` (id, text): set size, a digest of the set, its minima."""
    id_type = docs.schema[0].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima = [], [], []
            for text in batch.column(1):
                values = shingles(text.as_py(), shingle_words)
                sizes.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                minima.append(_minima(values, hashes).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(minima, pa.binary())],
                ["doc", "n_shingles", "set_key", "minima"],
            )

    return docs.mapInArrow(sign, f"doc {id_type}, n_shingles long, set_key binary, minima binary")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs`` (id, text): the distinct shingle hashes."""
    id_type = docs.schema[0].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sets = [shingles(text.as_py(), shingle_words).view(np.int64) for text in part.column(1)]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(sets))], ["doc", "shingles"]
                )

    return docs.mapInArrow(build, f"doc {id_type}, shingles array<bigint>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by at least ``percent``."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select(*pairs.columns, both.alias("both"), (F.size("sa") + F.size("sb")).alias("total"))
        .where(f"100 * both >= {percent} * (total - both)")
        .select(*pairs.columns)
    )


def _proposals(members: DataFrame, turn: int) -> DataFrame:
    """For each group, its link to the bucket centre it shares most buckets with.
    Every turn draws other centres."""
    order = F.xxhash64("doc", "bucket", F.lit(turn))
    centres = (
        members.groupBy("bucket")
        .agg(F.min_by(F.struct("doc", "label"), order).alias("c"), F.min("label").alias("lo"), F.max("label").alias("hi"))
        .where("lo != hi")
        .select("bucket", F.col("c.doc").alias("b"), F.col("c.label").alias("label_b"))
    )
    return (
        members.join(centres, "bucket")
        .where("label != label_b")
        .groupBy("label", "doc", "b", "label_b")
        .agg(F.count("*").alias("n"))
        .groupBy("label")
        .agg(F.max(F.struct("n", "doc", "b", "label_b")).alias("best"))
        .select(F.col("best.doc").alias("a"), "best.b", F.col("label").alias("label_a"), "best.label_b")
    )


def _linked(rows: pd.DataFrame, starts: np.ndarray | list, percent: int) -> pd.DataFrame:
    """Links between a query row and a member row of one block, from different
    groups, one for each two groups; ``starts`` cuts the blocks. Only pairs whose
    minima come near the threshold have their full sets compared."""
    minima = np.frombuffer(b"".join(rows["minima"]), "<u4").reshape(len(rows), -1)
    label, band, query, sets = (rows[c].to_numpy() for c in ("label", "band", "query", "shingles"))
    out = set()
    for lo, hi in pairwise([0, *starts, len(rows)]):
        members = lo + np.flatnonzero(~query[lo:hi])
        for ask in lo + np.flatnonzero(query[lo:hi]):
            others = members[label[members] != label[ask]]
            same = minima[others] == minima[ask]
            near = same.mean(axis=1) >= percent / 100 - MARGIN
            if near.any():  # a pair is judged in the first band that it shares
                before = same[near, : band[lo] * BAND_ROWS].reshape(near.sum(), -1, BAND_ROWS).all(axis=2).any(axis=1)
                for k in others[near][~before]:
                    if (label[ask], label[k]) not in out:
                        both = len(np.intersect1d(sets[ask], sets[k], assume_unique=True))
                        if 100 * both >= percent * (len(sets[ask]) + len(sets[k]) - both):
                            out.add((label[ask], label[k]))
    return pd.DataFrame(list(out), columns=["label_a", "label_b"])


def _across(members: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """Links between different groups that meet in a bucket, found pair by pair.

    A bucket's most common group is never compared with itself: the rows of the
    other groups are dealt in chunks, each chunk against every block of members.
    """
    per_label = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    buckets = (
        per_label.groupBy("bucket")
        .agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("labels"))
        .where("labels > 1")
        .select(
            "bucket",
            F.col("top.label").alias("top"),
            F.ceil(F.col("n") / BLOCK).cast("long").alias("blocks"),
            F.ceil((F.col("n") - F.col("top.n")) / BLOCK).cast("long").alias("chunks"),
        )
    )
    rows = members.join(buckets, "bucket").join(features, "doc")
    spread = F.xxhash64("doc")
    every = rows.select(
        "bucket", "band", "label", "minima", "shingles", F.lit(False).alias("query"),
        F.pmod(spread, "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
    )
    queries = rows.where("label != top").select(
        "bucket", "band", "label", "minima", "shingles", F.lit(True).alias("query"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.pmod(spread, "chunks").alias("chunk"),
    )
    label_type = members.schema["label"].dataType.simpleString()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for frame in frames:
            key = frame[["bucket", "block", "chunk"]].to_numpy()
            starts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            if rest and (key[0] != rest[-1][["bucket", "block", "chunk"]].to_numpy()[-1]).any():
                yield _linked(pd.concat(rest), [], percent)
                rest = []
            if len(starts):
                yield _linked(pd.concat([*rest, frame[: starts[-1]]]), starts[:-1] + sum(map(len, rest)), percent)
                rest = []
            rest.append(frame[starts[-1] if len(starts) else 0 :])
        if rest:
            yield _linked(pd.concat(rest), [], percent)

    return (
        every.union(queries)
        .repartition("bucket", "block", "chunk")
        .sortWithinPartitions("bucket", "block", "chunk")
        .mapInPandas(compare, f"label_a {label_type}, label_b {label_type}")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose shingle sets overlap by at least ``percent``.

    Similarity is intersection over union of the distinct runs of
    ``shingle_words`` words (A-Z lower-cased, split at white space); a shorter
    text is one shingle as a whole. Returns one row per id: ``doc``,
    ``n_shingles`` and ``component``, the smallest id reachable over links, which
    is the document's own id if it has none.

    Null and empty texts have no shingles and are linked with nothing. Rows with
    a null id are left out. Rows that repeat an id are one document: the smallest
    component and largest set of its rows are reported, and ``n_rows`` counts them.
    Other columns are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    signed = materialize(shingle_signatures(plain, shingle_words), "signatures")
    sets_of = signed.where("n_shingles > 0").groupBy("set_key")
    unique = materialize(sets_of.agg(F.min("doc").alias("doc"), F.first("minima").alias("minima")), "representatives")

    step = 4 * BAND_ROWS
    cuts = F.array(*[F.struct(F.lit(k).alias("band"), F.xxhash64(F.lit(k), F.substring("minima", 1 + k * step, step)).alias("bucket")) for k in range(HASHES // BAND_ROWS)])
    bands = unique.select("doc", F.explode(cuts).alias("cut")).select("doc", "cut.band", "cut.bucket")
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = materialize(bands.join(crowded, "bucket"), "buckets")
    involved = shared.select("doc").distinct()
    sets = materialize(shingle_sets(plain.join(involved, "doc", "left_semi"), shingle_words), "sets")

    labels = materialize(involved.withColumn("label", F.col("doc")), "labels")
    for turn in range(ROUNDS + 1):
        members = shared.join(labels, "doc")
        if turn < ROUNDS:
            links = _confirm(_proposals(members, turn), sets, percent).select("label_a", "label_b")
        else:
            links = _across(members, sets.join(unique.select("doc", "minima"), "doc"), percent)
        links, (found, _) = written_links(links)
        if not found:
            continue
        moved = connected_components(links).select(F.col("node").alias("label"), "component")
        labels = materialize(labels.join(moved, "label", "left").select("doc", F.coalesce("component", "label").alias("label")), "labels")

    own = unique.select("set_key", F.col("doc").alias("first")).join(labels.withColumnRenamed("doc", "first"), "first", "left")
    component = F.coalesce("label", "first", "doc")
    return (
        signed.select("doc", "n_shingles", "set_key")
        .join(own, "set_key", "left")
        .groupBy("doc")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(component).alias("component"), F.count("*").alias("n_rows"))
    )
