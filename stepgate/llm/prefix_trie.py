"""The trie of conversation prefixes: which openings conversations share.

Every distinct sequence of first turns is a node. Training on a trie computes
each shared opening once, and the table says how much that saves.

Most prefixes belong to one conversation only. To keep those out of the
shuffle, their digests first fill a count-min sketch of bounded size: an
estimate of one proves that a prefix occurs once, so its node is complete where
it stands. Only prefixes that may be shared are grouped, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.llm.hashing import mix
from stepgate.operators.scans import prefix_scan
from stepgate.session import materialize

#: Hash rows of the sketch, and the most cells in each. Two bits a cell travel from
#: every task, one bit a cell to every executor: at most 16 MB. With more prefixes
#: than cells more of them are grouped that occur once; the nodes stay the same.
SKETCH_ROWS, MOST_CELLS = 2, 1 << 26
#: Cells of the sketch that travel as one row.
BLOCK = 1 << 19
#: Turns of one conversation, or ids of one node, that are handled as one piece.
PIECE = 4096


def _cells(digests: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(digests.astype(np.int64).view(np.uint64) + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells


def repeated_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of 64-bit digests, cut to what singles need: one bit per
    cell, set if at least two rows fell into it. Its size is bounded, whatever the rows."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * cells, np.uint8)
        for batch in batches:
            for row in range(SKETCH_ROWS):
                found, n = np.unique(_cells(batch.column(0).to_numpy(), row, cells), return_counts=True)
                counts[found] = np.minimum(counts[found] + n, 2)
        for start in range(0, len(counts), BLOCK):
            part = counts[start : start + BLOCK]
            if part.any():
                yield _block(start, np.packbits(part > 0), np.packbits(part > 1))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if last and last[0] == start:
                    last = start, last[1] | once, last[2] | twice | (last[1] & once)
                    continue
                if last:
                    yield _block(*last)
                last = start, once, twice
        if last:
            yield _block(*last)

    schema = "start long, once binary, twice binary"
    blocks = digests.mapInArrow(fill, schema).repartition("start").sortWithinPartitions("start").mapInArrow(merge, schema)
    bits = np.zeros(SKETCH_ROWS * cells // 8, np.uint8)
    for start, _, twice in blocks.collect():
        bits[start // 8 : start // 8 + len(twice)] = np.frombuffer(twice, np.uint8)
    return bits


def _block(start: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array([start], pa.int64()), pa.array([once.tobytes()], pa.binary()), pa.array([twice.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["start", "once", "twice"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its depth, whether it is the last, digests of all turns up to it and of those before it.

    A digest is a sum over turns of a hash of depth and turn, so long
    conversations are scanned in pieces. Two sums of 64-bit hashes name a prefix.
    """
    turns = turns.select(
        "conv", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select("conv", "turn", "role", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("bytes"))
    start = F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(1 << 62)))
    placed = prefix_scan(turns, ["conv"], ["turn", "role", "digest"], start, {"depth": ("count", None)})
    placed = placed.select(
        "conv", "depth", "bytes",
        *[F.xxhash64(F.lit(k), "depth", "role", "digest").cast("decimal(20,0)").alias(f"h{k}") for k in (0, 1)],
    )
    summed = prefix_scan(placed, ["conv"], ["depth"], F.floor((F.col("depth") - 1) / PIECE), {"s0": ("sum", F.col("h0")), "s1": ("sum", F.col("h1"))})
    keys = [F.struct("depth", *[F.col(f"s{k}").cast("decimal(38,0)").alias(f"s{k}") for k in (0, 1)]).alias("node"),
             F.struct((F.col("depth") - 1).alias("depth"), *[(F.col(f"s{k}") - F.col(f"h{k}")).cast("decimal(38,0)").alias(f"s{k}") for k in (0, 1)]).alias("parent")]
    lengths = turns.groupBy("conv").agg(F.count("*").alias("length"))
    return summed.join(lengths, "conv").select("conv", "depth", "bytes", (F.col("depth") == F.col("length")).alias("last"), *keys)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Builds the trie of all conversations; returns its nodes and who ends where.

    A node is a distinct sequence of first turns (role, text); the root is the
    empty one. Nodes have ``conv``, the smallest conversation that starts so,
    ``depth``, ``parent_conv`` (null for the root), ``n_convs``, ``n_ends``
    (conversations of just these turns), ``n_children``, ``n_leaves`` and
    ``saved_bytes``: over the node and all below it, the bytes of the last turn
    for every conversation but one. ``conv`` and ``depth`` name a node. The second
    table has a row ``conv, depth, ended`` for each conversation that ends at a node
    of several conversations.

    Turns are ordered by turn number, null first, then role and text; null roles and
    texts count as empty; repeated rows are turns. Rows with a null id are left out.
    ``conversations`` may list ids (first column), also of conversations without
    turns. Without any conversation both tables are empty. Other columns are ignored.
    """
    plain = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = materialize(_prefixes(plain.where("conv is not null")), "prefixes")
    ids = rows.where("depth = 1").select("conv")
    listed = ids if conversations is None else ids.union(conversations.select(F.col(conversations.columns[0]))).where("conv is not null").distinct()
    lowest, n_convs, n_rows = *listed.agg(F.min("conv"), F.count("*")).first(), rows.count()

    cells = min(MOST_CELLS, max(1 << 12, 1 << (4 * n_rows - 1).bit_length() if n_rows else 0))
    bits = turns.sparkSession.sparkContext.broadcast(repeated_cells(rows.select(F.xxhash64("node")), cells))

    @F.pandas_udf("boolean")
    def shared(digest: pd.Series) -> pd.Series:
        values, out = digest.to_numpy(), np.ones(len(digest), bool)
        for row in range(SKETCH_ROWS):
            cell = _cells(values, row, cells)
            out &= (bits.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(out)

    rows = materialize(rows.withColumn("maybe", shared(F.xxhash64("node"))).withColumn("under", (F.col("depth") > 1) & shared(F.xxhash64("parent"))), "screened")

    # Prefixes that may be shared, grouped exactly.
    maybe = rows.where("maybe")
    groups = materialize(
        maybe.groupBy("node").agg(
            F.min("conv").alias("first"), F.count("*").alias("n_convs"), F.sum(F.col("last").cast("long")).alias("n_ends"),
            F.first("bytes").alias("bytes"), F.first("parent").alias("parent"),
        ), "groups",
    )
    known = materialize(maybe.select("conv", "depth", "node", "last").join(groups.drop("parent"), "node"), "members")
    own = F.col("conv") == F.col("first")
    value = F.when(own, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)
    leaf = F.when(F.col("last"), (own & (F.col("n_ends") == F.col("n_convs"))).cast("long"))
    # A node's value counts once, with its first conversation, for all nodes above it.
    below = prefix_scan(
        known.select("conv", "node", (-F.col("depth")).alias("up"), value.alias("value"), leaf.alias("leaf")),
        ["conv"], ["up"], F.floor(F.col("up") / PIECE), {"saved": ("sum", F.col("value")), "leaves": ("max", F.col("leaf"))},
    )
    totals = below.groupBy("node").agg(F.sum("saved").alias("saved_bytes"), F.sum(F.coalesce("leaves", F.lit(1))).alias("n_leaves"))

    # Grouped nodes, and single ones below a grouped one, look up their parent's name.
    singles = rows.where("not maybe")
    lone = [F.lit(1).cast("long").alias("n_convs"), F.col("last").cast("long").alias("n_ends")]
    linked = groups.select("node", "parent", F.col("first").alias("conv"), "n_convs", "n_ends")
    linked = linked.union(singles.where("under").select("node", "parent", "conv", *lone))
    names = groups.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv"))
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    named = linked.where("node.depth > 1").join(names, "parent", "left").select(*linked.columns, F.coalesce("parent_conv", "conv").alias("parent_conv"))
    top = linked.where("node.depth = 1").withColumn("parent_conv", F.lit(lowest))
    none = F.lit(0).cast("long")
    nodes = named.union(top).join(totals, "node", "left").join(children, "node", "left").select(
        "conv", F.col("node.depth").alias("depth"), "parent_conv", "n_convs", "n_ends",
        F.when(F.col("n_convs") == 1, 1 - F.col("n_ends")).otherwise(F.coalesce("n_children", none)).alias("n_children"),
        F.coalesce("n_leaves", none + 1).alias("n_leaves"), F.coalesce("saved_bytes", none).alias("saved_bytes"),
    )
    # All other single nodes are complete where they stand.
    nodes = materialize(nodes.union(singles.where("not under").select(
        "conv", "depth", F.when(F.col("depth") == 1, F.lit(lowest)).otherwise(F.col("conv")), *lone,
        1 - F.col("last").cast("long"), none + 1, none,
    )), "nodes")

    silent = listed.join(ids, "conv", "left_anti")
    root = nodes.where("depth = 1").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"), F.sum("n_convs").alias("with_turns"))
    root = root.where(F.lit(n_convs > 0)).select(
        F.lit(lowest).alias("conv"), none.alias("depth"), F.lit(None).cast("long").alias("parent_conv"), F.lit(n_convs).cast("long").alias("n_convs"),
        (F.lit(n_convs) - F.coalesce("with_turns", none)).alias("n_ends"), "n", F.coalesce("leaves", none + 1), F.coalesce("saved", none),
    )
    ends = known.where("last and n_convs > 1").select(F.col("first").alias("conv"), "depth", F.col("conv").alias("ended"))
    return nodes.union(root), ends.union(silent.select(F.lit(lowest), none, "conv"))
