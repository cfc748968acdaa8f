"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stepgate.session import materialize


def written_links(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Writes an edge list out; also its size and a checksum, taken while writing."""
    seen = Observation()
    mark = F.bit_xor(F.xxhash64(*edges.columns))
    written = materialize(edges.observe(seen, F.count("*").alias("n"), F.coalesce(mark, F.lit(0)).alias("mark")), "links")
    return written, (seen.get["n"], seen.get["mark"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of an edge list with the smallest node it can reach.

    ``edges`` has two columns of one comparable type; their names do not matter.
    Loops and rows holding a null are ignored. Returns ``node, component`` for
    every node with at least one edge to another node.

    A large star links each node's larger neighbours to its smallest one, a
    small star links a node and its smaller neighbours to the smallest of them.
    Each step moves one row per edge and the edge list shrinks towards one star
    per component. The smallest neighbour is found by partial aggregates; the
    join that hands it out meets all links of a node in one task. Every round is written out, which cuts the lineage.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("link"))
    edges, state = written_links(edges.where("link").select("a", "b").distinct())
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct()
        )
        before = state
        edges, state = written_links(small)
        if state == before:
            break
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")
