"""Locating damage between replicas of web archives with hash trees.

Every record of an archive file is hashed. Ranges of offsets, in order, are the
leaves of a tree: a leaf is the hash of its records' hashes, an inner node that
of its children. Replicas with equal roots are equal; otherwise only the branches
that differ are followed down, to the records that are damaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stepgate.session import materialize

#: Bytes of a leaf's offset range, and children of an inner node.
LEAF_BYTES, FANOUT = 1 << 18, 16


def archive_records(pages: DataFrame, file: Column, url_col: str = "url", html_col: str = "html", order_col: str = "page_id") -> DataFrame:
    """Lays pages out as response records of archive files, one after the other.

    Returns ``file``, ``offset`` (bytes before the record) and ``record``. A null
    url or page is written as empty.
    """
    body = F.encode(F.coalesce(html_col, F.lit("")), "utf-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url_col, F.lit("")), F.lit("\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    laid = pages.select(file.alias("file"), F.col(order_col).alias("place"), F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8")).alias("record"))
    before = Window.partitionBy("file").orderBy("place", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return laid.select("file", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0).cast("long")).alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """Per record: ``file``, ``offset``, and a hash of both its place and its bytes."""
    place = F.encode(F.concat_ws(":", F.col("offset").cast("string"), F.length("record").cast("string")), "utf-8")
    return records.where("file is not null and offset is not null").select(
        "file", "offset", F.sha2(F.concat(place, F.coalesce("record", F.encode(F.lit(""), "utf-8"))), 256).alias("hash")
    ).distinct()


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """Levels of the tree over record hashes, leaves first: ``file``, ``node``, ``hash``.

    A node gathers the records of one offset range, or ``FANOUT`` nodes, however
    large the archive. All files have one height, given by the largest offset.
    """

    def joined(rows: DataFrame, node: Column, order: str) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct(order, "hash")))["hash"]
        return rows.groupBy("file", node.alias("node")).agg(F.sha2(F.concat_ws(",", children), 256).alias("hash"))

    levels = [materialize(joined(hashes, F.expr(f"offset div {LEAF_BYTES}"), "offset"), "tree")]
    width = (levels[0].agg(F.max("node")).first()[0] or 0) + 1
    while width > 1:
        levels.append(materialize(joined(levels[-1], F.expr(f"node div {FANOUT}"), "node"), "tree"))
        width = -(-width // FANOUT)
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs: ``file``, ``offset`` and ``damage``.

    Both inputs have ``file``, ``offset`` and ``record``. ``damage`` is ``missing``
    (only the original has a record there), ``extra`` (only the replica has) or
    ``changed``. Records without a file or offset are left out, a null record is an
    empty one, repeated rows count once, and other columns are ignored.
    """
    hashes = [materialize(record_hashes(r), "records") for r in (original, replica)]
    trees = [hash_tree(h) for h in hashes]
    height = max(map(len, trees))
    for tree in trees:  # a shorter tree gets single-child levels above its root
        while len(tree) < height:
            tree.append(tree[-1].select("file", "node", F.sha2("hash", 256).alias("hash")))

    def differing(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        both = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), on, "full_outer")
        return both.where("not (a <=> b)")

    wrong: DataFrame | None = None
    for level in reversed(range(height)):
        sides = [tree[level] for tree in trees]
        if wrong is not None:
            parent = wrong.withColumnRenamed("node", "parent")
            sides = [s.withColumn("parent", F.expr(f"node div {FANOUT}")).join(parent, ["file", "parent"], "left_semi").drop("parent") for s in sides]
        wrong = materialize(differing(*sides, ["file", "node"]).select("file", "node"), "branches")
    sides = [h.withColumn("node", F.expr(f"offset div {LEAF_BYTES}")).join(wrong, ["file", "node"], "left_semi").drop("node") for h in hashes]
    per_place = [s.groupBy("file", "offset").agg(F.concat_ws(",", F.array_sort(F.collect_list("hash"))).alias("hash")) for s in sides]
    return differing(*per_place, ["file", "offset"]).select("file", "offset", F.expr("case when b is null then 'missing' when a is null then 'extra' else 'changed' end").alias("damage"))
