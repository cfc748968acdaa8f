"""Nearest vectors, token rollups and archive audits on made-up rows."""

import random

from pyspark.sql import functions as F

from stepgate.llm import nearest
from stepgate.llm.fixity import LEAF_BYTES, archive_records, damaged_records
from stepgate.llm.nearest import highest_products, whole_vectors
from stepgate.llm.token_rollup import TokenRollup


def test_nearest_equal_brute_force(spark):
    random.seed(4)
    rows = [(k, [random.uniform(-1, 1) for _ in range(6)]) for k in range(300)] + [(k, [0.5] * 6) for k in range(400, 420)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [1.0] * 6), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").select("vec_id", whole_vectors(F.col("v")).alias("vector"))
    whole = {k: [int(256 * x // 1) for x in v] for k, v in rows}
    expected = set()
    for q in (k for k in whole if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), k) for k, v in whole.items() if k != q)
        expected |= {(q, n, k, -s) for n, (s, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in highest_products(table, F.col("id") % 50 == 0).collect()} == expected
    assert highest_products(table.where("false"), F.col("id") % 50 == 0).collect() == []


def test_nearest_in_clusters_and_blocks(spark, monkeypatch):
    """Far clusters, a vector that many rows share, large numbers and short vectors, in small blocks."""
    monkeypatch.setattr(nearest, "ITEM_BLOCK", 20)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 5)
    monkeypatch.setattr(nearest, "FIRST_PORTION", 8)
    random.seed(5)
    centres = [[random.randint(-900, 900) for _ in range(4)] for _ in range(6)]
    rows = {k: [c + random.randint(-9, 9) for c in centres[k % 6]] for k in range(200)}
    rows |= {k: centres[0] for k in range(200, 300)} | {300: [1 << 45, 0, 3, 0], 301: [5, 1 << 60, 0, 0], 302: [-7], 303: []}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>").withColumn("id", F.lit("clash"))
    expected = set()
    for q in (k for k in rows if k % 10 == 0):
        product = lambda v: max(min(sum(a * b for a, b in zip(rows[q], v)), (1 << 63) - 1), 1 - (1 << 63))
        scores = sorted((-product(v), k) for k, v in rows.items() if k != q)
        expected |= {(q, n, k, -s) for n, (s, k) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in highest_products(table, F.col("id") % 10 == 0, k=3).collect()} == expected
    few = highest_products(table.where("vec_id < 3"), F.col("id") == 0, k=5)
    assert sorted(r.item for r in few.collect()) == [1, 2]


def test_a_batch_counts_once(spark, tmp_path):
    schema = "change string, source string, lang string, tokenizer string, tokens long, tokens_before long"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    first = batch(("insert", "a", None, "v1", 10, None), ("insert", "a", None, "v1", 5, None), ("insert", "b", "en", "v1", 7, None), ("insert", "c", "en", "v1", None, None))
    assert rollup.totals().collect() == []
    assert rollup.commit("1", first) and not rollup.commit("1", first)
    rollup.spark.createDataFrame([("2", "lost", "b", "en", "v1", 9, 9)], "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long").write.mode("append").parquet(rollup.deltas)
    assert rollup.commit("2", batch(("delete", "a", None, "v1", 5, None), ("revise", "a", None, "v1", 12, 10), ("delete", "b", "en", "v1", 7, None)))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", None, "v1", 1, 12), ("c", "en", "v1", 1, 0)}


def test_damage_is_located(spark):
    pages = spark.createDataFrame([(k, f"u{k}", "x" * (k * 997 % 50_000)) for k in range(120)] + [(200, None, None)], "page_id int, url string, html string")
    records = archive_records(pages, F.concat(F.lit("f"), F.col("page_id") % 3))
    rows = sorted((r.file, r.offset, bytes(r.record)) for r in records.collect())
    assert max(r[1] for r in rows) > 2 * LEAF_BYTES
    copy = rows.copy()
    changed, missing = copy[7], copy.pop(60)
    copy[7] = (*changed[:2], changed[2][:-1] + b"?")
    copy.append(("f9", 0, b"new"))
    table = lambda rows: spark.createDataFrame([(f, o, bytearray(b)) for f, o, b in rows], "file string, offset long, record binary")
    found = {tuple(r) for r in damaged_records(table(rows), table(copy)).collect()}
    assert found == {(*changed[:2], "changed"), (*missing[:2], "missing"), ("f9", 0, "extra")}
    assert damaged_records(table(rows), table(rows + rows[:3])).collect() == []
    assert damaged_records(table([]), table([])).collect() == []
