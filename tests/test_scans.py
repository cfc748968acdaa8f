"""The chunked two-phase scan equals the plain window on random rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stepgate.operators.scans import prefix_scan, second_chunks


def test_prefix_scan_equals_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        seconds = sorted(rng.sample(range(0, 400), 120 if key != "c" else 3))
        for s in seconds:
            v = None if rng.random() < 0.3 else rng.uniform(-5, 5)
            rows.append((key, s, v))
    df = spark.createDataFrame(rows, "k string, second int, v double")
    ops = {
        "s": ("sum", F.col("v")),
        "m": ("max", F.col("v")),
        "l": ("last", F.col("v")),
        "p": ("lag", F.col("v")),
        "n": ("count", None),
    }
    got = {(r.k, r.second): r for r in prefix_scan(df, ["k"], ["second"], second_chunks("second", 7), ops).collect()}
    w = Window.partitionBy("k").orderBy("second")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "k", "second",
        F.sum("v").over(upto).alias("s"), F.max("v").over(upto).alias("m"),
        F.last("v", ignorenulls=True).over(upto).alias("l"), F.lag("v").over(w).alias("p"),
        F.row_number().over(w).alias("n"),
    ).collect()
    assert len(got) == len(want) == len(rows)
    for r in want:
        g = got[(r.k, r.second)]
        for c in ("s", "m", "l", "p"):
            a, b = g[c], r[c]
            assert (a is None and b is None) or abs(a - b) < 1e-9, (r, g, c)
        assert g.n == r.n
