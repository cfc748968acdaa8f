"""Benchmark passages inside training documents, found by winnowing.

Every text becomes a sequence of word hashes. Of each sliding window of
k-gram hashes the smallest is kept, so two texts that share ``window`` words in
a row always keep at least one common fingerprint. Documents and benchmark items
meet on fingerprints; each meeting is then extended to the windows that have this
fingerprint, which hashes of all their words confirm or drop. The work grows with
the length of texts. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.llm.rows import row_key
from stepgate.session import materialize

#: Separators of words once A-Z are lower-cased: all of ASCII but digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a k-gram. A shared run of ``window`` words holds window - k + 1 of them.
GRAM_WORDS = 8


def words(text: Column) -> Column:
    """Words of a text in order, A-Z lower-cased; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), lambda w: w != "")


def _runs(array: str, size: int, combine: str) -> Column:
    """``combine`` over every run of ``size`` neighbours of an array; none if it is shorter."""
    run = ", ".join(f"{array}[i + {k}]" for k in range(size))
    return F.expr(f"transform(if(size({array}) >= {size}, sequence(0, size({array}) - {size}), array()), i -> {combine}({run}))")


def _grams(texts: DataFrame, size: int) -> DataFrame:
    """Adds ``hashes`` of the words of ``text`` and ``grams``, hashes of all runs of ``size`` words."""
    hashed = texts.withColumn("hashes", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    return hashed.withColumn("grams", _runs("hashes", size, "xxhash64"))


def _fingerprints(window: int) -> Column:
    """The smallest of every ``window`` neighbouring grams."""
    return _runs("grams", window, "least") if window > 1 else F.col("grams")


def _windows(texts: DataFrame, key: str, size: int, span: int) -> DataFrame:
    """Every run of ``span`` words: its start, its fingerprint and two hashes of all its words."""
    arrays = [_fingerprints(span - size + 1), _runs("hashes", span, "xxhash64"), _runs("hashes", span, "hash")]
    cut = _grams(texts, size).select(key, *[a.alias(c) for a, c in zip(arrays, ("print", "whole", "again"), strict=True)])
    return cut.select(key, F.posexplode(F.arrays_zip("print", "whole", "again")).alias("start", "run")).select(key, (F.col("start") + 1).alias("start"), "run.*")


def _occurrences(docs: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Where a document repeats ``span`` words in a row of an item: key, item, start."""
    size = min(GRAM_WORDS, span)
    tests = materialize(_windows(items, "item", size, span).drop("start").distinct(), "fingerprints")
    prints = F.array_distinct(_fingerprints(span - size + 1))
    trained = _grams(docs, size).select("key", F.explode(prints).alias("print"))
    met = materialize(trained.join(tests.select("print").distinct(), "print").select("key").distinct(), "suspects")
    suspects = docs.join(met, "key", "left_semi").dropDuplicates(["key"])
    found = _windows(suspects, "key", size, span).join(tests, ["print", "whole", "again"])
    return found.select("key", "item", "start", F.lit(span).alias("span")).distinct()


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", span: int = 13,
) -> DataFrame:
    """Measures how much of each document repeats benchmark items.

    A document word is hit if it stands in a run of ``span`` words that an item
    also holds; an item of fewer words counts as one run. Returns one row per row
    of ``docs``: ``doc``, its ``key`` (see ``row_key``), ``n_words``, ``n_hit`` and ``items``, the sorted ids (as
    strings) of the items met.

    Null and empty texts have no words and no hits. Items without words or without
    an id are skipped; rows that repeat an item id are one item. Repeated rows of
    ``docs`` each get their row. Other columns of both tables are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"), F.size(words(F.col(item_text_col))).alias("n"))
    items = items.where("item is not null and n > 0")
    short = [r.n for r in items.select("n").where(f"n < {span}").distinct().collect()]  # under `span` values
    found = _occurrences(plain, items.where(f"n >= {span}"), span)
    for n in short:
        found = found.union(_occurrences(plain, items.where(f"n = {n}"), n))
    found = materialize(found, "occurrences")
    hit = found.select("key", F.explode(F.expr("sequence(start, start + span - 1)")).alias("word")).distinct()
    hit = hit.groupBy("key").agg(F.count("*").alias("n_hit"))
    met = found.select("key", "item").distinct().groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return (
        plain.select("doc", "key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(hit.join(met, "key"), "key", "left")
        .select("doc", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
