"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed, additive deltas and appended to the
rollup; totals are sums over committed deltas, so an insert, a delete and a
revised count cost the size of the change and never a recount. A batch counts
once: its deltas carry the id of the attempt that wrote them, and a commit table
names one attempt for each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.llm.packing import encode, load_encoding

KEYS = ("source", "lang", "tokenizer")
DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, attempt string"


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text; 0 for null."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            yield pa.array([len(encode(t.as_py(), encoding)) for t in batch], pa.int64())

    return count(text)


def deltas(changes: DataFrame) -> DataFrame:
    """Additive deltas of a batch of changes.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), the keys,
    ``tokens`` and, for a revision, ``tokens_before``. A null key is a group of
    its own, a null count is 0, and any other kind of change is an error.
    """
    sign = F.expr("case change when 'insert' then 1L when 'delete' then -1L when 'revise' then 0L else raise_error(concat('unknown change: ', coalesce(change, 'null'))) end")
    tokens = F.coalesce("tokens", F.lit(0))
    moved = F.when(F.col("change") == "revise", tokens - F.coalesce("tokens_before", F.lit(0))).otherwise(tokens * sign)
    return changes.groupBy(*KEYS).agg(F.sum(sign).alias("documents"), F.sum(moved).alias("tokens"))


class TokenRollup:
    """A rollup in a folder that the whole cluster shares; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.deltas, self.commits = spark, f"{folder}/deltas", f"{folder}/commits"
        for path, schema in ((self.deltas, DELTAS), (self.commits, COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def _committed(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(self.commits)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds a batch of changes; False if the batch is in the rollup already.

        The commit row is written after the deltas. What a failed attempt leaves
        behind has no such row and never counts, so the batch can be sent again.
        """
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        named = deltas(changes).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens")
        named.write.mode("append").parquet(self.deltas)
        self.spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that still has either."""
        rows = self.spark.read.schema(DELTAS).parquet(self.deltas).join(self._committed(), ["batch", "attempt"])
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
