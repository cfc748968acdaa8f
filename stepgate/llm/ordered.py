"""Passing over groups of rows in order, a row at a time and in bounded memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def in_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Brings each key's rows together in one partition, sorted; Spark spills what does not fit."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def joined_digests(df: DataFrame, keys: list[str], value: str, separator: str) -> DataFrame:
    """SHA-256 of each key's values joined by a separator, as lowercase hex in ``sha256``.

    ``df`` must come from ``in_order``, or from a step that kept that order. The
    values pass by one at a time, so a key may have any number of them.
    """
    fields = [df.schema[k] for k in keys]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "sha256 string"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, types = None, None, None
        for batch in batches:
            types = [c.type for c in batch.columns[:-1]]
            done = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != last:
                    if state:
                        done.append((*last, state.hexdigest()))
                    last, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update((text or "").encode("utf-8", "surrogatepass"))
            if done:
                yield _batch(done, types, [*keys, "sha256"])
        if state:
            yield _batch([(*last, state.hexdigest())], types, [*keys, "sha256"])

    return df.select(*keys, value).mapInArrow(digest, schema)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*types, pa.string()], strict=True)], names)
