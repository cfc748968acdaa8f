"""Exact highest inner products, with a pivot table to skip candidates.

Distances from every vector to a set of pivots are stored once. By the triangle
inequality a query and a candidate are at least as far apart as their distances
to any pivot differ, so the largest such difference bounds their inner product
from above. Candidates are scored in order of that bound until no bound left can
reach the results in hand.

Vectors are kept in cells by their nearest pivot. A query first searches its own
cell; its results there then decide which other cells it must visit at all, by
the range of distances of each cell. Queries and candidates meet in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stepgate.session import materialize

#: Pivots, the sample of vectors they are drawn from, and rows of a block.
PIVOTS, PIVOT_SAMPLE = 32, 1024
QUERY_BLOCK, ITEM_BLOCK = 4096, 8192
#: Queries bounded at once, and candidates scored before the first look at the bounds left.
TOGETHER, FIRST_PORTION = 32, 512
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def whole_vectors(vector: Column, scale: int = 256) -> Column:
    """Integer vectors, floor(scale * x); null for a null, NaN or infinite component.

    Components beyond 64 bits become the nearest 64-bit number.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(vector.isNotNull() & usable, whole)


def _pivots(sample: np.ndarray) -> np.ndarray:
    """The origin, then sample vectors chosen one by one, each farthest from those before it."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return np.vstack([np.zeros(sample.shape[1]), sample[chosen]])


def _highest(query_norms: np.ndarray, item_norms: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Bounds of inner products from lengths and least distances, above any rounding."""
    whole = query_norms[:, None] ** 2 + item_norms**2
    return (whole - apart**2) / 2 + 1e-9 * whole + 1e-6


def _products(asks: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    def largest(rows: np.ndarray) -> np.ndarray:
        return np.abs(rows.astype(float)).max(axis=1, initial=0)

    limit = np.sqrt((1 << 53) / max(asks.shape[1], 1)) / 2  # sums of smaller numbers are exact as doubles
    scores = np.clip(asks.astype(float) @ vectors.T.astype(float), -(2.0**62), 2.0**62).astype(np.int64)
    for r in np.flatnonzero(largest(asks) >= limit):
        scores[r] = np.clip(vectors.astype(object) @ asks[r].astype(object), LEAST + 1, MOST).astype(np.int64)
    for c in np.flatnonzero(largest(vectors) >= limit):
        scores[:, c] = np.clip(asks.astype(object) @ vectors[c].astype(object), LEAST + 1, MOST).astype(np.int64)
    return scores


def _search(queries: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best items of a block for each query, ties to the smaller id; none below the query's floor."""
    def table(rows: pd.DataFrame, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), -1)

    found: list[pd.DataFrame] = []
    if len(queries) and len(items):
        items = items.sort_values("id")
        ids, vectors, theirs = items["id"].to_numpy(), table(items, "vector", np.int64), table(items, "far", float).T.copy()
        for start in range(0, len(queries), TOGETHER):
            some = queries.iloc[start : start + TOGETHER]
            own, asks, far = some["id"].to_numpy(), table(some, "vector", np.int64), table(some, "far", float)
            least = some["floor"].fillna(-np.inf).to_numpy(float)
            apart, gap = np.zeros((len(some), len(items))), np.empty((len(some), len(items)))
            for mine, other in zip(far.T, theirs, strict=True):
                np.maximum(apart, np.abs(np.subtract(other, mine[:, None], out=gap), out=gap), out=apart)
            bound = _highest(far[:, 0], theirs[0], apart)
            bound[own[:, None] == ids] = -np.inf
            scores, places = np.full((len(some), k), LEAST), np.full((len(some), k), len(ids))
            left, size = np.argsort(-bound.max(axis=0)), FIRST_PORTION
            while len(left := left[((bound[:, left] >= least[:, None]) & (bound[:, left] > -np.inf)).any(axis=0)]):
                part, left = np.sort(left[:size]), left[size:]
                new = np.where(own[:, None] == ids[part], LEAST, _products(asks, vectors[part]))
                kth = np.partition(new, -k, axis=1)[:, -k] if len(part) > k else np.full(len(some), LEAST)
                for r in np.flatnonzero(new.max(axis=1) >= scores[:, -1]):
                    good = np.flatnonzero(new[r] >= max(kth[r], scores[r, -1], LEAST + 1))
                    score, place = np.append(scores[r], new[r, good]), np.append(places[r], part[good])
                    order = np.lexsort((place, ~score))[:k]
                    scores[r], places[r] = score[order], place[order]
                least = np.where(places[:, -1] < len(ids), np.maximum(least, scores[:, -1]), least)
                size *= 4
            row, column = np.nonzero(places < len(ids))
            found.append(pd.DataFrame({"query": own[row], "item": ids[places[row, column]], "score": scores[row, column]}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "item": [], "score": []})


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors, exactly.

    ``vectors`` holds ids and arrays of whole numbers; ``is_query`` picks queries
    by the column ``id``. Returns ``query``, ``rank`` from 1, ``item`` and
    ``score``; ties go to the smaller id. Fewer than k others give fewer rows.

    Rows with a null id or vector take no part. Rows that repeat an id are one
    vector, the smallest of theirs. A shorter vector counts as if zeros followed.
    Scores beyond 64 bits are given as the nearest 64-bit number, and tie there.
    Other columns are ignored.
    """
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).dropna()
    plain = materialize(plain.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    width = max(plain.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def pad(rows: pa.ListArray) -> np.ndarray:
        out = np.zeros((len(rows), width), np.int64)
        out[np.arange(width) < np.asarray(rows.value_lengths())[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
        return out

    sample = [r.vector for r in plain.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).collect()]
    pivots = _pivots(pad(pa.array(sample or [[0]], pa.list_(pa.int64()))).astype(float))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pad(batch.column(1))
            far = np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], axis=1)
            cell = far[:, 1:].argmin(axis=1) if len(rows) else np.zeros(0, int)
            packed = [pa.array([r.tobytes() for r in table], pa.binary()) for table in (rows, far)]
            distances = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots), far.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed, distances, pa.array(cell, pa.int32())], ["id", "vector", "far", "distances", "cell"])

    id_type = plain.schema["id"].dataType.simpleString()
    table = materialize(plain.mapInArrow(measure, f"id {id_type}, vector binary, far binary, distances array<double>, cell int"), "pivot-table")
    reach = [f(F.col("distances")[p]) for f in (F.min, F.max) for p in range(len(pivots))]
    cells = table.groupBy("cell").agg(F.count("*"), F.count_if(is_query), *reach).collect()  # one row for each pivot at most
    low, high = (np.array([r[3 + n : 3 + n + len(pivots)] for r in cells]).reshape(-1, len(pivots)) for n in (0, len(pivots)))
    parts = F.create_map(*[F.lit(n) for r in cells or [(0, 1)] for n in (r[0], -(-r[1] // ITEM_BLOCK))])[F.col("cell")]
    names = np.array([r[0] for r in cells], np.int32)

    def other_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every other cell that may hold a score at or above its floor."""
        for some in batches:
            if len(some):
                far = np.frombuffer(b"".join(some["far"]), float).reshape(len(some), 1, -1)
                apart = np.maximum(np.maximum(low - far, far - high), 0).max(axis=2)
                visit = _highest(far[:, 0, 0], high[:, 0], apart) >= some["floor"].fillna(-np.inf).to_numpy(float)[:, None]
                row, cell = np.nonzero(visit & (some["cell"].to_numpy()[:, None] != names))
                yield some.iloc[row].assign(cell=names[cell])

    def meet(queries: DataFrame, asked: int) -> DataFrame:
        """Results of queries in the cells they name; ``asked`` queries at most name one cell."""
        blocks = max(-(-asked // QUERY_BLOCK), 1)
        hashed, keys = F.xxhash64("id"), ["cell", "part", "block"]
        asks = queries.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"))
        items = table.select("id", "vector", "far", "cell", F.pmod(hashed, parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        near = asks.groupBy(*keys).cogroup(items.groupBy(*keys))
        return near.applyInPandas(lambda a, b: _search(a, b, k), f"query {id_type}, item {id_type}, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = table.where(is_query).select("id", "vector", "far", "cell")
    own = materialize(ranked(meet(queries.withColumn("floor", F.lit(None).cast("long")), max((r[2] for r in cells), default=0))), "own-cells")
    floors = own.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("floor"))
    visits = queries.join(floors, "id", "left").mapInPandas(other_cells, f"id {id_type}, vector binary, far binary, cell int, floor long")
    everywhere = own.drop("rank").unionByName(meet(visits, sum(r[2] for r in cells)))
    return ranked(everywhere).select("query", "rank", "item", "score")
