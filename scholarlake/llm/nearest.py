"""Exact search for the vectors with the greatest inner products, by elimination with pivots.

The index holds every vector with its distances to some pivots.  By the triangle inequality,
query and vector are at least |distance to pivot of the one - that of the other| apart, so the
greatest such difference over all pivots bounds their distance from below and, with their
lengths, their inner product from above.  Vectors are evaluated in the order of these bounds,
until no bound reaches the query's k-th best product any more.

Queries and vectors are dealt into groups of bounded size, and each pair of groups is one
task: the work grows with queries times vectors, the memory of a task does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.ranking import top_k_per_group
from scholarlake.sources.tables import stored

PIVOTS = 16
PIVOT_SAMPLE = 512  # rows from which the pivots are chosen
GROUP_ROWS = 1 << 13
QUERY_ROWS = 1 << 14
TILE_ROWS = 128
CHUNK_ROWS = 512
EXACT = 2.0**53  # doubles hold every whole number up to here


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """List values as rows, filled up with zeros to the longest or to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other: each is the one farthest from those before."""
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def build_index(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Every usable row's ``key`` and ``vector`` (whole numbers as doubles), its number ``row`` and its ``pivots`` distances.

    Vectors that are null or hold a null or a number that is not finite are left out.
    Pivots are chosen from PIVOT_SAMPLE rows; they affect the speed only, never the result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as greater than infinity
    rows = vectors.where(finite).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    sample = rows.orderBy(F.xxhash64("key"), "vector").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"]
    pivots = choose_pivots(matrix(sample), PIVOTS) if len(sample) else np.zeros((1, 0))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), pivots.shape[1])
            centres = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
            found = pa.array(list(distances(points, centres)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["key", "vector", "pivots"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, vector array<double>, pivots array<double>"
    return stored(rows.mapInArrow(measured, schema).withColumn("row", F.monotonically_increasing_id()), "nearest")


class Tiles:
    """Vectors of one group in tiles of neighbours, each with its range of distances to every pivot."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("key")
        self.keys = table["key"].to_numpy()
        self.vectors = matrix(table["vector"], width)
        reach = matrix(table["pivots"])
        order = np.lexsort((reach.min(1), reach.argmin(1)))
        self.members = np.split(order, range(TILE_ROWS, len(order), TILE_ROWS))
        self.low = np.array([reach[m].min(0) for m in self.members])
        self.high = np.array([reach[m].max(0) for m in self.members])
        self.squares = np.array([(self.vectors[m]**2).sum(1).max() for m in self.members])

    def bounds(self, queries: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For each query and tile, a number that no inner product of theirs exceeds."""
        apart = np.zeros((len(queries), len(self.members)))
        for low, high, own in zip(self.low.T, self.high.T, reach.T):
            apart = np.maximum(apart, np.maximum(low - own[:, None], own[:, None] - high))
        bound = ((queries**2).sum(1)[:, None] + self.squares - apart**2) / 2
        return bound + 1 + np.abs(bound) * 1e-9  # more than distances can be off by rounding


def best_of_group(queries: pa.Table, group: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a group for each query; of equal products, those with smaller keys.

    Product and place in key order are one number, so equal products need no care.
    """
    width = max(pc.max(pc.list_value_length(table["vector"])).as_py() for table in (queries, group))
    tiles = Tiles(group, width)
    keys, points = queries["key"].to_numpy(), matrix(queries["vector"], width)
    reach, size = matrix(queries["pivots"]), len(tiles.keys)
    vectors = tiles.vectors
    if np.sqrt((points**2).sum(1).max() * (vectors**2).sum(1).max()) * size * 2 >= EXACT:
        points, vectors = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (points, vectors))
    found = []
    for start in range(0, len(keys), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        bounds = tiles.bounds(points[chunk].astype(float), reach[chunk])
        best = np.full((len(bounds), k), -np.inf, points.dtype)
        for tile in np.argsort(-bounds.max(0)):
            least = best[:, 0]
            still = np.flatnonzero((bounds[:, tile] + 1) * size > least)
            if not len(still):
                if (bounds.max(0)[tile] + 1) * size < least.min():
                    break
                continue
            members = tiles.members[tile]
            ranked = points[chunk][still] @ vectors[members].T * size + (size - 1 - members)
            ranked[keys[chunk][still][:, None] == tiles.keys[members]] = -np.inf
            better = (ranked > least[still][:, None]).any(1)
            best[still[better]] = np.sort(np.hstack([best[still[better]], ranked[better]]), 1)[:, -k:]
        query, column = np.nonzero(best > -np.inf)
        ranked = best[query, column]
        place = (size - 1 - ranked % size).astype(np.int64)
        found.append(pa.table({"row": queries["row"].take(pa.array(query + start)), "query": pa.array(keys[query + start]),
                               "key": pa.array(tiles.keys[place]), "score": pa.array((ranked // size).astype(np.int64))}))
    return pa.concat_tables(found)


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``index`` with the greatest inner products for each row of ``queries``, itself rows of an index.

    Columns: query (its key), rank from 1, key, score.  Ties go to smaller keys.  Rows with
    the query's own key are never returned; rows without a key are not used.  Repeated rows
    each count.  Shorter vectors are filled up with zeros.  Products beyond 64 bits are an error.
    """
    index, queries = index.where("key is not null"), queries.where("key is not null")
    groups, asked = (max(1, -(-rows.count() // most)) for rows, most in ((index, GROUP_ROWS), (queries, QUERY_ROWS)))
    part = lambda count: F.pmod(F.xxhash64("row"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # One task for each pair of groups; its number is that of the vectors' group times ``asked`` plus that of the queries'.
    vectors = index.select("*", every(asked).alias("other")).withColumn("task", part(groups) * asked + F.col("other")).drop("other")
    queries = queries.select("*", every(groups).alias("other")).withColumn("task", F.col("other") * asked + part(asked)).drop("other")
    kind = index.schema["key"].dataType.simpleString()

    def best(queries: pa.Table, group: pa.Table) -> pa.Table:
        if len(queries) and len(group):
            return best_of_group(queries, group, k)
        return pa.table({"row": pa.array([], pa.int64()), "query": queries["key"][:0], "key": group["key"][:0], "score": pa.array([], pa.int64())})

    found = queries.groupBy("task").cogroup(vectors.groupBy("task")).applyInArrow(best, f"row long, query {kind}, key {kind}, score long")
    return top_k_per_group(found, ["row"], [F.desc("score"), F.asc("key")], k).select("query", "rank", "key", "score")
