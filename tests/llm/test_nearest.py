"""Exact nearest vectors against sorting all products."""

from __future__ import annotations

import math
import random

from scholarlake.llm import nearest

SCHEMA = "id long, vector array<double>, row string"  # row: a name the operator uses itself


def expected(rows: list[tuple], asked: list[tuple], k: int) -> list[tuple]:
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    found = []
    for key, query, _ in asked:
        if key is not None and usable(query):
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), other) for other, v, _ in rows
                            if other is not None and other != key and usable(v))
            found += [(key, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows: list[tuple], k: int) -> list[tuple]:
    index = nearest.build_index(spark.createDataFrame(rows, SCHEMA).repartition(3), "id", "vector")
    return sorted(map(tuple, nearest.nearest_vectors(index, index.where("key % 5 = 0"), k).collect()))


def test_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_ROWS", 150)  # several groups on both sides
    monkeypatch.setattr(nearest, "QUERY_ROWS", 50)
    rng = random.Random(8)
    centres = [[rng.randint(-200, 200) for _ in range(6)] for _ in range(5)]
    rows = [(k, [float(x + rng.randint(-3, 3)) for x in rng.choice(centres)], "x") for k in range(600)]
    # Equal vectors, repeated rows, missing ids and values, short and empty vectors.
    rows += [(k, [100.0] * 6, None) for k in range(600, 900)] + rows[:7] + [(None, [1e3] * 6, "x")]
    rows += [(900, None, "x"), (905, [1.0, None], "x"), (910, [math.nan], "x"), (915, [math.inf], "x"), (920, [], "x"), (925, [7.0, 1.0], "x")]
    assert search(spark, rows, 5) == expected(rows, [r for r in rows if r[0] is not None and r[0] % 5 == 0], 5)


def test_large_numbers_few_rows_and_none(spark):
    rows = [(0, [2.0**30 + 1, 3.0], "x"), (5, [2.0**31 + 1, 1.0], "x"), (6, [-(2.0**31) - 3, 7.0], "x")]
    assert search(spark, rows, 5) == expected(rows, rows[:2], 5)
    assert search(spark, rows[:1], 5) == search(spark, [], 5) == []


def test_far_tiles_are_passed_over():
    # Two far clusters: the bounds of the other one lie below any product found in the own one.
    import numpy as np
    import pyarrow as pa

    pivots = np.array([[1000.0, 0], [0, 1000.0]])
    points = np.array([[1000.0, k] for k in range(200)] + [[k, 1000.0] for k in range(200)])
    table = pa.table({"row": range(400), "key": range(400), "vector": points.tolist(), "pivots": nearest.distances(points, pivots).tolist()})
    tiles = nearest.Tiles(table, 2)
    bounds = tiles.bounds(points[:1], nearest.distances(points[:1], pivots))[0]
    products = [(points[members] @ points[0]).max() for members in tiles.members]
    assert (bounds >= products).all() and bounds.min() < 900_000 < max(products)
