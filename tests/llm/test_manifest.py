"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scholarlake.llm import manifest

SCHEMA = "id long, lang string, text string, root string, place int"  # root and place: names that the operator uses itself


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the digests before and after it on its way up."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            after = nodes[i + 1] if i + 1 < len(nodes) else ""
            steps[k].append((nodes[i - 1], "") if i % 2 else ("", after))
            at[k] = i // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r[0] is not None, r[0] or 0, leaf_of(r[0], r[2])) for r in groups[g]) for g in order]
    trees = [tree([leaf for *_, leaf in rows]) for rows in members]
    root, top = tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, digest(*[a + b for a, b in steps + above]))
                  for rows, (subroot, all_steps), above in zip(members, trees, top)
                  for (*_, leaf), steps in zip(rows, all_steps))


def proven(spark, rows: list[tuple], levels: int) -> list[tuple]:
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text")))
    built = manifest.build_manifest(leaves, "leaf", "id", "lang", levels).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("steps")))
    assert built.where("folded <> root").count() == 0
    assert built.where(manifest.folded_root(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).count() == 0
    return sorted(map(tuple, built.select("leaf", "subroot", "root", manifest.proof_digest(F.col("steps"))).collect()))


@pytest.mark.parametrize("levels", [2, 12])
def test_trees_of_any_size(spark, levels):
    # Groups of 1 to 21 rows, of no name and an empty one; repeated rows, null keys and texts.
    sizes = {"en": 21, "de": 16, "fr": 5, None: 4, "": 1, "é": 3}
    rows = [(k, lang, f"text {k}", "x", 1) for lang, size in sizes.items() for k in range(size)]
    rows += [(3, "fr", "text 3", "x", 1)] * 5 + [(None, "fr", "no key", "x", 1), (7, "fr", None, None, None), (8, "fr", "", "x", 1)]
    assert proven(spark, rows, levels) == expected(rows)


def test_one_row_and_none(spark):
    row = (1, None, "alone", "x", 1)
    assert proven(spark, [row], 12) == expected([row]) == [(leaf_of(1, "alone"),) * 3 + (digest(),)]
    assert proven(spark, [], 12) == []
