"""Merkle manifests of a table: one digest for all rows, and a proof for every row.

Rows are leaves.  Each group's leaves, in key order, form a binary hash tree; the roots of
all groups, in group order, form another tree above them.  A node is the digest of its
children's digests, one after another; where the last node of a level has no neighbour, its
parent is the digest of that node alone.  Digests are lower-case hex SHA-256.

Trees are handled in blocks of neighbouring nodes, so a group of any size spreads over
the cluster.  Within a block, nodes are processed forward in time: a priority queue ordered by
node label (level, place) delivers digests to their parents.  The blocks' roots are the nodes
of the next, far smaller table, until one node is left.  A sweep in reversed label order then
hands every node the steps from its parent to the root, down to the leaves.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.sources.tables import stored


BLOCK_LEVELS = 12  # a block holds 2 ** 12 nodes

Label = tuple[int, int]


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values; each is written as its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_upwards(leaves: list[str], levels: int | None = None) -> list[tuple[Label, str]]:
    """All nodes above ``leaves``, and these, in the order of their labels; the last is the root.

    Stops after so many ``levels``, or at a single node.
    """
    queue = [((0, place), leaf) for place, leaf in enumerate(leaves)]  # sorted, so already a heap
    done = []
    while True:
        (level, place), first = heapq.heappop(queue)
        done.append(((level, place), first))
        if level == levels or levels is None and place == 0 and not queue:
            return done
        children = [first]
        if queue and queue[0][0] == (level, place + 1):
            done.append(heapq.heappop(queue))
            children.append(done[-1][1])
        heapq.heappush(queue, ((level + 1, place // 2), digest(*children)))


def steps_downwards(nodes: list[tuple[Label, str]], above: list[str]) -> list[list[str]]:
    """For each leaf of ``hash_upwards``, the steps to the root of the block and on to the top.

    A step is the neighbour's digest behind ``<`` or ``>``, the side it stands on, or an
    empty text for a node without a neighbour.
    """
    digests = dict(nodes)
    steps = {nodes[-1][0]: above}
    for (level, place), _ in reversed(nodes[:-1]):
        neighbour = digests.get((level, place ^ 1))
        step = "" if neighbour is None else "<>"[place % 2 == 0] + neighbour
        steps[level, place] = [step, *steps[level + 1, place // 2]]
    leaves = sum(level == 0 for (level, _), _ in nodes)
    return [steps[0, place] for place in range(leaves)]


def _block_nodes(block: pa.Table, levels: int) -> list[tuple[Label, str]]:
    # The blocks of a tree that has several all rise by the same number of levels.
    return hash_upwards(block["digest"].to_pylist(), levels if block["size"][0].as_py() > 1 << levels else None)


def _block_root(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("place")
    return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() >> levels],
                     "size": [(block["size"][0].as_py() - 1 >> levels) + 1], "digest": [_block_nodes(block, levels)[-1][1]]})


def _block_steps(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("place")
    nodes = _block_nodes(block, levels)
    block = block.drop_columns(["size"])
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array(above[name].to_pylist() * len(block), pa.string()))
    return block.append_column("steps", pa.array(steps_downwards(nodes, above["steps"][0].as_py()), pa.list_(pa.string())))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree by ``order``, and the tree's ``size``.

    Rows are sorted over all partitions; a place is the number of the tree's rows in
    earlier partitions and before the row in its own.
    """
    ranged = (nodes.withColumn("row", F.monotonically_increasing_id())  # splits a key with very many equal rows
              .repartitionByRange("tree", *order, "row").sortWithinPartitions("tree", *order, "row")
              .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    ranged = stored(ranged, "manifest")
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return (ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("part", "row", "shift"))


def _key(place: Column) -> Column:
    return F.concat(place.cast("string"), F.col("tree")).alias("block")  # a tree's name is empty or starts with "="


def _levels_up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of those, up to one node per tree."""
    tables = [nodes]
    root = lambda block: _block_root(block, levels)
    while True:
        blocks = nodes.select("tree", "place", "size", "digest").groupBy(_key(F.shiftright("place", levels)))
        nodes = stored(blocks.applyInArrow(root, "tree string, place long, size long, digest string"), "manifest")
        tables.append(nodes)
        if not nodes.where("size > 1").take(1):
            return tables


def _steps_down(tables: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest table's nodes with the steps to the top, given those of the trees' roots."""
    steps = lambda block, above: _block_steps(block, above, levels)
    for nodes in reversed(tables[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "size")
        above = (nodes.groupBy(_key(F.shiftright("place", levels)))
                 .cogroup(above.select("tree", "place", "subroot", "root", "steps").groupBy(_key(F.col("place"))))
                 .applyInArrow(steps, f"{schema}, subroot string, root string, steps array<string>"))
    return above


def build_manifest(rows: DataFrame, leaf: str, key: str, group: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot`` (their group's digest), ``root`` (that of the table) and ``steps``, each row's proof.

    ``leaf`` names the column of the rows' digests.  Groups are ordered by their text, null
    first, and rows by ``key``, null first, then by digest.  Equal rows are leaves of their
    own.  All columns of ``rows`` are kept, except that earlier ones named ``subroot``,
    ``root`` or ``steps`` are replaced; keep texts out of ``rows``, as they would be moved
    with it.  A table without rows has no manifest.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(leaf).alias("digest"), F.col(key).alias("key"), F.struct(*kept).alias("kept"))
    groups = _levels_up(_placed(stored(leaves, "manifest"), ["key", "digest"]), block_levels)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = _levels_up(_placed(subroots, ["group"]), block_levels)
    root = top[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                          F.array().cast("array<string>").alias("steps"))
    above = _steps_down(top, root, block_levels).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"),
                                          F.col("digest").alias("subroot"), "root", "steps")
    return _steps_down(groups, above, block_levels).select("kept.*", "subroot", "root", "steps")


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its proof; it differs from the manifest's if the row has changed."""
    def parent(node: Column, step: Column) -> Column:
        neighbour = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(neighbour, node)).otherwise(F.concat(node, neighbour)), 256)
    return F.aggregate(steps, leaf, parent)


def proof_digest(steps: Column) -> Column:
    """Digest of the neighbours' digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), ""), 256)
