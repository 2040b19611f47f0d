"""A Merkle manifest of a dataset, and a proof for every row, by octopus multiproofs.

A row's leaf is the hash of its columns. The leaves of each group (say, a
source) form a tree in which up to three neighbours have one parent, and the
groups' roots form another tree of that kind, whose root stands for the whole
dataset. Whoever knows the root can check a row with its proof: the hashes of
its neighbours on the way up.

Leaves are dealt into blocks of neighbours. A block finds the least set of nodes
that it can't derive from its own leaves, fetches these once, derives the
interior nodes that its leaves share, and writes out each leaf's own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meridian.llm.ordering import numbered
from meridian.session import work_folder

ARITY = 3
BLOCK_LEVELS = 5  # a block holds 3**5 leaves
REGION_LEVELS = 13  # 3**13 leaves share one copy of the nodes that their blocks fetch
# ``size`` counts the nodes on a node's level, ``leaves`` those of its whole tree.
NODES = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("at", pa.int64()), ("leaves", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
NODE_COLUMNS = "tree string, level int, at long, leaves long, size long, digest string"
WANTED = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("level", pa.int32()), ("at", pa.int64())])
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values in turn: ``-`` for null, else the UTF-8 length, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def _digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def missing_nodes(known: set[int], level: int, size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that lead from the ``known`` ones, of ``size`` on their level, to the root."""
    while size > 1:
        parents = {at // ARITY for at in known}
        for parent in sorted(parents):
            yield from ((level, at) for at in range(parent * ARITY, min(size, (parent + 1) * ARITY)) if at not in known)
        known, level, size = parents, level + 1, -(-size // ARITY)


def shared_paths(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[dict[int, list[tuple[str, str]]], str]:
    """The proof of every leaf, as (text before, text after) on each level, and the root."""
    paths: dict[int, list[tuple[str, str]]] = {at: [] for at in leaves}
    nodes, level, below = leaves, 0, 1
    while size > 1:
        parents, sides = {}, {}
        for parent in {at // ARITY for at in nodes}:
            run = range(parent * ARITY, min(size, (parent + 1) * ARITY))
            digests = [nodes.get(at) or fetched[level, at] for at in run]
            parents[parent] = _digest(digests)
            for i, at in enumerate(run):
                sides[at] = ("".join(digests[:i]), "".join(digests[i + 1 :]))
        for at, path in paths.items():
            path.append(sides[at // below])
        nodes, level, below, size = parents, level + 1, below * ARITY, -(-size // ARITY)
    return paths, next(iter(nodes.values()))


class Forest(NamedTuple):
    """Trees over blocks of leaves."""

    blocks: DataFrame  # tree, block, size, members (at, leaf, row)
    nodes: DataFrame | None  # interior nodes, if any tree has more than one leaf
    roots: DataFrame  # tree, size, root
    block_levels: int
    region_levels: int


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _climb(levels: int):
    """Hashes blocks of neighbours up to ``levels`` levels higher."""

    def run(batches):
        for batch in batches:
            rows = []
            for tree, block, level, size, leaves, digests in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = block * ARITY**levels
                for _ in range(levels):
                    if size == 1:
                        break
                    digests = [_digest(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
                    first, size, level = first // ARITY, -(-size // ARITY), level + 1
                    rows += [(tree, level, first + i, leaves, size, digest) for i, digest in enumerate(digests)]
            yield _table(rows, NODES)

    return run


def grow(leaves: DataFrame, block_levels: int = BLOCK_LEVELS, region_levels: int = REGION_LEVELS) -> Forest:
    """The trees over ``leaves``: ``tree``, ``at`` (from 0), ``size`` (leaves of the tree), ``leaf`` and ``row``, a struct to keep."""
    spark, folder = leaves.sparkSession, work_folder(leaves.sparkSession, "manifest")
    block = F.expr(f"at div {ARITY**block_levels}").alias("block")
    blocks = leaves.groupBy("tree", block, "size").agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "row"))).alias("members"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{folder}/blocks")
    most = blocks.agg(F.max("size")).first()[0] or 0

    roots = blocks.where("size = 1").select("tree", "size", F.col("members")[0].leaf.alias("root"))
    step, top = blocks.select("tree", "block", F.lit(0).alias("level"), "size", F.col("size").alias("leaves"), F.col("members.leaf").alias("digests")), 0
    while ARITY**top < most:
        step.mapInArrow(_climb(block_levels), NODE_COLUMNS).write.parquet(f"{folder}/nodes/top={top}")
        ends = spark.read.schema(NODE_COLUMNS).parquet(f"{folder}/nodes/top={top}")
        top += block_levels
        ends = ends.where((F.col("level") == top) & (F.col("size") > 1)).groupBy("tree", block, "level", "size", "leaves").agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("n"))
        step = ends.select("tree", "block", "level", "size", "leaves", F.col("n.digest").alias("digests"))
    if not top:
        return Forest(blocks, None, roots, block_levels, region_levels)
    nodes = spark.read.schema(NODE_COLUMNS).parquet(f"{folder}/nodes")
    roots = roots.union(nodes.where("size = 1").select("tree", "leaves", "digest"))
    return Forest(blocks, nodes, roots, block_levels, region_levels)


def _fetched(forest: Forest) -> DataFrame:
    """For each block that isn't a whole tree, the nodes that its proofs need and that it can't derive."""
    span, region = ARITY**forest.region_levels, ARITY ** (forest.region_levels - forest.block_levels)

    def find(batches):
        for batch in batches:
            rows = []
            for tree, block, size, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [(tree, block, level, at) for level, at in missing_nodes(set(places), 0, size)]
            yield _table(rows, WANTED)

    wanted = forest.blocks.where(F.col("size") > ARITY**forest.block_levels).select("tree", "block", "size", F.col("members.at").alias("places"))
    wanted = wanted.mapInArrow(find, "tree string, block long, level int, at long").withColumn("region", F.expr(f"block div {region}"))
    # All blocks below a node's neighbours ask for it. Nodes near the root are copied for each region of leaves, so that no copy is asked for too often.
    reach = F.pow(F.lit(ARITY), F.col("level") + 1).cast("long")
    low = F.expr(f"at div {ARITY}") * reach
    regions = F.sequence(F.floor(low / span), F.floor((F.least(low + reach, "leaves") - 1) / span))
    offered = forest.nodes.where((F.col("level") >= forest.block_levels) & (F.col("size") > 1)).select("tree", "level", "at", "digest", F.explode(regions).alias("region"))
    return wanted.join(offered, ["tree", "region", "level", "at"]).groupBy("tree", "block").agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched"))


def prove(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """Each leaf's ``tree``, ``leaf``, ``row``, its tree's ``root`` and its ``path``.

    ``above`` may hold an ``upper`` path for each ``tree`` of some ``size``, which is appended.
    """
    blocks = forest.blocks
    if forest.nodes is None:
        blocks = blocks.withColumn("fetched", F.lit(None).cast("array<struct<level:int,at:long,digest:string>>"))
    else:
        blocks = blocks.join(_fetched(forest), ["tree", "block"], "left")
    if above is None:
        blocks = blocks.withColumn("upper", F.lit(None).cast(PATH))
    else:  # large trees have a copy of their upper path for each region of leaves
        regions = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / ARITY**forest.region_levels))
        region = F.expr(f"block div {ARITY ** (forest.region_levels - forest.block_levels)}")
        blocks = blocks.withColumn("region", region).join(above.select("tree", "upper", F.explode(regions).alias("region")), ["tree", "region"])
    step = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def expand(batches):
        for batch in batches:
            for i in range(len(batch)):  # a block at a time
                tree, size, members, fetched, upper = (c[i] for c in batch.columns)
                places, digests, row = members.values.flatten()
                nodes = {(n["level"], n["at"]): n["digest"] for n in fetched.as_py() or ()}
                paths, root = shared_paths(dict(zip(places.to_pylist(), digests.to_pylist(), strict=True)), nodes, size.as_py())
                beyond = upper.as_py() or []
                steps = pa.array([[{"before": a, "after": b} for a, b in path] + beyond for path in paths.values()], step)
                same = [pa.array([text] * len(paths), pa.string()) for text in (tree.as_py(), root)]
                yield pa.RecordBatch.from_arrays([same[0], digests, row, same[1], steps], names=["tree", "leaf", "row", "root", "path"])

    member = blocks.schema["members"].dataType.elementType
    schema = StructType([blocks.schema["tree"], member["leaf"], member["row"], StructField("root", StringType()), StructField("path", blocks.schema["upper"].dataType)])
    return blocks.select("tree", "size", "members", "fetched", "upper").mapInArrow(expand, schema)


def proofs(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str], block_levels: int = BLOCK_LEVELS, region_levels: int = REGION_LEVELS) -> DataFrame:
    """Per row: the columns to ``keep``, its ``leaf``, its group's ``subroot``, the dataset's ``root`` and its ``path``.

    ``columns`` are hashed into the leaf. Leaves ascend by ``order`` (nulls first)
    within their group, and rows that tie by their leaf; groups ascend bytewise,
    null first. ``path`` holds, from the leaf up to the root, the hashes before and
    after its own node. Equal rows have a leaf each. An empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), leaf_digest([F.col(c) for c in columns]).alias("leaf"), F.struct(*keep).alias("row"))
    forest = grow(numbered(leaves, "tree", ["order", "leaf"]), block_levels, region_levels)
    # The roots of the groups are the leaves of the tree above them.
    groups = forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"), F.struct("tree", "size").alias("row"))
    above = prove(grow(numbered(groups, "tree", ["name"]), block_levels, region_levels))
    path = f"{work_folder(rows.sparkSession, 'manifest')}/groups"
    above.write.parquet(path)
    above = rows.sparkSession.read.schema(above.schema).parquet(path)
    top = above.select("root").first()
    found = prove(forest, above.select("row.tree", "row.size", F.col("path").alias("upper")))
    return found.select("row.*", "leaf", F.col("root").alias("subroot"), F.lit(top and top.root).cast("string").alias("root"), "path")
