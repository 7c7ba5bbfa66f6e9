"""A digest that pins a whole dataset, and a proof for each of its rows.

Rows are the leaves of a hash tree: one tree for each group of rows, and one
over the groups' roots. Up to 16 neighbours of a level make one node of the
next. Whoever has the root can check a single row by its proof, without the
rest of the data.

Proofs are made for up to 4096 neighbouring leaves at once. Such a block lacks
only the nodes beside its way up to the root. It lists those once, fetches
them with one join, works out all nodes between its own leaves and the root,
and reads each leaf's proof off them. So no proof is looked up leaf by leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.operators.ranking import with_position
from harvestpanel.sources.storage import cut_lineage

#: Children of a node as a power of two, and levels that a block spans.
BITS, BLOCK_LEVELS = 4, 3
FANOUT, BLOCK_BITS = 1 << BITS, BITS * BLOCK_LEVELS
#: Names the tree over all groups; the trees of groups are named "" or "=...".
TOP = "*"
#: No tree of 64-bit row numbers is higher than this.
MAX_LEVELS = 64 // BITS
PROOF = "array<struct<before:string,after:string>>"
ADDED = ("subroot", "root", "proof")


def leaf_digest(*values: Column) -> Column:
    """Digest of one row: every value with its length in bytes, or ``-`` for null."""
    parts = [v.cast("string") for v in values]
    told = [F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat(*told), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _width(leaves: str, level: str) -> str:
    """Nodes at ``level`` of a tree with so many leaves."""
    return f"(shiftright({leaves} - 1, {BITS} * ({level})) + 1)"


def _parents(nodes: Sequence[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _block_levels(leaves: list[str], width: int) -> list[list[str]]:
    """The nodes of a block, level by level, in a tree of ``width`` leaves."""
    levels = [leaves]
    while width > 1 and len(levels) <= BLOCK_LEVELS:
        levels.append(_parents(levels[-1]))
        width = (width - 1) // FANOUT + 1
    return levels


def _block_top(key: tuple, block: pa.Table) -> pa.Table:
    leaves, width = block.sort_by("place").column("leaf").to_pylist(), block.column("width")[0].as_py()
    top = _block_levels(leaves, width)[-1]
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "leaves": [width], "node": top})


def _beside(run: list[str]) -> list[tuple[str, str]]:
    """What comes before and after each node of a run."""
    return [("".join(run[:i]), "".join(run[i + 1 :])) for i in range(len(run))]


def _expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """Add to a block's leaves their proofs, from the nodes that the block lacks."""
    block = block.sort_by("place")
    levels = _block_levels(block.column("leaf").to_pylist(), block.column("width")[0].as_py())
    steps, at = [], np.arange(len(block))
    for level, nodes in enumerate(levels[:-1]):
        beside = [b for i in range(0, len(nodes), FANOUT) for b in _beside(nodes[i : i + FANOUT])]
        steps.append((beside, at >> (BITS * level)))
    node, subroot = levels[-1][0], None
    lacking = fetched.select(["top", "level", "place", "own", "node"]).to_pylist()
    lacking.sort(key=lambda r: (r["top"], r["level"], r["place"]))
    for (top, _), run in groupby(lacking, key=lambda r: (r["top"], r["level"])):
        subroot = node if top and subroot is None else subroot
        run = list(run)
        before = "".join(r["node"] for r in run if r["place"] < r["own"])
        after = "".join(r["node"] for r in run if r["place"] > r["own"])
        steps.append(([(before, after)], np.zeros_like(at)))
        node = sha256((before + node + after).encode()).hexdigest()
    told = [b for beside, _ in steps for b in beside]
    starts = np.cumsum([0] + [len(beside) for beside, _ in steps])
    rows = [start + of for start, (_, of) in zip(starts, steps)]
    order = np.stack(rows, 1).ravel() if rows else np.empty(0, np.int64)
    sides = [pa.array([b[side] for b in told], pa.string()).take(pa.array(order)) for side in (0, 1)]
    bounds = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(steps))
    proofs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(sides, ["before", "after"]))
    same = lambda value: pa.array([value] * len(at), pa.string())
    columns = [block.column("rest"), block.column("leaf"), same(subroot or node), same(node), proofs]
    return pa.table(columns, names=["rest", "leaf", *ADDED])


def _grown(nodes: DataFrame) -> DataFrame:
    """All nodes from the given level up: ``tree``, ``level``, ``place``, ``node`` and the level's ``width``."""
    every = nodes
    while not (open_ := nodes.where("width > 1")).isEmpty():
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda c: c["node"])
        up = open_.groupBy("tree", F.shiftright("place", BITS).alias("up")).agg(
            (F.min("level") + 1).alias("level"),
            F.sha2(F.array_join(children, ""), 256).alias("node"),
            (F.shiftright(F.min("width") - 1, BITS) + 1).alias("width"),
        )
        nodes = cut_lineage(up.select("tree", "level", F.col("up").alias("place"), "node", "width"))
        every = every.union(nodes)
    return every


def prove(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add each row's way to the root of the dataset.

    ``leaves`` has a column ``leaf`` (see ``leaf_digest``). Within a ``group``
    rows go by ``order``, then by ``leaf``; groups go by their UTF-8 bytes.
    Nulls come first in both. Adds the group's ``subroot``, the ``root`` of all
    and ``proof``, which ``folded`` takes: for each level, the digests before
    and after the row's own node. A lone row of a lone group is the root, with
    an empty proof. An empty table has no root and no rows. Equal rows are
    leaves of their own.
    """
    rows = leaves.drop(*ADDED)
    rest = F.struct(*[c for c in rows.columns if c != "leaf"]).alias("rest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    slim = rows.select(rest, "leaf", tree, F.col(order).alias("by"), F.lit(0).alias("all"))
    placed = with_position(slim, "all", [F.col("tree"), F.col("by").asc_nulls_first(), F.col("leaf")], "nth")
    trees = placed.groupBy("tree").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("width"))
    trees = with_position(trees.withColumn("all", F.lit(0)), "all", [F.col("tree")], "rank", total="trees")
    trees = cut_lineage(trees.select("tree", "first", "width", F.expr("rank - 1").alias("rank"), "trees"))
    placed = placed.join(trees.select("tree", "first", "width"), "tree").select(
        "tree", "rest", "leaf", "width", F.expr("nth - first").alias("place"),
        F.expr(f"shiftright(nth - first, {BLOCK_BITS})").alias("block"),
    )

    slots = placed.select("tree", "block", "place", "width", "leaf").groupBy("tree", "block")
    blocks = cut_lineage(slots.applyInArrow(_block_top, "tree string, place long, leaves long, node string"))
    width = F.expr(_width("leaves", str(BLOCK_LEVELS))).alias("width")
    nodes = _grown(blocks.select("tree", F.lit(BLOCK_LEVELS).alias("level"), "place", "node", width))
    subroots = nodes.where("width = 1").join(trees.select("tree", "rank", "trees"), "tree")
    top = _grown(
        cut_lineage(subroots.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("rank").alias("place"),
                                    "node", F.col("trees").alias("width")))
    )

    # Each block's own nodes on the way up, then the places beside them.
    way = F.expr(f"""filter(concat(
        transform(sequence({BLOCK_LEVELS}, {MAX_LEVELS - 1}), l -> struct(tree AS at, l AS level,
            shiftright(place, {BITS} * (l - {BLOCK_LEVELS})) AS own, {_width("leaves", "l")} AS width)),
        transform(sequence(0, {MAX_LEVELS - 1}), l -> struct('{TOP}' AS at, l AS level,
            shiftright(rank, {BITS} * l) AS own, {_width("trees", "l")} AS width))), n -> n.width > 1)""")
    own = blocks.join(trees.select("tree", "rank", "trees"), "tree").select(
        F.col("tree").alias("of"), F.col("place").alias("block"), F.inline(way)
    )
    run = f"sequence(own - own % {FANOUT}, least(own - own % {FANOUT} + {FANOUT - 1}, width - 1))"
    lacking = own.select("of", "block", F.col("at").alias("tree"), "level", "own", F.explode(F.expr(run)).alias("place"))
    fetched = lacking.where("place <> own").join(nodes.union(top).drop("width"), ["tree", "level", "place"]).select(
        F.col("of").alias("tree"), "block", (F.col("tree") == TOP).alias("top"), "level", "place", "own", "node"
    )
    out = f"rest {slim.schema['rest'].dataType.simpleString()}, leaf string, subroot string, root string, proof {PROOF}"
    proven = placed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, out)
    return proven.select(*["leaf" if c == "leaf" else F.col("rest")[c].alias(c) for c in rows.columns], *ADDED)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, and a trial: altered texts must not lead to the root.

    The trial lower-cases the letters A to Z of about a fifth of the texts;
    ``verified`` is false where that changed anything.
    """
    docs = T.read(spark, data_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*columns, F.col("text")).alias("leaf"),
        F.when(tried, leaf_digest(*columns, lowered)).alias("altered"),
    )
    proven = prove(leaves).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
