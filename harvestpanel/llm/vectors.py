"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are compared within their label. The top of the tree is a set of
pivots that all tasks share; every vector goes to its nearest one. Cells that
hold more than one task should take are split into parts. Two parts meet in a
task unless their pivots are further apart than their covering radii and the
threshold allow.

Inside a task each part has nested levels of centres whose radii halve. Both
trees are walked down together, a level at a time: a pair of nodes is dropped
when no two of their vectors can be near enough, and taken as a whole when
all must be. Only what is left at the bottom is compared vector by vector.
Links are counted and merged on the spot, so no list of pairs leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.llm.components import components, merge_links
from harvestpanel.sources.storage import cut_lineage

PART = 2048  # distinct vectors of a part
MAX_PIVOTS = 1024
LEVELS = (1.0, 0.5, 0.25)  # radii between the root and the single vectors
_SLACK = 1e-6
ADDED = ("n_links", "component_id", "kept")


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1, in double precision; null where that can't be."""
    for batch in batches:
        out = []
        for vector in batch.column("embedding").to_pylist():
            x = np.array([np.nan if v is None else v for v in vector or ()], np.float64)
            top = abs(x).max(initial=0.0)
            x = x / top if 0 < top < np.inf else None
            out.append(None if x is None else (x / np.linalg.norm(x)).tobytes())
        yield T.with_columns(batch, "embedding", unit=pa.array(out, pa.binary()))


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = units.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Level(NamedTuple):
    centres: np.ndarray  # a vector of each node
    parent: np.ndarray  # its node in the level above
    radius: np.ndarray  # distance to the furthest vector below it
    node: np.ndarray  # for each vector, the node it is below


def cover_tree(x: np.ndarray) -> list[Level]:
    """Nested levels from one root down to single vectors. A node's centre is a centre in all levels below."""
    n = len(x)
    zero = np.zeros(n, np.int64)
    levels = [Level(zero[:1], zero[:1], _distance(x[:1], x).max(1), zero)]
    for radius in LEVELS:
        above = levels[-1]
        node, centres, parent = np.full(n, -1), [], []
        order = np.argsort(above.node, kind="stable")
        cuts = np.searchsorted(above.node[order], np.arange(len(above.centres) + 1))
        for up, (a, b) in enumerate(zip(cuts, cuts[1:])):
            left, centre = order[a:b], above.centres[up]
            while len(left):
                near = _distance(x[centre][None], x[left])[0] <= radius
                near |= left == centre
                node[left[near]] = len(centres)
                centres.append(centre)
                parent.append(up)
                left = left[~near]
                centre = left[0] if len(left) else 0
        centres = np.array(centres)
        reach = np.zeros(len(centres))
        np.maximum.at(reach, node, np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x, x[centres[node]]), 0)))
        levels.append(Level(centres, np.array(parent), reach, node))
    return [*levels, Level(np.arange(n), levels[-1].node, np.zeros(n), np.arange(n))]


def near_pairs(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, cosine: float) -> tuple:
    """For vectors that stand for ``n_x`` and ``n_y`` copies: how many vectors on the other
    side each one links with, and links (places in x, places in y) that connect the same
    vectors as all pairs do."""
    limit = np.sqrt(2 - 2 * cosine)
    links_x, links_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    open_ = np.ones((1, 1), bool)
    trees = list(zip(cover_tree(x), cover_tree(y)))
    for depth, (a, b) in enumerate(trees):
        open_ = open_[a.parent][:, b.parent]
        if depth == len(trees) - 1:
            rows, columns = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
            met = np.zeros_like(open_)
            met[np.ix_(rows, columns)] = x[rows] @ y[columns].T >= cosine
            met &= open_
        else:
            apart = _distance(x[a.centres], y[b.centres])
            reach = a.radius[:, None] + b.radius[None]
            open_ &= apart <= limit + reach + _SLACK
            met = open_ & (apart + reach <= limit - _SLACK)
            open_ &= ~met
        if met.any():
            links_x += (met @ np.bincount(b.node, n_y, len(b.centres)))[a.node].astype(np.int64)
            links_y += (met.T @ np.bincount(a.node, n_x, len(a.centres)))[b.node].astype(np.int64)
            i, j = np.nonzero(met)
            ends.append((a.centres[i], b.centres[j]))
            # Whatever is below a node taken whole links with the other node's centre.
            below = np.flatnonzero(met.any(1)[a.node])
            ends.append((below, b.centres[met.argmax(1)[a.node[below]]]))
            below = np.flatnonzero(met.any(0)[b.node])
            ends.append((a.centres[met.argmax(0)[b.node[below]]], below))
    none = np.empty(0, np.int64)
    return links_x, links_y, *(np.concatenate([none, *(e[k] for e in ends)]) for k in (0, 1))


def _meet(cosine: float):
    def meet(table: pa.Table) -> pa.Table:
        first = np.array(table.column("first"))
        sides = [table.filter(pa.array(first)), table.filter(pa.array(~first))]
        if not len(sides[1]):
            sides[1] = sides[0]
        x, y = (_matrix(s.column("unit")) for s in sides)
        ids = [s.column("vector").to_numpy() for s in sides]
        copies = [s.column("copies").to_numpy() for s in sides]
        links_x, links_y, a, b = near_pairs(x, y, *copies, cosine)
        nodes, links = (ids[0], links_x) if sides[0] is sides[1] else (np.concatenate(ids), np.concatenate((links_x, links_y)))
        moved, root = merge_links(ids[0][a], ids[1][b])
        roots = dict(zip(moved.tolist(), root.tolist()))
        return pa.table({"vector": nodes, "links": links, "root": pa.array([roots.get(n, n) for n in nodes.tolist()], pa.int64())})

    return meet


def _place(pivots: np.ndarray):
    """Send vectors to their nearest pivot of the same dimension."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = [], []
            for unit in batch.column("unit").to_pylist():
                x = np.frombuffer(unit, np.float64)
                far = _distance(x[None], pivots)[0] if len(x) == pivots.shape[1] else np.zeros(1)
                cells.append(int(far.argmin()))
                away.append(float(far.min()))
            yield T.with_columns(batch, cell=pa.array(cells, pa.int32()), away=pa.array(away))

    return place


def _within_reach(pivots: np.ndarray, cosine: float):
    limit = np.sqrt(2 - 2 * cosine) + _SLACK

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, r, s = (batch.column(c).to_numpy() for c in ("cell", "cell2", "radius", "radius2"))
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", pivots[a], pivots[b]), 0))
            yield batch.filter(pa.array((a == b) | (apart <= r + s + limit)))

    return keep


def link_vectors(vectors: DataFrame, cosine: float = 0.93, part: int = PART) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id``, ``embedding`` and ``label``.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. ``component_id`` is the smallest ``vec_id`` in reach, and
    ``kept`` marks that row. A null label or vector, a vector of zeros and one
    with a null or non-finite component link with nothing; so do vectors of
    different dimension. The embedding is left out.
    """
    rows = vectors.drop(*ADDED).withColumn(
        "space", F.concat_ws(":", F.when(F.col("label").isNotNull(), F.size("embedding")), F.col("label").cast("string"))
    )
    rest = F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c not in ("embedding", "space")]).alias("rest")
    rows = rows.select(rest, "space", "embedding").mapInArrow(
        _unit, f"rest {rows.select(rest).schema['rest'].dataType.simpleString()}, space string, unit binary"
    )
    usable = F.col("unit").isNotNull() & F.col("rest.label").isNotNull()
    rows = cut_lineage(rows.withColumn("vector", F.when(usable, F.xxhash64("space", "unit"))))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.first("space").alias("space"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")
    )
    most = distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    wanted = min(max(1, -(-most // part)), MAX_PIVOTS)
    top = distinct.orderBy(F.length("unit").desc(), "vector").limit(wanted).select("unit").collect()
    size = len(top[0].unit) if top else 8
    pivots = np.frombuffer(b"".join(r.unit for r in top if len(r.unit) == size) or bytes(8), np.float64).reshape(-1, size // 8)

    placed = distinct.mapInArrow(
        _place(pivots), "vector long, space string, unit binary, copies long, cell int, away double"
    )
    cells = placed.groupBy("space", "cell").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts"))
    placed = placed.join(cells, ["space", "cell"]).withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")))
    placed = cut_lineage(placed.drop("parts"))
    place = ["space", "cell", "part"]
    parts = placed.groupBy(*place).agg(F.max("away").alias("radius"))
    other = parts.select("space", *[F.col(c).alias(c + "2") for c in ("cell", "part", "radius")])
    pairs = parts.join(other, "space").where("struct(cell, part) <= struct(cell2, part2)")
    pairs = pairs.mapInArrow(_within_reach(pivots, cosine), pairs.schema).select(*place, "cell2", "part2")
    key = F.struct("cell", "part", "cell2", "part2").alias("pair")
    data = ["vector", "unit", "copies"]
    first = placed.join(pairs, place).select("space", key, F.lit(True).alias("first"), *data)
    theirs = pairs.where("not (cell = cell2 and part = part2)").select("space", key, "cell2", "part2")
    second = placed.withColumnsRenamed({"cell": "cell2", "part": "part2"}).join(theirs, ["space", "cell2", "part2"])
    met = first.union(second.select("space", "pair", F.lit(False).alias("first"), *data))
    found = met.groupBy("space", "pair").applyInArrow(_meet(cosine), "vector long, links long, root long")
    found = cut_lineage(found)

    roots = components(found.select(F.col("vector").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    out = rows.join(links, "vector", "left").join(roots.withColumnRenamed("node", "vector"), "vector", "left")
    out = out.withColumn("root", F.coalesce("root", "vector"))
    least = out.where("root is not null").groupBy("root").agg(F.min("rest.vec_id").alias("least"))
    out = out.join(least, "root", "left").withColumn("component_id", F.coalesce("least", "rest.vec_id"))
    return out.select(
        "rest.*",
        F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),  # a vector meets itself too
        "component_id",
        (F.col("rest.vec_id") == F.col("component_id")).alias("kept"),
    ).drop("_")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label at cosine 0.93 or more."""
    vectors = T.read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    return link_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
