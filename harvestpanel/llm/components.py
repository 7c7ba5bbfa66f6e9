"""Connected components of links between long ids.

Links found inside one task are merged there (``merge_links``), so a dense
group leaves as a star: one row for each member instead of one for each pair.
The stars of all tasks are then joined up by Spark, alternating two steps
until nothing changes: every node hands its larger neighbours, then its
smaller ones, to the smallest node around it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.sources.storage import cut_lineage


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and the smallest node that the given links connect them to.

    Nodes that are the smallest themselves are left out.
    """
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    ia, ib = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(ia):
        low, high = np.minimum(root[ia], root[ib]), np.maximum(root[ia], root[ib])
        open_ = low != high
        if not open_.any():
            break
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node ``u`` to its smallest one."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    if larger:
        met = links.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        met = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        met = met.union(least.select("u", F.col("m").alias("v")))
    return met.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for links ``a``, ``b``.

    Only nodes other than their root are listed. Nulls and links of a node
    to itself are ignored; repeated links do no harm.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, seen = cut_lineage(links), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = cut_lineage(_to_smallest(_to_smallest(both, larger=True), larger=False))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
