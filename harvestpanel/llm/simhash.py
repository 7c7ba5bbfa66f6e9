"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit for each of 64 majority votes among the
hashes of its word shingles. Fingerprints link when few bits differ. They are
cut into three segments: if at most ``max_bits`` differ in all, then one
segment differs by no more than its own small radius. So each fingerprint is
filed under its three segments, looks into the tables at every value within
that radius, and whatever meets there has its whole distance checked.

Fingerprints are made distinct first, links are merged where they are found,
and a table entry with very many fingerprints is split over several tasks, so
groups of copies of any size never expand into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.llm.components import components, merge_links
from harvestpanel.sources.storage import cut_lineage

#: Width of the three segments, and where each begins.
WIDTHS = (20, 22, 22)
STARTS = (0, 20, 42)
#: Fingerprints under one table entry that one task compares with the others there.
ENTRY_SPLIT = 20_000
_PAIRS_AT_ONCE = 2_000_000


def fingerprints_of(texts: pa.Array, shingle: int, seed: int) -> np.ndarray:
    words, bounds = T.word_array(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    filled = counts > 0
    out = np.zeros(len(texts), np.uint64)
    if not filled.any():
        return out
    row = np.repeat(np.arange(len(texts)), counts)
    begin = np.cumsum(counts) - counts
    first = np.arange(len(row)) - begin[row] + bounds[:-1][row]
    last = np.minimum(first + shingle, bounds[1:][row]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(row)
    )
    # Eight votes lie in the bytes of one integer, so up to 255 hashes add up without a carry.
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.uint64)
    runs = -(-counts[filled] // 255)
    run = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    sums = np.add.reduceat(bits, np.repeat(begin[filled], runs) + 255 * run, axis=0)
    votes = np.add.reduceat(sums.view(np.uint8).astype(np.int32), np.cumsum(runs) - runs, axis=0)
    majority = votes * 2 > counts[filled, None]
    out[filled] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def with_fingerprint(docs: DataFrame, shingle: int = 4, seed: int = 42, keep_text: bool = False) -> DataFrame:
    """Add ``fingerprint`` (long) of the words of ``text``, and leave the text out unless asked.

    Shingles are ``shingle`` words in a row, or all words of a shorter text.
    A null text and one without words have fingerprint 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.pieces(batches, max_bytes=2 << 20):
            found = fingerprints_of(batch.column("text"), shingle, seed).view(np.int64)
            yield T.with_columns(batch, None if keep_text else "text", fingerprint=pa.array(found))

    rows = docs.drop("fingerprint")
    fields = [f"`{n}` {t}" for n, t in rows.dtypes if keep_text or n != "text"]
    return rows.mapInArrow(scan, ", ".join([*fields, "fingerprint long"]))


def radii(max_bits: int) -> list[int]:
    """Radius of each segment's table: any pair within ``max_bits`` is within one of them.

    If segment i differs by more than its radius r_i everywhere, at least the
    sum of (r_i + 1) bits differ, and that is ``max_bits`` + 1.
    """
    spare = max_bits + 1 - len(WIDTHS)
    return [spare // 3, (spare + 1) // 3, (spare + 2) // 3] if spare >= 0 else [0] * len(WIDTHS)


def _entries(max_bits: int, own: bool):
    """File fingerprints under their own segments, or else under all values near them."""
    tables = []
    for k, (start, width, radius) in enumerate(zip(STARTS, WIDTHS, radii(max_bits))):
        flips = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]
        tables.append((k, start, width, np.array(flips[:1] if own else flips, np.uint64)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k, start, width, flips in tables:
                value = (prints >> np.uint64(start)) & np.uint64((1 << width) - 1)
                for flip in flips:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(((value ^ flip) | np.uint64(k << 32)).view(np.int64)),
                            pa.array(prints.view(np.int64)),
                            pa.array(np.full(len(prints), flip == 0)),
                        ],
                        ["entry", "fingerprint", "own"],
                    )

    return file


def _matches(entry: np.ndarray, prints: np.ndarray, own: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links between the fingerprints filed under an entry and all that look there; rows are sorted by entry."""
    cuts = np.flatnonzero(np.diff(entry)) + 1
    starts, ends = np.concatenate(([0], cuts)), np.append(cuts, len(entry))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    home = np.flatnonzero(own & ((ends - starts)[group] > 1))
    sizes = (ends - starts)[group[home]]
    upto = np.cumsum(sizes)
    at = 0
    while at < len(home):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _PAIRS_AT_ONCE, side="right")))
        n = sizes[at:stop]
        left = np.repeat(home[at:stop], n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[home[at:stop]]], n)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        a, b = prints[left[near]], prints[right[near]]
        yield merge_links(a[a != b].view(np.int64), b[a != b].view(np.int64))
        at = stop


def near_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints with at most ``max_bits`` differing bits.

    Takes distinct fingerprints. A dense group comes back as a few stars, not
    as all of its pairs.
    """
    look = "entry long, fingerprint long, own boolean"
    filed = prints.mapInArrow(_entries(max_bits, False), look)
    full = prints.mapInArrow(_entries(max_bits, True), look).groupBy("entry").count().where(f"count > {ENTRY_SPLIT}")
    part = F.lit(0)
    if not full.isEmpty():
        # Each task takes some of the fingerprints filed there, and all that look there.
        filed = filed.join(full, "entry", "left").withColumn(
            "parts", F.coalesce(F.ceil(F.col("count") / ENTRY_SPLIT), F.lit(1)).cast("int")
        )
        filed = filed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts")) == F.col("part")
        filed = filed.withColumn("own", F.col("own") & mine)
        part = F.col("part")
    filed = filed.select((F.col("entry") + F.shiftleft(part.cast("long"), 34)).alias("entry"), "fingerprint", "own")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now)]
            if not len(now[0]):
                continue
            cut = int(np.searchsorted(now[0], now[0][-1]))  # the last entry may go on in the next batch
            rest = [c[cut:] for c in now]
            yield from links(*[c[:cut] for c in now])
        if rest is not None:
            yield from links(*rest)

    def links(entry, prints, own):
        if len(entry):
            for a, b in _matches(entry, prints.view(np.uint64), own, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return filed.repartition("entry").sortWithinPartitions("entry").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Add ``fingerprint`` and ``group`` to documents, and leave their text out.

    A group is all that chains of near fingerprints connect; its name is its
    smallest fingerprint, as a signed number. Documents without words share
    fingerprint 0 and so a group; repeated documents each keep their row.
    """
    marked = cut_lineage(with_fingerprint(docs.drop("group"), shingle))
    roots = components(near_fingerprints(marked.select("fingerprint").distinct(), max_bits))
    named = marked.join(roots.select(F.col("node").alias("fingerprint"), F.col("root").alias("__root")), "fingerprint", "left")
    return named.withColumn("group", F.coalesce("__root", "fingerprint")).drop("__root")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Documents that are like no other stay as they are. Of several rows with
    that id one is kept; a null id comes first only where all are null.
    """
    keys = ["__id", "__digest"]
    marked = docs.withColumns({"__id": F.col("doc_id"), "__digest": F.xxhash64("text")})
    groups = near_duplicates(marked.select(*keys, "text"), shingle, max_bits)
    # A null id counts as the largest. Equal rows share their keys.
    row = F.struct(F.col("__id").isNull().alias("n"), *keys)
    chosen = groups.groupBy("group", *keys).count().groupBy("group").agg(F.min_by(F.struct(*keys, "count"), row).alias("k"))
    chosen = cut_lineage(chosen.select(*[F.col(f"k.{c}").alias(f"{c}_") for c in (*keys, "count")]))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in keys]
    kept = marked.join(chosen.where("count_ = 1"), same, "left_semi")
    repeated = chosen.where("count_ > 1")
    if not repeated.isEmpty():
        kept = kept.union(marked.join(repeated, same, "left_semi").dropDuplicates(keys))
    return kept.select(*docs.columns)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint over 4-word shingles, and the smallest document within reach at 4 bits a step."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text")
    prints = near_duplicates(docs)
    # Stored first, so that Spark can split a group that holds most documents.
    first = cut_lineage(prints.groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return prints.join(first, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
