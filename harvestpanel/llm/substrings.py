"""Remove passages that occur more than once in a corpus, to the byte.

Every stretch of ``length`` bytes is a suffix start whose bucket is refined
until it holds equal stretches only, as when a suffix array is built by
bucket-pointer refinement:

1. Buckets of short grams. A gram's identifier is made from the identifiers
   of its two halves, the later half looked up at its own offset, so each
   doubling reuses the one before. All starts whose stretch has the same
   least gram at the same place form one run; runs are bucketed by that gram.
   A gram that occurs once in the corpus settles all starts of its run.
2. Buckets with several runs are refined by the identifier of the run's
   whole bytes. Runs that agree repeat as a whole.
3. Where a bucket holds runs that differ, at the edges of a passage, they are
   cut into pieces of eight starts, counted from the gram. The stretches of a
   piece share a long core; pieces are bucketed by that, and within a bucket
   the seven bytes around the core tell one piece, and then one stretch, from
   another.

Only runs are shuffled, about one for each 75 bytes of text. Buckets are
counted, never gathered, so a passage in a third of all texts is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.sources.storage import cut_lineage

GRAM = 50
PIECE = 8  # starts; the bytes around the core of a stretch must fit in 7 of a long's 8 bytes
_BLOCK = 1 << 22  # starts handled at once
_PLACE = np.uint64((1 << 24) - 1)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
ADDED = ("n_bytes", "n_removed", "n_spans", "kept")


def gram_identifiers(data: np.ndarray, gram: int) -> np.ndarray:
    """An identifier of the ``gram`` bytes from each offset on."""
    ids, size = _BYTE[data], 1
    while size < gram:
        later = min(size, gram - size)
        ids = ids[: len(ids) - later] * _FACTOR + (ids[later:] ^ (ids[later:] >> np.uint64(31)))
        size += later
    return ids


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Least key among ``width`` in a row, from each place on."""
    n = len(keys) - width + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(keys)] = keys
    rows = rows.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts in one text with the same least gram: text, first start, number, place of the gram, gram."""
    for block in range(0, len(data) - length + 1, _BLOCK):
        ids = gram_identifiers(data[block : block + _BLOCK + length - 1], gram)
        keys = (ids & ~_PLACE) | np.arange(len(ids), dtype=np.uint64)
        least = (_least(keys, length - gram + 1) & _PLACE).astype(np.int64)
        n = len(least)
        cut = np.zeros(n, bool)
        cut[0] = True
        cut[1:] = least[1:] != least[:-1]
        # Stretches must not run over the end of their text.
        for edge in (bounds, bounds - length + 1):
            cut[edge[(edge >= block) & (edge < block + n)] - block] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, n))
        row = np.searchsorted(bounds, starts + block, side="right") - 1
        inside = starts + block + length <= bounds[row + 1]
        starts, sizes, row = starts[inside], sizes[inside], row[inside]
        before = bounds[row] - block
        yield row, starts - before, sizes, least[starts] - before, ids[least[starts]].view(np.int64)


def _find_runs(length: int, gram: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in T.pieces(batches, max_bytes=_BLOCK):
            data, bounds = T.raw_bytes(batch.column("text"))
            whole, ids = data.tobytes(), batch.column("text_id").to_numpy()
            for row, start, size, anchor, least in _runs(data, bounds, length, gram):
                first = start + bounds[row]
                bytes_ = np.fromiter(
                    (digest(whole[a:b]) for a, b in zip(first.tolist(), (first + size + length - 1).tolist())),
                    np.uint64,
                    len(first),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row]),
                        pa.array(start.astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(anchor.astype(np.int32)),
                        pa.array(least),
                        pa.array(bytes_.view(np.int64)),
                    ],
                    ["text_id", "start", "size", "anchor", "gram", "run"],
                )

    return scan


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text for its way through a shuffle."""
    pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
    for batch in T.pieces(batches):
        packed = [pack(t.encode()) for t in batch.column("text").to_pylist()]
        yield T.with_columns(batch, "text", packed=pa.array(packed, pa.binary()))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in T.pieces(batches, "packed", max_bytes=2 << 20):
        texts = pa.array([unpack(t) for t in batch.column("packed").to_pylist()], pa.binary()).cast(pa.string())
        yield T.with_columns(batch, "packed", text=texts)


def pack(texts: DataFrame) -> DataFrame:
    """The rows with ``packed``, the compressed text, in place of ``text``."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return texts.mapInArrow(_packed, ", ".join([*fields, "packed binary"]))


def _pieces(length: int):
    """Cut the runs listed with each text into pieces of ``PIECE`` starts.

    A start ``j`` places before the last one of its piece has ``j`` bytes
    before the core that all stretches of the piece share, and the others of
    ``PIECE - 1`` behind it. ``ahead`` and ``behind`` hold those bytes.
    """
    around = PIECE - 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            ids = batch.column("text_id").to_numpy()
            batch = batch.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))  # copies of a text meet here
            data, bounds = T.raw_bytes(batch.column("text"))
            whole, runs = data.tobytes(), batch.column("runs")
            row = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy())
            start, size, anchor, n = (runs.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4))
            first, last = (anchor - start) // PIECE, (anchor - start - size + 1) // PIECE
            count = first - last + 1
            of = np.repeat(np.arange(len(row)), count)
            piece = first[of] - (np.arange(len(of)) - (np.cumsum(count) - count)[of])
            low = np.maximum(anchor - start - size + 1, 0)[of] - piece * PIECE
            high = (anchor - start)[of] - piece * PIECE
            core = (anchor + bounds[row])[of] - piece * PIECE
            end = core - around + length
            digest = xxhash.xxh3_64_intdigest
            cores = np.fromiter((digest(whole[a:b]) for a, b in zip(core.tolist(), end.tolist())), np.uint64, len(core))
            ahead, behind = np.zeros(len(core), np.int64), np.zeros(len(core), np.int64)
            for k in range(around):
                ahead = ahead << 8 | data[np.maximum(core - around + k, 0)]
                behind = behind << 8 | data[np.minimum(end + k, len(data) - 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch.column("text_id").to_numpy()[row][of]),
                    pa.array((core - bounds[row][of]).astype(np.int32)),
                    pa.array(np.maximum(low, 0).astype(np.int32)),
                    pa.array(np.minimum(high, around).astype(np.int32)),
                    pa.array(cores.view(np.int64)),
                    pa.array(ahead),
                    pa.array(behind),
                    pa.array(n[of]),
                ],
                ["text_id", "last", "low", "high", "core", "ahead", "behind", "n"],
            )

    return scan


def repeated_stretches(texts: DataFrame, length: int = 200, gram: int = GRAM) -> DataFrame:
    """Starts of all stretches of ``length`` bytes that occur again anywhere.

    ``texts`` has ``text`` and its digest ``text_id``; returns ``text_id``, and ``start`` and ``size`` for ``size``
    starts in a row.
    """
    runs = texts.select("text_id", "text").mapInArrow(
        _find_runs(length, gram), "text_id long, start int, size int, anchor int, gram long, run long"
    )
    again = runs.groupBy("gram").count().where("count > 1").select("gram")
    runs = cut_lineage(runs.join(again, "gram"))
    one = F.first(F.struct("text_id", "start", "size", "anchor")).alias("one")
    kinds = cut_lineage(runs.groupBy("gram", "run").agg(F.count(F.lit(1)).alias("n"), one))
    as_whole = runs.join(kinds.where("n > 1").select("gram", "run"), ["gram", "run"]).select("text_id", "start", "size")

    differing = kinds.groupBy("gram").count().where("count > 1").select("gram")
    open_runs = kinds.join(differing, "gram").select("one.*", F.least("n", F.lit(2)).alias("n"))
    by_text = open_runs.groupBy("text_id").agg(F.collect_list(F.struct("start", "size", "anchor", "n")).alias("runs"))
    form = "text_id long, last int, low int, high int, core long, ahead long, behind long, n long"
    pieces = cut_lineage(pack(texts.select("text_id", "text")).join(by_text, "text_id").mapInArrow(_pieces(length), form))
    same = ["core", "ahead", "behind", "low", "high"]
    pieces = pieces.withColumn("piece", F.xxhash64(*same[1:]))
    alike = pieces.groupBy("core", "piece").agg(F.sum("n").alias("all")).where("all > 1").select("core", "piece")
    by_piece = pieces.where("n = 1").join(alike, ["core", "piece"])
    by_piece = by_piece.selectExpr("text_id", "last - high start", "high - low + 1 size")

    mixed = pieces.groupBy("core").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a <> b").select("core")
    kinds = pieces.join(mixed, "core").groupBy(*same).agg(
        F.sum("n").alias("n"), F.first(F.struct("text_id", "last")).alias("one")
    )
    starts = kinds.withColumn("j", F.explode(F.sequence("low", "high")))
    # The j bytes before the core, the 7 - j behind it, and j itself.
    around = "(((ahead & (shiftleft(1L, 8 * j) - 1)) << (8 * (7 - j))) | (behind >> (8 * j))) + shiftleft(cast(j as bigint), 56)"
    starts = starts.selectExpr("core", f"{around} around", "one.text_id", "one.last - j start", "n")
    twice = starts.groupBy("core", "around").agg(F.sum("n").alias("all")).where("all > 1").select("core", "around")
    singly = starts.where("n = 1").join(twice, ["core", "around"]).select("text_id", "start", F.lit(1).alias("size"))
    return as_whole.union(by_piece).union(singly).distinct()


def _cut(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            data, bounds = T.raw_bytes(batch.column("text"))
            whole, ends = data.tobytes(), bounds.tolist()
            removed, spans, kept = [], [], []
            for a, b, found in zip(ends, ends[1:], batch.column("found").to_pylist()):
                out, at, n, gone = [], 0, 0, 0
                for start, size in sorted((f["start"], f["size"]) for f in found or ()):
                    stop = start + size - 1 + length
                    if start > at or not n:
                        out.append(whole[a + at : a + start])
                        n, gone, at = n + 1, gone + stop - start, stop
                    elif stop > at:
                        gone, at = gone + stop - at, stop
                out.append(whole[a + at : b])
                removed.append(gone)
                spans.append(n)
                kept.append(b"".join(out))
            yield T.with_columns(
                batch.drop_columns(["text", "found"]),
                n_bytes=pa.array(np.diff(bounds)),
                n_removed=pa.array(removed, pa.int64()),
                n_spans=pa.array(spans, pa.int64()),
                kept=pa.array(kept, pa.binary()),
            )

    return scan


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte out of ``text`` that lies in a repeated stretch of ``length`` bytes.

    Replaces ``text`` by ``kept`` (its remaining UTF-8 bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal runs of removed bytes). All copies
    of a passage go, also the first one. Stretches never reach from one text
    into the next; a null text is empty, and a text shorter than ``length``
    stays as it is.
    """
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.drop(*ADDED).columns if c != "text"]).alias("rest")
    texts = docs.select(rest, F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    found = repeated_stretches(texts, length).groupBy("text_id").agg(
        F.collect_list(F.struct("start", "size")).alias("found")
    )
    joined = pack(texts).join(found, "text_id", "left").select("rest", "packed", "found")
    form = f"rest {joined.schema['rest'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(_cut(length), form).select("rest.*", *ADDED).drop("_")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the stretches of 200 bytes that occur elsewhere too, as a digest."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
