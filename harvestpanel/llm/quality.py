"""Text quality by compression.

Two dictionaries are built, one from good and one from bad texts. A text that
compresses better with the good one reads like the good texts. Texts are
compressed in short pieces, so the dictionary matters as much at the end of a
long text as at its start. The difference of the two sizes, as a share of
their sum, goes through a logistic curve fitted to texts that neither
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.llm.language import different_texts, held_out
from harvestpanel.sources.storage import cut_lineage

PIECE = 512
DICTIONARY_BYTES = 32 << 10
#: Pieces that a dictionary is built from, spread over all training texts of its class.
DICTIONARY_PIECES = 2600
#: Labelled texts of each class that are read, at most about this many.
TRAINING_TEXTS = 2000
ADDED = ("score", "predicted")


class QualityModel(NamedTuple):
    bad: bytes
    good: bytes
    slope: float
    offset: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=1,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )


def _dictionary(texts: list[bytes]) -> bytes:
    """What the texts share; the texts themselves where they are too few to learn from."""
    cut = [t[a : a + PIECE] for t in texts for a in range(0, len(t), PIECE)]
    cut = cut[:: -(-len(cut) // DICTIONARY_PIECES) or 1]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, cut).as_bytes()
    except zstandard.ZstdError:
        return b"".join(cut)[:DICTIONARY_BYTES]


def leaning(texts: list[bytes], bad: bytes, good: bytes) -> np.ndarray:
    """Between -1 and 1: how much smaller the good dictionary makes each text. Empty texts give 0."""
    pair = _compressor(bad), _compressor(good)
    out = np.zeros(len(texts))
    for i, t in enumerate(texts):
        if t:
            b, g = (sum(len(c.compress(t[a : a + PIECE])) for a in range(0, len(t), PIECE)) for c in pair)
            out[i] = (b - g) / (b + g)
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, held back a little so that separable classes converge."""
    a = np.stack((x, np.ones(len(x))), 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag([1e-4, 1e-4]), a.T @ (y - p) - 1e-4 * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train(examples: DataFrame, training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad); rows where either is null are left out.

    Of a class with more than ``training_texts`` different texts, a share
    chosen by the texts' digests is read. Every third text is kept from the
    dictionaries and used for the curve; a class's only text serves for both.
    """
    picked = different_texts(examples.where("quality in (0, 1)"), "quality", training_texts)
    rows = sorted((r.quality, r.text.encode()) for r in picked.collect())
    part = {q: [t for k, t in rows if k == q] for q in (0, 1)}
    if not part[0] or not part[1]:  # one class or none: no text says more than the share of good ones
        return QualityModel(b"", b"", 0.0, 0.0 if not rows else 5.0 if part[1] else -5.0)
    bad, good = (_dictionary([t for i, t in enumerate(part[q]) if i % 3] or part[q]) for q in (0, 1))
    test = [(q, t) for q in (0, 1) for t in part[q][::3]]
    slope, offset = _logistic(leaning([t for _, t in test], bad, good), np.array([q for q, _ in test], float))
    return QualityModel(bad, good, slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on), without the text.

    Null and empty texts have no leaning and get the score of the curve's middle.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.pieces(batches):
            data, bounds = T.raw_bytes(batch.column("text"))
            whole, ends = data.tobytes(), bounds.tolist()
            x = leaning([whole[a:b] for a, b in zip(ends, ends[1:])], model.bad, model.good)
            score = 1 / (1 + np.exp(-(model.slope * x + model.offset)))
            yield T.with_columns(
                batch, "text", score=pa.array(score), predicted=pa.array((score >= threshold).astype(np.int32))
            )

    rows = docs.drop(*ADDED)
    fields = [f"`{n}` {t}" for n, t in rows.dtypes if n != "text"]
    return rows.mapInArrow(scan, ", ".join([*fields, "score double, predicted int"]))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """``quality`` and ``text`` of about ``most`` different texts of each class.

    Documents are chosen by their ids and the digests of their texts. Only the
    texts of the chosen ones are read and moved.
    """
    marked = docs.where("text is not null").withColumn("digest", F.xxhash64("text"))
    known = marked.select("doc_id", "digest").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    each = cut_lineage(known.groupBy("quality", "digest").agg(F.min("doc_id").alias("doc_id")))
    share = each.groupBy("quality").agg((F.lit(most * 1e6) / F.count(F.lit(1))).alias("share"))  # two rows at most
    chosen = each.join(F.broadcast(share), "quality").where(F.pmod("digest", F.lit(1_000_000)) < F.col("share"))
    chosen = cut_lineage(chosen.drop("share"))  # about ``most`` rows of each class
    return marked.join(F.broadcast(chosen), ["doc_id", "digest"]).select("quality", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4))
    labels = T.read(spark, data_dir, "labels").select("doc_id", "quality")
    return score_quality(docs, train(labelled_texts(docs.where("not held_out"), labels)))
