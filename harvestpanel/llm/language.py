"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts: what followed the last two bytes,
the last byte, and nothing at all. A byte that never followed the longest
context costs an escape and is looked up in the next shorter one, where bytes
that the longer context would have offered are left out. The statistics are
frozen after training, so a byte's code length hangs on its context alone;
every code length is worked out once, and texts are scored by adding up table
entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T

#: A-Z count as a-z, all digits as 0, all white space and control characters as a space.
_FOLD = np.array(
    [c + 32 if 0x41 <= c <= 0x5A else 0x30 if 0x30 <= c <= 0x39 else 0x20 if c <= 0x20 else c for c in range(256)],
    np.uint8,
)
UNDETERMINED = "und"
#: Training texts of each language, at most about this many.
TRAINING_TEXTS = 2000
ADDED = ("lang_pred", "score")


class LanguageModel(NamedTuple):
    """Code lengths in bits, ``bits[language, (a * k + b) * k + c]`` for symbol c after a and b."""

    languages: list[str]
    symbol: np.ndarray  # symbol of each byte; 0 for bytes never seen in training
    bits: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray, symbol: np.ndarray, k: int) -> np.ndarray:
    """Number of each byte with the two before it; texts begin after two spaces."""
    s = symbol[_FOLD[data]].astype(np.int32)
    one, two = np.empty_like(s), np.empty_like(s)
    one[1:], two[2:] = s[:-1], s[:-2]
    space = symbol[0x20]
    starts = bounds[:-1][np.diff(bounds) > 0]
    one[starts] = two[starts] = space
    second = starts[np.diff(np.append(starts, len(s))) > 1] + 1
    two[second] = space
    return (two * k + one) * k + s


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every = np.arange(256)
    for batch in T.pieces(batches):
        langs = batch.column("lang").to_pylist()
        for lang in set(langs):
            mine = batch.filter(pa.array([x == lang for x in langs]))
            grams, n = np.unique(_trigrams(*T.raw_bytes(mine.column("text")), every, 256), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol (last axis) in a context with ``counts``.

    As many escapes are counted as there are different symbols. An escape
    leads to ``shorter``, shared out among the symbols not seen here.
    """
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    left = 1 - np.where(seen, shorter, 0).sum(-1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    spread = np.where(seen, 0, shorter) * escape / np.maximum(left, 1e-12)
    return np.where(seen, counts / np.maximum(total + kinds, 1), spread)


def different_texts(examples: DataFrame, label: str, most: int) -> DataFrame:
    """``label`` and ``text`` of about ``most`` different texts of each label, or of all where there are fewer.

    The choice hangs on the texts' digests. Copies count once, so a label
    made of few, much copied texts keeps them all.
    """
    known = examples.where(F.col("text").isNotNull() & F.col(label).isNotNull()).select(label, "text")
    # Copies go in a step of their own: a distinct count would bring all digests of a label to one task.
    sizes = known.select(label, F.xxhash64("text").alias("digest")).distinct().groupBy(label).count()
    share = sizes.select(label, (F.lit(most * 1e6) / F.col("count")).alias("share"))
    picked = known.join(F.broadcast(share), label).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))
    return picked.select(label, "text").distinct()


def train(examples: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Of languages with more than ``training_texts`` different texts, a share
    chosen by the texts' digests is read, about that many. Copies count once.
    """
    picked = different_texts(examples, "lang", training_texts)
    counted = picked.mapInArrow(_counted, "lang string, gram long, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()  # the contexts of a bounded sample
    languages = sorted(rows["lang"].unique())
    grams, n = rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
    seen = np.unique(np.concatenate((grams & 255, [0x20])))
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    k = len(seen) + 1
    at = (symbol[grams >> 16] * k + symbol[grams >> 8 & 255]) * k + symbol[grams & 255]
    bits = np.empty((len(languages), k**3), np.float32)
    for i, lang in enumerate(languages):
        mine = (rows["lang"] == lang).to_numpy()
        two = np.bincount(at[mine], n[mine], k**3).reshape(k, k, k)
        one = two.sum(0)
        p = _escaped(two, _escaped(one, _escaped(one.sum(0), np.full(k, 1 / k))))
        bits[i] = -np.log2(np.maximum(p, 1e-12)).ravel()
    return LanguageModel(languages, symbol, bits)


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language."""
    data, bounds = T.raw_bytes(texts)
    out = np.zeros((len(texts), len(model.languages)))
    filled = np.diff(bounds) > 0
    if filled.any():
        grams = _trigrams(data, bounds, model.symbol, int(model.symbol.max()) + 1)
        for i, bits in enumerate(model.bits):
            out[filled, i] = np.add.reduceat(bits[grams], bounds[:-1][filled], dtype=np.float64)
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = False, foreign_bits: float = np.inf) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share among all languages of the model.

    Null and empty texts and texts without a letter are ``und``, with score
    0, and so is everything if the model has no language, and a text that the
    best language makes longer by more than ``foreign_bits`` than a code that
    knows no language. The text is left out unless ``keep_text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: languages x contexts of two bytes

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in T.pieces(batches, max_bytes=1 << 20):
            bits = code_lengths(model, batch.column("text"))
            lettered = batch.column("__lettered").to_pylist()
            plain = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy() * np.log2(model.symbol.max() + 1.0)
            best = bits.argmin(1) if model.languages else np.zeros(len(bits), int)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True, initial=np.inf) - bits, -1000)).sum(1) if model.languages else np.zeros(len(bits))
            ok = np.array(lettered, bool) & bool(model.languages) & (bits.min(1, initial=np.inf) <= plain + foreign_bits)
            yield T.with_columns(
                batch.drop_columns(["__lettered"]),
                None if keep_text else "text",
                lang_pred=pa.array([model.languages[b] if o else UNDETERMINED for b, o in zip(best, ok)]),
                score=pa.array(np.where(ok, score, 0.0)),
            )

    rows = docs.drop(*ADDED)
    fields = [f"`{n}` {t}" for n, t in rows.dtypes if keep_text or n != "text"]
    return rows.withColumn("__lettered", has_letter(F.col("text"))).mapInArrow(scan, ", ".join([*fields, "lang_pred string, score double"]))


def keep_identified(docs: DataFrame, foreign_bits: float = 20.0) -> DataFrame:
    """Drop documents in no known language, and give the others a ``lang`` where they have none.

    Null and empty texts and texts without a letter go, and so do texts that
    are a million times likelier (20 bits) as random bytes than in any language. The
    model learns from the documents' own ``lang``. Where no document has one,
    all texts with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    found = identify(docs.select(rest, "text"), model, keep_text=True, foreign_bits=foreign_bits)
    told = {"text": F.col("text"), "lang": F.coalesce("rest.lang", "lang_pred").alias("lang")}
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.select(*[told.get(c, F.col("rest")[c].alias(c)) for c in docs.columns])


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the documents whose labels are kept for testing, one in ``folds``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4))
    return identify(docs.select("doc_id", "held_out", "text"), train(docs.where("not held_out")))
