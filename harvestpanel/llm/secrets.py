"""Find credentials in documents, and tell live ones from copied examples.

Patterns give candidates in every text. A key that many owners have in their
documents is an example that people copy; one that a single owner has looks
live. So each candidate's digest is counted over the whole corpus, by
distinct documents and distinct owners, and the counts go back to the
candidates. Counting starts per owner, so a key found everywhere is summed up
before it is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.sources.storage import cut_lineage

#: Kinds of candidates, in the order in which spans at one place are listed:
#: assignments to a telling name, access keys, hexadecimal digests, and other
#: strings that look random.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATE = "struct<kind:int,start:int,end:int,digest:bigint>"
ADDED = ("spans",)


def entropy(value: str) -> float:
    """Bits per character, from the value's own character counts."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Kind, start, end (exclusive) and digest of each candidate, by place."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    if _DIGIT.search(text):
        taken = [(a, b) for _, a, b, _ in found]
        found += [
            (3, *m.span(), m[0])
            for m in _RANDOM.finditer(text)
            if sum(c.isdigit() for c in m[0]) >= 4
            and entropy(m[0]) >= 3.5
            and not any(a < m.end() and m.start() < b for a, b in taken)
        ]
    return sorted((k, a, b, xxhash.xxh3_64_intdigest(v) - (1 << 63)) for k, a, b, v in found)


def _scan(keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]))
        names = [f.name for f in kind.value_type]
        for batch in T.pieces(batches):
            found = [[dict(zip(names, c)) for c in candidates(t)] if t else [] for t in batch.column("text").to_pylist()]
            yield T.with_columns(batch, None if keep_text else "text", candidates=pa.array(found, kind))

    return scan


def _owners(each: DataFrame) -> DataFrame:
    """Distinct ``owners`` and ``documents`` of each ``digest``, counted per owner first."""
    by_owner = each.groupBy("digest", "owner").agg(F.count_distinct("id").alias("documents"))
    return by_owner.groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))


def _judged(found: DataFrame, example_owners: int) -> DataFrame:
    """``spans`` for each ``id`` in ``found``, which has ``id``, ``owner`` and ``candidates``."""
    each = found.select("id", "owner", F.explode("candidates").alias("c")).select("id", "owner", "c.*")
    span = F.struct("start", "kind", "end", "owners", "documents", (F.col("owners") < example_owners).alias("live"))
    # Stored first, so that Spark can split a key that most documents have.
    judged = each.drop("owner").distinct().join(cut_lineage(_owners(each)), "digest")
    return judged.groupBy("id").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 5) -> DataFrame:
    """List the credentials in each document's ``text``.

    Adds ``spans``, sorted by place: ``start`` and ``end`` (exclusive) in
    code points, ``kind`` as a place in ``KINDS``, the number of distinct
    ``owners`` and ``documents`` that have the same value, and ``live``: fewer
    than ``example_owners`` have it. The text is left out.

    A null or empty text has no spans; documents without an owner count as
    one owner.
    """
    rows = docs.drop(*ADDED)
    rest = F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c != "text"]).alias("rest")
    slim = rows.select(rest, F.col(owner).cast("string").alias("owner"), "text")
    fields = f"rest {slim.schema['rest'].dataType.simpleString()}, owner string, candidates array<{_CANDIDATE}>"
    found = cut_lineage(slim.mapInArrow(_scan(False), fields).withColumn("id", F.monotonically_increasing_id()))
    out = found.join(_judged(found.where(F.size("candidates") > 0), example_owners), "id", "left")
    none = F.array().cast(out.schema["spans"].dataType)
    return out.select("rest.*", F.coalesce("spans", none).alias("spans")).drop("_")


def redact_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 5, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of live-looking credentials in ``text``.

    Values that at least ``example_owners`` owners have are examples and
    stay. All rows are kept, and those without a credential as they came.
    """
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("rest")
    slim = docs.select(rest, F.col(owner).cast("string").alias("owner"), "text")
    fields = f"rest {slim.schema['rest'].dataType.simpleString()}, owner string, text string, candidates array<{_CANDIDATE}>"
    marked = slim.mapInArrow(_scan(True), fields)
    # Equal texts have equal candidates, so a text's digest can stand for its rows.
    found = cut_lineage(marked.where("size(candidates) > 0").withColumn("id", F.xxhash64("text")))
    spans = _judged(found, example_owners).select("id", F.filter("spans", lambda s: s["live"]).alias("spans"))

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, found in enumerate(batch.column("spans").to_pylist()):
                out, at = [], 0
                for s in found:
                    if s["end"] > at:
                        out += [texts[row][at : s["start"]], mask] if s["start"] >= at else []
                        at = s["end"]
                texts[row] = "".join([*out, texts[row][at:]])
            yield T.with_columns(batch.drop_columns(["spans"]), "text", text=pa.array(texts, pa.string()))

    dirty = found.join(spans, "id").select("rest", "text", "spans")
    dirty = dirty.mapInArrow(masked, dirty.drop("spans").select("rest", "text").schema)
    every = marked.where("size(candidates) = 0").select("rest", "text").union(dirty)
    return every.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def listed(spans: str | object) -> object:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of all documents: counts by kind, and every span.

    Strings that only look random are listed when they look live.
    """
    docs = T.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.filter("spans", lambda s: (s["kind"] < 3) | s["live"])).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
