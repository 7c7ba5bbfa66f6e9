"""Find and remove passages of benchmark items in training documents.

The words of the items go into a generalised suffix automaton. The words of
a document stream through it, and at every word the automaton knows the
length of the longest passage ending there that also occurs in some item.
A passage counts when it covers a whole window: ``window`` consecutive words
of an item, or all words of a shorter item.

The items travel to the tasks as automata of bounded size. A benchmark that
is larger than one automaton is worked through in blocks, one after another,
in the same pass over the documents' plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_TABLE = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)

#: Item text, in bytes, that one automaton may hold.
BLOCK_BYTES = 2 << 20

ADDED = ("n_words", "n_hit", "hits", "items")
FOUND = "n_words long, n_hit long, hits array<int>, items array<string>"


class SuffixAutomaton:
    """All word sequences of a set of items, and which windows they hold."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Length of the shortest window, and so of the shortest passage.
        self.shortest = min([window, *(len(words) for _, words in items if words)])
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]) for i, words in items]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._append(last, w)
        #: For each state, the items that have a window ending there, by the window's length.
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for item, words in coded:
            if words:
                self._mark(item, words, min(window, len(words)))
        self._ends: dict[int, list[tuple[int, int, set[str]]]] = {}

    def _append(self, last: int, w: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(w)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, w, known)
        new = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and w not in nxt[p]:
            nxt[p][w] = new
            p = link[p]
        if p >= 0:
            q = nxt[p][w]
            link[new] = q if length[q] == length[p] + 1 else self._split(p, w, q)
        return new

    def _split(self, p: int, w: int, q: int) -> int:
        """Give the shorter sequences of state ``q``, those that follow ``p``, a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _mark(self, item: str | None, words: list[int], size: int) -> None:
        state = 0
        for w in words:
            state = self.next[state][w]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if self.length[state] >= size:
                found = self.windows[state].setdefault(size, set())
                if item is not None:
                    found.add(item)

    def _windows_at(self, state: int) -> list[tuple[int, int, set[str]]]:
        """Windows that end where ``state`` is reached: the matched length they need, their length, their items."""
        if state not in self._ends:
            found, s = [], state
            while s > 0:
                found += [(size if s == state else 0, size, items) for size, items in self.windows[s].items()]
                s = self.link[s]
            self._ends[state] = found
        return self._ends[state]

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Each window that occurs in ``words``: its start, its end (exclusive) and its items."""
        nxt, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, w in enumerate(words, 1):
            while state and w not in nxt[state]:
                state = link[state]
                matched = length[state]
            if w in nxt[state]:
                state = nxt[state][w]
                matched += 1
            if matched >= self.shortest:
                for least, size, items in self._windows_at(state):
                    if matched >= least:
                        yield i - size, i, items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted, disjoint spans as a flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def _found(automaton: SuffixAutomaton, words: T.Words) -> tuple[dict[int, list], dict[int, set]]:
    """Windows that are hit, and the ids of their items, by row."""
    hits: dict[int, list] = {}
    items: dict[int, set] = {}
    n = len(words.codes)
    if not n:
        return hits, items
    item_words = pa.array([w.decode() for w in automaton.vocabulary], pa.string())
    ids = pc.fill_null(pc.add(pc.index_in(words.vocabulary, item_words), 1), 0).to_numpy()[words.codes]
    # A window has only words of the items: stream just the runs of such words within a text.
    known = ids > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    texts = words.bounds[:-1][words.bounds[:-1] < n]
    begins[texts] = known[texts]
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(~known | begins), n)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    long = ends - starts >= automaton.shortest
    starts, ends = starts[long], ends[long]
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    for row, a, b, before in zip(rows.tolist(), starts.tolist(), ends.tolist(), words.bounds[rows].tolist()):
        for start, end, of in automaton.stream(ids[a:b].tolist()):
            hits.setdefault(row, []).append((start + a - before, end + a - before))
            items.setdefault(row, set()).update(of)
    return hits, items


def _scan(automaton: SuffixAutomaton, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.pieces(batches):
            words = T.split_words(T.translated(batch.column("text"), _TABLE))
            hits, items = _found(automaton, words)
            if "hits" in batch.schema.names:  # what earlier blocks of items gave
                for row, (h, i) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())):
                    if h:
                        hits.setdefault(row, []).extend(zip(h[::2], h[1::2]))
                    if i:
                        items.setdefault(row, set()).update(i)
                batch = batch.drop_columns(["n_words", "n_hit", "hits", "items"])
            rows = range(batch.num_rows)
            spans = [_merged(hits.get(r, [])) for r in rows]
            yield T.with_columns(
                batch,
                None if keep_text else "text",
                n_words=pa.array(np.diff(words.bounds)),
                n_hit=pa.array([sum(s[1::2]) - sum(s[::2]) for s in spans], pa.int64()),
                hits=pa.array(spans, pa.list_(pa.int32())),
                items=pa.array([sorted(items.get(r, ())) for r in rows], pa.list_(pa.string())),
            )

    return scan


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = False, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Say where each document repeats benchmark items.

    ``docs`` has a column ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Adds ``n_words``, ``hits`` (starts and ends of the hit words,
    alternating, ends exclusive), their number ``n_hit``, and ``items`` (ids of the items found, as
    sorted strings). The text is left out unless ``keep_text``.

    A null or empty text has no words and no hits. Items without words are
    never found; an item with a null id hits words but is not listed.
    Repeated items count once, repeated documents each get their row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    out = docs.drop(*ADDED)
    fields = [f"`{n}` {t}" for n, t in out.dtypes if keep_text or n != "text"]
    for k in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = [(r.item_id, r.text.encode().translate(_TABLE).split()) for r in mine]
        automaton = SuffixAutomaton(block, window)
        if k == blocks - 1:
            return out.mapInArrow(_scan(automaton, keep_text), ", ".join([*fields, FOUND]))
        every = [f"`{n}` {t}" for n, t in docs.drop(*ADDED).dtypes]
        out = out.mapInArrow(_scan(automaton, True), ", ".join([*every, FOUND]))


def _without(text: str, hits: list[int]) -> str:
    """The text without the hit words and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for a, b in zip(hits[::2], hits[1::2]):
        out.append(text[at : words[a][0]])
        at = words[b - 1][1]
    return "".join([*out, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the ``text`` of the documents.

    A document of whose words more than ``max_coverage`` are hit is dropped
    whole; all others stay, without their passages. Documents without a
    passage are returned as they came, nulls and empty texts included.
    """
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("rest")
    found = find_passages(docs.select(rest, "text"), benchmark, window, keep_text=True)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words")).select("rest", "text", "hits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, hits in enumerate(batch.column("hits").to_pylist()):
                if hits:
                    texts[row] = _without(texts[row], hits)
            yield T.with_columns(batch.drop_columns(["hits"]), "text", text=pa.array(texts, pa.string()))

    kept = kept.mapInArrow(cut, kept.drop("hits").schema)
    return kept.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats the benchmark, in windows of ten words.

    ``n_hit`` counts the document's words inside a window, ``items_sha256``
    is the digest of the comma-joined ids of the items found.
    """
    docs = T.read(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, T.read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
