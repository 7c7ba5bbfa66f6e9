"""Find personal data in documents without any labelled examples.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a strict form, and every match stays. Names of people, other phone and
identity numbers, and bank accounts don't: many rows of digits are order
numbers. For those, labelers vote on each candidate: one looks at its form,
one at lists of known words, and two at what stands before and around it. How
far each labeler can be trusted is estimated from how often they agree over
the whole corpus, by expectation maximisation. The trusted votes then train a
classifier, which also knows words and forms that no labeler names.

Candidates are counted by their votes, so the estimate needs a few hundred
numbers whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import text as T
from harvestpanel.sources.storage import cut_lineage

#: Kinds in the order in which spans are listed. The first four have a strict form.
KINDS = ("email", "ip", "card", "phone", "number", "account", "person")
STRICT = 4
#: Distinct candidates that train the classifier, its weights, and the score from which a span counts.
TRAIN_SPANS, WEIGHTS, THRESHOLD = 20_000, 1 << 14, 0.7
ADDED = ("spans",)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w+.,:/-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![\w/-]|[.,][0-9])")
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)")
_PERSON = re.compile(r"(?<!\w)[^\W\d_a-z][^\W\d_A-Z]+(?:\x20[^\W\d_a-z](?:\.|[^\W\d_A-Z]+)){1,2}(?!\w)")
_WORD = re.compile(r"[^\W\d_]+")
_DIGITS, _LETTERS = re.compile(r"[0-9]+"), re.compile(r"[^\W\d_]+")

_FIRST_NAMES = frozenset(
    """
    Ahmed Alexander Alice Amina Ana Andrea Anna Antonio Benjamin Carlos Charles Chen Christine Claire Daniel David
    Elena Elizabeth Emma Fatima François George Hannah Hans Heinrich Hiroshi Ivan Jacques James Jean Jennifer
    Johann John José Juan Julia Karl Laura Li Linda Louis Lucía Luis Maria Marie Martin Mary Michael Miguel Mohammed
    Nicolas Olga Patricia Paul Peter Pierre Robert Sarah Sofia Thomas Ursula William Wolfgang Yuki
    """.split()
)
_TITLES = frozenset("mr mrs ms dr prof sir herr frau monsieur madame señor señora don doña".split())
#: Words that begin names of days, months, places and institutions, not of people.
_NOT_NAMES = frozenset(
    """
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August
    September October November December The New North South East West San Saint University United National
    """.split()
)
#: Words before personal data, by kind, and words before other numbers and names.
_CUES = {
    4: frozenset("call phone tel telephone mobile cell fax ssn passport id téléphone telefon teléfono".split()),
    5: frozenset("account iban bank konto compte cuenta transfer".split()),
    6: _TITLES | frozenset("name contact by dear signed born named patient nom nombre".split()),
}
_COUNTER = frozenset(
    """
    order invoice isbn issn item page pages version figure table chapter section year years error code part model
    size in the of at from between score
    """.split()
)


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _bank_check(account: str) -> bool:
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the matches with a strict form, leftmost first in each kind."""
    found, free = [], 0
    for host in _HOST.finditer(text) if "@" in text else ():
        # Only the characters since the last sign can belong to this address.
        before = text[free : host.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        free = host.end() if host[1] and name else host.start() + 1
        if host[1] and name:
            found.append((0, host.start() - name, host.end()))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            found.append((3, *m.span()))
    return found


def _loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for m in _NUMBER.finditer(text):
        if 7 <= sum(map(len, _DIGITS.findall(m[0]))) <= 12:
            yield (4, *m.span())
    yield from ((5, *m.span()) for m in _ACCOUNT.finditer(text))
    yield from ((6, *m.span()) for m in _PERSON.finditer(text))


def _vote(yes: bool, no: bool) -> str:
    return "+" if yes and not no else "-" if no and not yes else "0"


def _judged(text: str, kind: int, start: int, end: int) -> tuple[str, list[int]]:
    """The labelers' votes on a span, and its features for the classifier."""
    value, after = text[start:end], text[end : end + 20]
    before = _WORD.findall(text[max(0, start - 40) : start].lower())[-3:]
    words = value.split()
    if kind == 5:
        form = _vote(_bank_check(value), not _bank_check(value))
    elif kind == 4:
        groups = [len(d) for d in _DIGITS.findall(value)]
        form = _vote(groups in ([3, 3, 4], [3, 4], [3, 2, 4]), len(set(groups)) == 1 or max(groups) == 5)
    else:
        form = _vote(kind < STRICT, False)
    known = _vote(words[0] in _FIRST_NAMES, not _NOT_NAMES.isdisjoint(words)) if kind == 6 else "0"
    cue = _vote(not _CUES.get(kind, frozenset()).isdisjoint(before), bool(before) and before[-1] in _COUNTER)
    label = text[max(0, start - 2) : start].strip() == ":"
    around = _vote(label, after[:1] in tuple("%$€=_") and bool(after))
    shape = _LETTERS.sub("a", _DIGITS.sub(lambda d: str(len(d[0])), value))
    told = [f"k{kind}", f"s{kind}{shape}", f"v{kind}{form}{known}", f"c{kind}{cue}{around}"]
    told += [f"b{kind}{w}" for w in before[-2:]] + [f"a{kind}{w}" for w in _WORD.findall(after.lower())[:1]]
    return form + known + cue + around, sorted(xxhash.xxh32_intdigest(t) % WEIGHTS for t in told)


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("features", pa.list_(pa.int32()))])


def candidates(text: str) -> list[tuple]:
    """All spans that may hold personal data, strict ones first; others don't overlap them."""
    strict = strict_spans(text)
    taken = sorted((a, b) for _, a, b in strict)
    starts = np.array([a for a, _ in taken])
    loose = []
    for kind, a, b in _loose_spans(text):
        at = int(np.searchsorted(starts, b)) if taken else 0
        # Strict spans of two kinds can overlap, so look at a few before this place.
        if not any(end > a for _, end in taken[max(0, at - STRICT) : at]):
            loose.append((kind, a, b))
    return [(k, a, b, *_judged(text, k, a, b)) for k, a, b in strict + loose]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in _SPAN]
    for batch in T.pieces(batches):
        found = [[dict(zip(names, c)) for c in candidates(t)] if t else [] for t in batch.column("text").to_pylist()]
        yield T.with_columns(batch, "text", candidates=pa.array(found, pa.list_(_SPAN)))


def trusted_votes(counts: Iterable[tuple[int, str, int]], steps: int = 50) -> dict[tuple[int, str], float]:
    """How likely the spans of a kind with certain votes are personal data.

    ``counts`` has kind, votes and number of spans. A labeler is taken to vote
    ``+``, ``-`` or ``0`` with fixed chances for real spans and with others for
    the rest. Both are estimated in turn with the likelihood of each span. They
    start from, and are held near, labelers that are right more often than not.
    """
    counts = sorted(counts)
    if not counts:
        return {}
    n = np.array([c for _, _, c in counts], float)
    kinds = np.eye(len(KINDS))[[k for k, _, _ in counts]]
    votes = np.array([[[v == s for s in "+-0"] for v in of] for _, of, _ in counts], float)
    held = n.sum() * 0.1
    real, other = np.array([0.35, 0.05, 0.6]), np.array([0.05, 0.35, 0.6])
    likely = np.clip(0.5 + 0.2 * (votes[:, :, 0] - votes[:, :, 1]).sum(1), 0.05, 0.95)
    for _ in range(steps):
        weight = np.stack((likely, 1 - likely)) * n
        share = (weight @ kinds + np.array([[0.3], [0.7]]) * held) / (weight.sum(0) @ kinds + held)
        chance = np.einsum("cp,plv->clv", weight, votes) + held * np.stack((real, other))[:, None]
        chance /= chance.sum(2, keepdims=True)
        logs = np.log(share @ kinds.T) + np.einsum("plv,clv->cp", votes, np.log(chance))
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return {(k, v): float(p) for (k, v, _), p in zip(counts, likely)}


def train(features: list[list[int]], likely: np.ndarray, steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic model of spans, each given by the places of its features."""
    weights = np.zeros(WEIGHTS)
    if not features:
        return weights
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features).astype(np.int64)
    seen = np.bincount(column, minlength=WEIGHTS) + 10
    for _ in range(steps):
        off = likely - 1 / (1 + np.exp(-np.bincount(row, weights[column], len(features))))
        weights += rate * np.bincount(column, off[row], WEIGHTS) / seen
    return weights


def _scored(weights: np.ndarray, threshold: float):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in batches:
            spans = []
            for found in batch.column("candidates").to_pylist():
                told = [{**{k: c[k] for k in ("kind", "start", "end")}, "score": float(1 / (1 + np.exp(-weights[c["features"]].sum())))} for c in found]
                kept = [s for s in told if s["kind"] < STRICT or s["score"] >= threshold]
                spans.append(sorted(kept, key=lambda s: (s["kind"], s["start"])))
            yield T.with_columns(batch, "candidates", spans=pa.array(spans, pa.list_(kind)))

    return scored


def find_personal(docs: DataFrame, threshold: float = THRESHOLD, train_spans: int = TRAIN_SPANS) -> DataFrame:
    """List the personal data in each document's ``text``.

    Adds ``spans``, sorted by kind and place: ``kind`` as a place in ``KINDS``,
    ``start`` and ``end`` (exclusive) in code points, and ``score``, how sure
    the classifier is. Spans with a strict form stay whatever their score,
    others need ``threshold``. The classifier learns from about ``train_spans``
    distinct candidates of all documents; votes are counted over all of them.
    The text is left out. A null or empty text has no spans.
    """
    rows = docs.drop(*ADDED)
    rest = F.struct(F.lit(0).alias("_"), *[c for c in rows.columns if c != "text"]).alias("rest")
    slim = rows.select(rest, "text")
    kept = f"rest {slim.schema['rest'].dataType.simpleString()}"
    span = "struct<kind:int,start:int,end:int,votes:string,features:array<int>>"
    found = cut_lineage(slim.mapInArrow(_scan, f"{kept}, candidates array<{span}>"))
    each = found.select(F.inline("candidates"))
    likely = trusted_votes([tuple(r) for r in each.groupBy("kind", "votes").count().collect()])
    distinct = each.select("kind", "votes", "features").distinct()
    draw = F.pmod(F.xxhash64("features", "votes", "kind"), F.lit(distinct.count())) < train_spans
    chosen = distinct.where(draw).sort("features", "votes", "kind").collect()
    weights = train([r.features for r in chosen], np.array([likely[r.kind, r.votes] for r in chosen]))
    out = found.mapInArrow(_scored(weights, threshold), f"{kept}, spans array<struct<kind:int,start:int,end:int,score:double>>")
    return out.select("rest.*", "spans").drop("_")


def listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts of strict matches, and every span."""
    found = find_personal(T.read(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{KINDS[k]}") for k in range(STRICT)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < STRICT)), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
