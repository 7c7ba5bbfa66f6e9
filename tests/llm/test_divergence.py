"""Source audit against plain counting. All words and documents are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from harvestpanel.llm.divergence import audit, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts, in_lang, in_docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in [[v or "" for v in row] for row in rows]:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        in_lang[lang].update(terms)
        in_docs[lang].update(set(terms))
    out = []
    for lang in in_lang:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        q, of = shares(in_lang[lang]), {s: shares(c) for (of_lang, s), c in counts.items() if of_lang == lang}
        for source, p in of.items():
            pairs = [(s, sum(abs(p[t] - o[t]) for t in kept)) for s, o in of.items() if s != source]
            terms = [(t, p[t] - q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda r: (-r[1], r[0].encode()))
                out += [(lang, source, part, *row, rank) for rank, row in enumerate(found[:last], 1)]
    return sorted(out)


def made_up() -> list[tuple]:
    draw = random.Random(5)
    words = [a + b for a in "ba Çe xi ñu".split() for b in "lo RA né ti zu".split()]
    rows = []
    for i in range(300):
        mine = words[i % 4 :: 2] if i % 5 else words
        text = " ".join(draw.choice(mine) + draw.choice([" ", ", ", "7", "_"]) for _ in range(draw.randint(0, 30)))
        rows.append((text, draw.choice(["aa", "bb", None]), draw.choice(["s1", "s2", "é", "", None])))
    return rows + [(None, "aa", "no text"), ("", "empty", "x"), ("", "empty", "y"), ("rare", "aa", "s1"), rows[3], rows[3]]


def test_audit_equals_plain_counting(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "text string, lang string, source string, part string, term int")
    for min_docs, top in ((5, 4), (60, 50), (1000, 50)):
        assert sorted(map(tuple, audit(docs.repartition(5), min_docs, top).collect())) == expected(rows, min_docs, top)


def test_audit_of_nothing(spark):
    assert audit(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_skyband_keeps_what_few_others_dominate():
    draw = np.random.default_rng(2)
    count, common = draw.integers(0, 30, 900), draw.integers(0, 30, 900)
    for k in (1, 3, 50):
        above = [(count[:i] >= count[i]) & (common[:i] <= common[i]) for i in range(900)]
        assert skyband(count, common, k).tolist() == [i for i in range(900) if above[i].sum() < k]
