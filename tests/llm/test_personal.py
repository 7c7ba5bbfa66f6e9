"""Personal data: strict forms against plain patterns, others by made-up examples.

All names, numbers and addresses are invented for the test.
"""

from __future__ import annotations

import random
import re

from harvestpanel.llm.personal import KINDS, candidates, find_personal, strict_spans, trusted_votes


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [(1, m) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    found += [(2, m) for m in cards if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    found += [(3, m) for m in phones if 8 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_strict_spans_equal_plain_patterns():
    draw = random.Random(1)
    pieces = ["a", "@", ".", "1", "2", "0", "+", " ", "-", "(", "%", "4111 1111 1111 1111", "99", "é", "b@c.d", "256.1"]
    for _ in range(20_000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(1, 25)))
        assert strict_spans(text) == plain_spans(text), text


def test_very_long_texts_without_spaces():
    for piece in ("a", "1", "1 ", "a@", "1.", "+1 ", "é"):
        assert all(kind < 4 for kind, *_ in candidates(piece * 200_000))


def test_labelers_that_agree_are_trusted():
    likely = trusted_votes([(6, "0++0", 900), (6, "0--0", 9000), (6, "0+00", 50), (6, "0-00", 50), (0, "+000", 10)])
    assert likely[6, "0++0"] > 0.9 > 0.5 > likely[6, "0-00"] > likely[6, "0--0"]
    assert trusted_votes([]) == {}


def made_up(n: int) -> list[tuple]:
    draw = random.Random(4)
    number = lambda: f"{draw.randint(200, 999)}-{draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    names = ["Maria", "John", "Emma", "Paul"]
    rows = []
    for i in range(n):
        person = f"{draw.choice(names)} {draw.choice(['Tavish', 'Orlov', 'Brandt', 'Quill'])}"
        kinds = [
            (f"please call {number()} tomorrow", [4]),
            (f"this was order {draw.randint(1000, 9999)} {draw.randint(1000, 9999)} of May", []),
            (f"the contact {person} agreed", [6]),
            ("flights to New Haven and in South Bend", []),
            (f"write to u{i}@example.org now", [0]),
        ]
        rows.append((i, *kinds[i % 5]))
    return rows


def test_loose_spans_are_told_from_other_numbers_and_names(spark):
    rows = made_up(1000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected array<int>")
    found = find_personal(docs).collect()
    right = [[s.kind for s in r.spans] == r.expected for r in found]
    assert len(right) == 1000 and sum(right) >= 980


def test_odd_rows(spark):
    rows = [(None, None, "s"), (1, "", None), (2, "x@y.org, x@y.org", "s"), (2, "x@y.org, x@y.org", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumnsRenamed({"spans": "votes"})
    out = find_personal(docs.selectExpr("*", "1 AS spans", "2 AS candidates", "3 AS rest"))
    assert out.columns == ["doc_id", "votes", "candidates", "rest", "spans"]
    assert sorted(len(r.spans) for r in out.collect()) == [0, 0, 2, 2]
    assert find_personal(docs.limit(0)).isEmpty() and len(KINDS) == 7
