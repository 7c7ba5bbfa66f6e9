"""Main text of web pages by a tree-structured graphical model.

A page's elements and blocks of text form a tree, and each of them either
belongs to the article or not. What an element is called and how a block of
text looks speak for one or the other; potentials between parent and child
say how far a part takes after what it stands in. Messages up and then down
the tree give each block its exact chance of being content, given the whole
page. All numbers are counts from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from harvestpanel.llm import text as T
from harvestpanel.llm.sample_pages import labelled_pages

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r'data-main="([01])"')
#: Elements whose content is no text of the page; it ends at their end tag only.
_UNREAD = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "textarea"}
#: Elements within a line or without a place in the text; all others begin and end a block.
_INLINE = set(
    "a abbr area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd label link mark meta "
    "q s samp small source span strike strong sub sup time track tt u var wbr".split()
)
#: Elements that a new one of the second group closes, up to the nearest element of the third.
_CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
TEXT = "#text"


class Node(NamedTuple):
    parent: int
    tag: str
    features: tuple[str, ...]
    text: str
    mark: int | None


def _looks(text: str, linked: int) -> tuple[str, ...]:
    words, share = text.count(" ") + 1, linked / max(len(text), 1)
    return (
        f"words {0 if words < 4 else 1 if words < 12 else 2 if words < 40 else 3}",
        f"links {0 if share < 0.05 else 1 if share < 0.5 else 2}",
    )


def parse(html: str) -> list[Node]:
    """Block elements and texts of a page, parents first. Unclosed and stray tags are allowed for."""
    nodes = [Node(-1, "#page", (), "", None)]
    open_ = [0]
    words: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal words, linked
        if words:
            text = " ".join(unescape("".join(words)).split())
            if text:
                up = open_[-1]
                nodes.append(Node(up, TEXT, _looks(text, linked), text, nodes[up].mark))
            words, linked = [], 0

    def read(part: str) -> None:
        nonlocal linked
        if part:
            words.append(part)
            linked += len(part) * in_link

    while m := _TAG.search(html, at):
        read(html[at : m.start()])
        at = m.end()
        end, tag = m[1], (m[2] or "").lower()
        if not tag:
            continue
        if tag in _UNREAD and not end:
            close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
            at = close.start() if close else len(html)
            continue
        if tag in _UNREAD:
            continue
        if tag == "br":
            words.append(" ")
            continue
        if tag == "a":
            in_link = not end
        if tag in _INLINE:
            if not (_NAMES.search(m[3]) and tag == "ins"):
                continue
        flush()
        if tag == "hr":
            continue
        if end:
            for k in range(len(open_) - 1, 0, -1):
                if nodes[open_[k]].tag == tag:
                    del open_[k:]
                    break
            continue
        top = nodes[open_[-1]].tag
        if top in _CLOSED_BY and (_CLOSED_BY[top] is None or tag in _CLOSED_BY[top]):
            open_.pop()
        up = open_[-1]
        mark = _MARK.search(m[3])
        names = {n.lower() for g in _NAMES.findall(m[3]) for n in _NAME.findall("".join(g))} if m[3] else ()
        nodes.append(Node(up, tag, (f"<{tag}>", *sorted(names)), "", int(mark[1]) if mark else nodes[up].mark))
        open_.append(len(nodes) - 1)
    read(html[at:])
    flush()
    return nodes


class PageModel(NamedTuple):
    prior: float  # log odds that a page as such has content
    evidence: dict[str, float]  # log odds of each feature
    child: dict[str, tuple[float, float]]  # chance of content below a parent that is not, or is, content, by its tag


def _labels(nodes: list[Node]) -> list[int]:
    """Marked nodes as marked; others are content if anything in them is."""
    labels = [n.mark or 0 for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].parent >= 0 and nodes[nodes[i].parent].mark is None:
            labels[nodes[i].parent] |= labels[i]
    return labels


def train(pages: Iterable[str]) -> PageModel:
    """Count features and parent-child pairs in pages that mark their article with ``data-main``."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    pairs: dict[str, Counter] = defaultdict(Counter)
    total, roots = Counter(), Counter()
    for page in pages:
        nodes = parse(page)
        labels = _labels(nodes)
        roots[labels[0]] += 1
        for node, label in zip(nodes[1:], labels[1:]):
            total[label] += 1
            seen[label].update(node.features)
            for tag in (nodes[node.parent].tag, ""):
                pairs[tag][labels[node.parent], label] += 1
    evidence = {
        f: math.log((seen[1][f] + 0.5) / (total[1] + 1)) - math.log((seen[0][f] + 0.5) / (total[0] + 1))
        for f in seen[0] | seen[1]
    }

    def below(tag: str, parent: int, base: float, weight: float) -> float:
        yes, no = pairs[tag][parent, 1], pairs[tag][parent, 0]
        return (yes + weight * base) / (yes + no + weight)

    every = below("", 0, 0.5, 1), below("", 1, 0.5, 1)
    child = {tag: (below(tag, 0, every[0], 5), below(tag, 1, every[1], 5)) for tag in pairs}
    return PageModel(math.log((roots[1] + 1) / (roots[0] + 1)), evidence, child)


def _passed(odds: float, low: float, high: float) -> float:
    """Log odds that arrive when ``odds`` cross a link with these chances for no and yes."""
    p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    yes = (1 - p) * low + p * high
    return math.log(yes / (1 - yes))


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """Log odds of being content for every node, by messages up and down the tree."""
    ev, links = model.evidence, model.child
    up = [sum([ev.get(f, 0.0) for f in n.features]) for n in nodes]
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        low, high = links.get(nodes[parent].tag, links[""])
        r = math.exp(max(-500.0, min(500.0, up[i])))
        sent[i] = math.log((1 - high + high * r) / (1 - low + low * r))
        up[parent] += sent[i]
    belief = up
    belief[0] += model.prior
    for i in range(1, len(nodes)):
        parent = nodes[i].parent
        low, high = links.get(nodes[parent].tag, links[""])
        belief[i] += _passed(belief[parent] - sent[i], low, high)
    return belief


def main_text(html: str | None, model: PageModel) -> str:
    """Blocks that are more likely content than not, one to a line."""
    if not html:
        return ""
    nodes = parse(html)
    return "\n".join([n.text for n, odds in zip(nodes, marginals(nodes, model)) if n.tag == TEXT and odds > 0])


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and add ``n_chars``.

    White space within a block becomes one space and blocks are joined by
    newlines. A null or empty page, and one without an article, has an empty
    text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.pieces(batches, "html"):
            texts = [main_text(h, model) for h in batch.column("html").to_pylist()]
            yield T.with_columns(
                batch, "html", text=pa.array(texts, pa.string()), n_chars=pa.array([len(t) for t in texts], pa.int64())
            )

    rows = pages.drop("text", "n_chars")
    fields = [f"`{n}` {t}" for n, t in rows.dtypes if n != "html"]
    return rows.mapInArrow(scan, ", ".join([*fields, "text string, n_chars long"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = T.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(labelled_pages()))
