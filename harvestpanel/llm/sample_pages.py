"""Labelled web pages to train the page model on.

All content is made up. Pages are put together from parts that sites commonly
have, each named as sites name it, in seeded variety. ``data-main`` marks what
belongs to the article (1) and what doesn't (0), for an element and all in it.
"""

from __future__ import annotations

import random

#: Containers of the article: tag and usual names.
ARTICLE = ("article", "main", "div", "section"), ("article", "post", "entry content", "story body", "main text", "page", "")
#: Everything else on a page, by tag and usual names.
OTHER = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navbar", "breadcrumb", "tabs", "")),
    "header": (("header", "div"), ("header", "top bar", "masthead", "site banner", "logo")),
    "footer": (("footer", "div"), ("footer", "copyright", "legal", "bottom", "site info")),
    "sidebar": (("aside", "div"), ("sidebar", "related", "popular", "widget", "recommended", "more stories")),
    "notice": (("div", "section"), ("cookie notice", "consent", "alert", "gdpr banner", "popup", "message", "notice")),
    "advert": (("div", "aside", "ins"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor")),
    "form": (("form",), ("search", "newsletter", "subscribe", "signup", "login", "contact", "")),
    "comments": (("section", "div", "ol"), ("comments", "comment list", "replies", "disqus", "discussion", "responses")),
    "share": (("div", "ul"), ("share", "social", "tags", "meta tools", "pagination")),
}
#: Parts that also stand within an article.
INSIDE = ("sidebar", "notice", "advert", "form", "comments", "share")
_WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow north orchard prairie".split()


def _text(draw: random.Random, low: int, high: int) -> str:
    return " ".join(draw.choice(_WORDS) for _ in range(draw.randint(low, high))) + "."


def _open(draw: random.Random, tags: tuple, names: tuple, main: int) -> tuple[str, str]:
    tag, name = draw.choice(tags), draw.choice(names)
    where = f' {draw.choice(("class", "class", "id"))}="{name}"' if name else ""
    return f'<{tag}{where} data-main="{main}">', f"</{tag}>"


def _other(draw: random.Random, kind: str) -> str:
    start, end = _open(draw, *OTHER[kind], 0)
    link = lambda: f'<a href="#">{_text(draw, 1, 4)}</a>'
    if kind in ("menu", "share") or kind in ("sidebar", "header", "footer") and draw.random() < 0.4:
        inner = "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 7)))
        inner = inner if "<ul" in start or "<ol" in start else f"<ul>{inner}</ul>"
    elif kind == "form":
        inner = f"<label>{_text(draw, 1, 6)}</label><input><button>{_text(draw, 1, 2)}</button>"
    elif kind == "comments":
        inner = f"<h3>{_text(draw, 1, 3)}</h3>" + "".join(
            f'<div class="comment"><p>{_text(draw, 2, 60)}</p></div>' for _ in range(draw.randint(1, 5))
        )
    else:
        inner = draw.choice(("<p>{}</p>", "{}", "<div>{}</div>", "<h4>{}</h4>")).format(_text(draw, 1, 40))
    return start + inner + end


def _article(draw: random.Random) -> str:
    start, end = _open(draw, *ARTICLE, 1)
    blocks = [f"<h1>{_text(draw, 1, 12)}</h1>"]
    for _ in range(draw.randint(1, 12)):
        tag = draw.choices(("p", "h2", "li", "blockquote", "pre", "td", "figcaption", "div"), (30, 3, 2, 2, 1, 1, 1, 1))[0]
        inner = _text(draw, 1, draw.choice((5, 20, 90)))
        inner += f' <a href="#">{_text(draw, 1, 3)}</a>' if draw.random() < 0.2 else ""
        wrap = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>", "figcaption": "<figure>{}</figure>"}.get(tag, "{}")
        blocks.append(wrap.format(f"<{tag}>{inner}</{tag}>"))
    if draw.random() < 0.5:
        blocks.insert(draw.randint(1, len(blocks)), _other(draw, draw.choice(INSIDE)))
    return start + "".join(blocks) + end


def labelled_pages(n: int = 600, seed: int = 5) -> list[str]:
    draw, pages = random.Random(seed), []
    for _ in range(n):
        before = [_other(draw, k) for k in ("header", "menu", "notice", "advert", "form") if draw.random() < 0.5]
        after = [_other(draw, k) for k in ("comments", "share", "sidebar", "advert", "footer") if draw.random() < 0.5]
        body = "".join([*before, _article(draw), *after])
        if draw.random() < 0.4:
            body = f'<div class="{draw.choice(("wrapper", "container", "site", "page", "row"))}">{body}</div>'
        pages.append(f"<html><head><title>{_text(draw, 1, 5)}</title></head><body>{body}</body></html>")
    return pages
