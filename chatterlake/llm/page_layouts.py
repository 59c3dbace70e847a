"""Labelled web pages, made by rule from given sentences, to train the main-text extractor.

Every page puts an article into one of many common layouts, among menus, headers, footers,
sidebars, notices, adverts, forms and reader comments. The attribute ``data-part`` tells which
elements start or end the main text.
"""

from __future__ import annotations

import html
import random

MAIN_TAGS = ["article", "main", "div", "div", "section", "td"]
MAIN_NAMES = ["content", "post", "entry-content", "article-body", "story", "main", "text", "post-body", "page-content", "c12", ""]
WRAPPERS = ["", "wrapper", "container", "row", "page", "layout", "inner", "x7"]
ASIDES = {
    "nav": (["nav", "div", "ul", "div"], ["", "menu", "nav", "navbar", "breadcrumb", "main-menu", "links"]),
    "header": (["header", "div", "div"], ["", "header", "masthead", "site-header", "top", "logo"]),
    "footer": (["footer", "div", "div"], ["", "footer", "site-footer", "copyright", "legal", "bottom"]),
    "sidebar": (["aside", "div", "div"], ["", "sidebar", "widget", "related", "popular", "more-stories", "rail"]),
    "notice": (["div", "section", "div"], ["notice", "cookie-banner", "consent", "alert", "newsletter", "popup", "disclaimer"]),
    "advert": (["div", "aside", "section", "ins"], ["ad", "ads", "advert", "banner-ad", "sponsored", "promo", "ad-slot"]),
    "form": (["form", "div"], ["", "search", "login", "subscribe", "contact-form"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion", "responses", "reader-comments"]),
}


def labelled_page(sentences: list[str], rng: random.Random) -> str:
    """One page; ``sentences`` gives its texts."""
    def words(low: int, high: int) -> str:
        text = rng.choice(sentences).split()
        return html.escape(" ".join(text[:rng.randint(low, high)]) or "x")

    def prose() -> str:
        text = html.escape(" ".join(rng.choice(sentences) for _ in range(rng.choice([1, 1, 2, 4, 8]))))
        return text.replace(" ", f' <a href="/x">{words(1, 3)}</a> ', 1) if rng.random() < 0.15 else text

    def element(tag: str, name: str, inside: str, part: str = "") -> str:
        named = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        marked = f' data-part="{part}"' if part else ""
        return f"<{tag}{named}{marked}>{inside}</{tag}>"

    def links(n: int) -> str:
        items = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(n)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " | ".join(items)

    def aside(kind: str) -> str:
        tags, names = ASIDES[kind]
        tag, name = rng.choice(tags), rng.choice(names)
        if not name and tag == "div":
            name = rng.choice(names[1:])
        inside = {
            "nav": lambda: links(rng.randint(3, 9)),
            "header": lambda: f"<h1>{words(1, 4)}</h1>" * rng.randint(0, 1) + f"<p>{words(2, 8)}</p>" + links(3) * rng.randint(0, 1),
            "footer": lambda: f"&copy; {words(1, 12)}" + links(4) * rng.randint(0, 1),
            "sidebar": lambda: f"<h3>{words(1, 3)}</h3>" + (links(5) if rng.random() < 0.6 else f"<p>{prose()}</p>"),
            "notice": lambda: f"<p>{prose()}</p>" if rng.random() < 0.7 else prose(),
            "advert": lambda: prose() if rng.random() < 0.6 else f'<p><a href="/buy">{words(3, 12)}</a></p>',
            "form": lambda: f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button>",
            "comments": lambda: "".join(f'<div class="comment"><b>{words(1, 2)}</b><p>{prose()}</p></div>' for _ in range(rng.randint(1, 5))),
        }[kind]()
        return element(tag, name, inside, "out")

    def body() -> str:
        parts = [f"<h1>{words(3, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([0, 1, 2, 4, 8, 14])):
            kind = rng.random()
            parts.append(f"<h2>{words(2, 8)}</h2>" if kind < 0.1 else f"<blockquote>{prose()}</blockquote>" if kind < 0.15
                         else "<ul>" + "".join(f"<li>{prose()}</li>" for _ in range(3)) + "</ul>" if kind < 0.22
                         else aside(rng.choice(["advert", "sidebar", "notice", "form"])) if kind < 0.28 else f"<p>{prose()}</p>")
        return "".join(parts or [f"<p>{prose()}</p>"])

    tag, name = rng.choice(MAIN_TAGS), rng.choice(MAIN_NAMES)
    if tag in ("div", "td", "section") and name in ("", "c12") and rng.random() < 0.7:
        name = rng.choice(MAIN_NAMES[:8])
    main = element(tag, name, body(), "in")
    if tag == "td":
        main = f"<table><tr>{main}</tr></table>"
    before = "".join(aside(k) for k in ("header", "nav", "notice", "advert", "form", "sidebar") if rng.random() < 0.4)
    after = "".join(aside(k) for k in ("comments", "sidebar", "advert", "form", "nav", "notice", "footer") if rng.random() < 0.4)
    if rng.random() < 0.12:  # no element of its own holds the article
        bare = before * rng.randint(0, 1) + body() + after * rng.randint(0, 1)
        return element(rng.choice(["body", "div"]), "", bare, "in")
    inside = before + main + after
    for _ in range(rng.randint(0, 2)):
        inside = element("div", rng.choice(WRAPPERS), inside)
    return f"<html><head><title>{words(2, 8)}</title></head><body>{inside}</body></html>"
