"""The main text of web pages, by gradient-boosted trees over features of DOM nodes.

A page's block elements become nodes with features of their markup, their ancestors', their
subtree's text and their siblings. The trees give every node the log-odds that its own text is
part of the article. Decoding then picks the likeliest labels without contradictions: on the way
down from the root the article may begin once and, within it, a part may be left out, but below a
part that was left out nothing belongs to the article again.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.boosting import Trees, fit
from chatterlake.llm.page_layouts import labelled_page

#: Elements that stand in a line of text; all others start and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can stand in a head; any other ends a head that was left open.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
#: Elements whose content is never shown as text.
SILENT = frozenset("head script style noscript template title svg iframe object select textarea button option".split())
#: An element that starts ends an open one of these; the search for it stops at an element that holds blocks.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "li", "td")
#: Beginnings of words in class, id and role that name a part of a page.
NAMES = {
    "text": ("content", "article", "post", "entry", "story", "main", "text", "body"),
    "menu": ("nav", "menu", "breadcrumb", "links", "tabs", "pagination"),
    "frame": ("header", "masthead", "top", "logo", "footer", "copyright", "legal", "bottom"),
    "side": ("side", "aside", "widget", "related", "popular", "rail", "recommend"),
    "notice": ("notice", "cookie", "consent", "alert", "newsletter", "popup", "disclaimer", "banner", "modal"),
    "advert": ("ad", "ads", "advert", "sponsor", "promo"),
    "form": ("search", "login", "subscribe", "form", "share"),
    "reader": ("comment", "repl", "discuss", "response", "reader"),
}
GROUPS = {tag: {"nav": "menu", "header": "frame", "footer": "frame", "aside": "side", "form": "form", "article": "text", "main": "text"}.get(tag) for tag in TAGS}
OUTER = [g for g in NAMES if g != "text"]


def groups_of(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    """The parts of a page that an element's tag and names speak of, as bits in the order of NAMES."""
    bits = 0
    tokens = [t for k, v in attributes if k in ("class", "id", "role") and v for t in v.lower().replace("_", "-").replace("-", " ").split()]
    for i, (group, starts) in enumerate(NAMES.items()):
        short = group == "advert"
        if GROUPS.get(tag) == group or any(t in starts[:2] or t.startswith(starts[2:]) if short else t.startswith(starts) for t in tokens):
            bits |= 1 << i
    return bits


class Page(HTMLParser):
    """A page's block elements in document order, and its pieces of text with their element."""

    def __init__(self, markup: str) -> None:
        super().__init__(convert_charrefs=True)
        #: Per node: parent, tag, groups, depth, data-part; own and linked characters, punctuation.
        self.parents, self.tags, self.groups, self.depths, self.parts = [-1], ["#"], [0], [0], [""]
        self.chars, self.linked, self.marks = [0], [0], [0]
        #: Texts with their node; a new block begins where the number of the block changes.
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.block, self.silent, self.links = [0], 0, "", 0
        #: Whether the silent element stands in a head, and the elements that are open in it, itself first.
        self.in_head, self.hidden = False, []
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if self.silent == "head" and tag in IN_HEAD & SILENT - {"head"}:
                self.silent, self.in_head, self.hidden = tag, True, []
            if self.silent != "head" and tag not in VOID:
                self.hidden.append(tag)
            if tag != "body" and (self.silent != "head" or tag in IN_HEAD):
                return
            self.silent, self.in_head = "", False
        if tag in SILENT:
            self.silent, self.hidden = tag, [tag]
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        elif tag not in INLINE or groups_of("", attrs) & ~1:
            if tag not in INLINE:
                self.block += 1
                self._end({"p"} | ENDS.get(tag, set()), tag)
            if tag in VOID:
                return
            self.open.append(len(self.tags))
            self.parents.append(self.open[-2])
            self.tags.append(tag)
            self.groups.append(groups_of(tag, attrs))
            self.depths.append(len(self.open) - 1)
            self.parts.append(next((v for k, v in attrs if k == "data-part"), "") or "")
            for counts in (self.chars, self.linked, self.marks):
                counts.append(0)

    def _end(self, tags: set[str], new: str) -> None:
        """Closes the innermost open element of ``tags`` that ``new`` ends by starting."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                del self.open[i:]
                if new not in ENDS or tag != "p":
                    return
            elif tag in ("ul", "ol", "dl", "table") or new not in ENDS and tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == "head" and (self.in_head or self.silent == "head"):
                self.silent, self.in_head = "", False
                return
            if self.silent == "head":
                return
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
                if not self.hidden:
                    self.silent, self.in_head = "head" if self.in_head else "", False
                return
            if self.in_head or tag in INLINE or tag not in {self.tags[i] for i in self.open}:
                return
            self.silent = ""  # the element was left open, but the one around it ends here
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self.block += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.tags[self.open[i]] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        node = self.open[-1]
        self.texts.append((node, self.block, data))
        size = len(data.strip())
        self.chars[node] += size
        self.linked[node] += size * self.links
        self.marks[node] += data.count(".") + data.count(",")


def features(page: Page) -> np.ndarray:
    """One row per node."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own = np.array([page.chars, page.linked, page.marks], float)
    below, seen, children = own.copy(), [0] * n, np.bincount(parents[1:], minlength=n)
    around = np.zeros(n, np.int64)
    paragraphs, index = np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        below[:, parents[i]] += below[:, i]
    for i in range(1, n):
        p = page.parents[i]
        around[i] = around[p] | page.groups[p]
        index[i] = seen[p]
        seen[p] += 1
        paragraphs[p] += page.tags[i] == "p"
    groups, total = np.array(page.groups), max(1.0, below[0, 0])
    siblings = np.where(parents >= 0, children[parents], 1)
    bits = lambda g: [(g >> i & 1).astype(float) for i in range(len(NAMES))]
    up = np.maximum(parents, 0)
    return np.array([
        *([t == tag for t in page.tags] for tag in TAGS), *bits(groups), *bits(around),
        page.depths, own[0], below[0], below[0] / total, below[1] / (below[0] + 1), below[2] / (below[0] + 1), children, paragraphs,
        siblings, index / siblings, paragraphs[up], below[0, up] / total, below[1, up] / (below[0, up] + 1),
    ], float).T


def decode(parents: list[int], odds: list[float]) -> list[bool]:
    """Which nodes belong to the article, by the likeliest labels without contradictions.

    ``odds`` is every node's gain from being in the article. States: before the article, in it,
    left out of it; a child of a node may stay in its state or go on to the next.
    """
    n = len(parents)
    before, inside = [0.0] * n, list(odds)
    for i in range(n - 1, 0, -1):  # children come after their parents; being left out gains nothing
        before[parents[i]] += max(before[i], inside[i])
        inside[parents[i]] += max(inside[i], 0.0)
    state = [0 if before[0] >= inside[0] else 1] + [2] * (n - 1)
    for i in range(1, n):
        above = state[parents[i]]
        state[i] = (0 if before[i] >= inside[i] else 1) if above == 0 else (1 if inside[i] > 0 else 2) if above == 1 else 2
    return [s == 1 for s in state]


def article_text(page: Page, chosen: list[bool]) -> str:
    """The chosen nodes' text: a line for each block, with single spaces."""
    lines: list[list[str]] = []
    last = None
    for node, block, text in page.texts:
        if chosen[node]:
            if block != last:
                lines.append([])
                last = block
            lines[-1].append(text)
    return "\n".join(line for parts in lines if (line := " ".join("".join(parts).split())))


def labels(page: Page) -> np.ndarray:
    """Whether each node of a page with ``data-part`` marks belongs to its main text."""
    inside = [False] * len(page.tags)
    for i in range(1, len(inside)):
        inside[i] = page.parts[i] == "in" or inside[page.parents[i]] and page.parts[i] != "out"
    return np.array(inside)


def train(sentences: list[str], pages: int = 1_500, seed: int = 1) -> Trees:
    """Trees fitted to ``pages`` pages laid out by rule from ``sentences``."""
    rng = random.Random(seed)
    made = [Page(labelled_page(sentences or ["Words stand here."], rng)) for _ in range(pages)]
    with_text = [np.array(p.chars) > 0 for p in made]
    return fit(np.concatenate([features(p)[t] for p, t in zip(made, with_text)]), np.concatenate([labels(p)[t] for p, t in zip(made, with_text)]).astype(float))


def extract(markups: list[str | None], trees: Trees) -> list[str]:
    """Each page's main text; empty for null, empty or text-free pages."""
    pages = [Page(m or "") for m in markups]
    odds = trees.score(np.concatenate([features(p) for p in pages])) if pages else []
    out, at = [], 0
    for page in pages:
        own = odds[at:at + len(page.tags)]
        at += len(page.tags)
        # Long texts weigh more than short ones; nodes without text of their own say nothing.
        gains = [o * math.log1p(c) if c else 0.0 for o, c in zip(own.tolist(), page.chars)]
        out.append(article_text(page, decode(page.parents, gains)))
    return out


def sample_sentences(pages: DataFrame, most: int = 300) -> list[str]:
    """Passages of up to 200 characters from at most ``most`` pages, chosen by a hash of the page."""
    rows = pages.where("html IS NOT NULL").select(F.xxhash64("html").alias("at"), F.substring(
        F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style).*?</\1>|<[^>]*>", " "), r"[\s<>&;]+", " "), 100, 200).alias("text")
    ).orderBy("at", "text").limit(most).collect()
    return [r["text"] for r in rows if r["text"].strip()]


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; columns besides page_id, url and html are ignored."""
    held = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = extract(part.column("html").to_pylist(), held.value)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ids = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{ids}, text string")


def page_texts(spark, root: str) -> DataFrame:
    """The main text of every page under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_main_text(pages, train(sample_sentences(pages))).withColumn("n_chars", F.length("text").cast("long"))
