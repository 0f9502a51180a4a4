"""Extract the main text of web pages by tag-path ratios.

Every block of text has a path: the tags, with their classes and ids, from the
root of the page to the block.  Blocks of an article share few paths and hold
long, punctuated text; menus, notices and links share paths with short text.
For each path the text length and the punctuation per block are aggregated,
smoothed over the blocks in page order, fused into one score and compared with
a threshold.  The element that holds the selected paths is the article, and all
its blocks are kept but for those marked as something else.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.sources.tables import table_path

#: A comment, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|object|annotation|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    # A quote opens a value only after an equals sign; elsewhere, as in title=don't, it is a character like others.
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>"
    r"|<[/!?]?[a-z][^>]*+>|<[!?/][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?。，、！？…]")

#: Text of two sentences or more, or one long sentence, as in a linked quotation.
SENTENCES = re.compile(r"[.!?…][\"'”’»)]*\s+\S.*[.!?…][\"'”’»)]*\Z|\A.{80,}[.!?…][\"'”’»)]*\Z", re.S)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms msqrt msub msubsup msup mtext munder semantics".split())
#: Elements that a new element of the named kinds closes.
CLOSED_BY_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements and roles that never hold article text.
ASIDE_TAGS = frozenset("nav aside footer form button dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
#: Words of classes and ids that mark menus, notices, adverts, forms and reader comments.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion disqus "
    "footer form gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split())
MAIN_TAGS = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names that are also topics; as the id of a section they come from its title.
TOPICS = frozenset("copyright discussion login navigation notice related search share sharing social".split())
#: Words behind the one that says what an element is, as in comment-list or footer-links.
PARTS_OF = frozenset(
    "area articles author bar block body bottom box btn button buttons col column container content group header icons inner item items left legal "
    "link links list main message outer panel posts primary region right row secondary section slot stories text thread title top unit wrap wrapper".split())
#: Names of a page's own header, which an article can have too.
PAGE_HEADER = frozenset("header masthead".split())
#: A line that states who owns the page.
COPYRIGHT_LINE = re.compile(r"(?:copyright\s*)?(?:©|\(c\)|(?<=copyright )\d{4}).{0,200}\Z", re.I | re.S)
#: A name that begins so tells how a page is laid out, not what the element is.
LAYOUT = frozenset("has no with without".split())
#: Weight of the score of text in an element whose name marks it as no article text.
MARKED = 0.3

#: Weights of a block's neighbours, nearest last, when path scores are smoothed.
NEIGHBOURS = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
#: A path with more of its text in links is a list of links.
LINKED = 0.5


@dataclass
class Block:
    path: tuple[str, ...]
    aside: bool
    marks: tuple[tuple[str, ...], ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _names(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Class and id of an element as part of its path, whether it is no article text, and whether its names say so."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    named = f"{values.get('class', '')} {values.get('id', '')}".strip()
    hidden = "display:none" in values.get("style", "").replace(" ", "").lower() or values.get("aria-hidden") == "true"
    marked = False
    if tag not in MAIN_TAGS | HEADINGS:
        for kind in ("class", "id"):
            listed = ASIDE_NAMES - TOPICS if kind == "id" and tag == "section" else ASIDE_NAMES
            for name in values.get(kind, "").split():
                parts = [p.lower() for p in NAME_PART.findall(name)]
                if not parts or parts[0] in LAYOUT:
                    continue
                # The last word says what the element is: copyright-law is about law, site-footer is a footer.
                while len(parts) > 1 and parts[-1] in PARTS_OF and parts[-1] not in listed:
                    parts.pop()
                marked |= parts[-1] in listed
    return named, hidden or values.get("role", "").lower() in ASIDE_ROLES, marked


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page in page order; tags left open are closed as browsers close them."""
    # Tag, step of the path, whether it or an element around it is no article text, and whether its names say so.
    open_: list[tuple[str, str, bool, bool]] = []
    found: list[Block] = []
    block = None

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            steps = tuple(step for tag, step, _, _ in open_ if tag not in INLINE)
            marks = tuple(tuple(o[1] for o in open_[: i + 1]) for i, o in enumerate(open_) if o[3])
            block = Block(steps, bool(open_) and open_[-1][2], marks)
            found.append(block)
        block.parts.append(text)
        if any(o[0] == "a" for o in open_):
            block.linked += len(text.strip())

    def close(at: int) -> None:
        del open_[at:]

    last = 0
    for m in MARKUP.finditer(page):
        if m.start() > last:
            text = page[last : m.start()]
            if block is not None or not text.isspace():
                add(text)
        last = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "td", "th") and block is not None:
            block.parts.append(" ")
        if tag not in INLINE:
            block = None
        if m["end"]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if at is not None:
                close(at)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            # A paragraph ends where the next block begins, and takes the inline elements left open in it along.
            at = next((i for i, o in enumerate(open_) if o[0] == "p"), None)
            if at is not None:
                close(at)
        if tag in CLOSED_BY_LIKE:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in CLOSED_BY_LIKE[tag]:
                    close(i)
                    break
                if open_[i][0] in ("ul", "ol", "dl", "table", "select"):
                    break
        if m["attributes"].rstrip().endswith("/") and tag not in INLINE:
            continue
        named, aside, marked = _names(tag, m["attributes"]) if m["attributes"].strip() else ("", False, False)
        inside = bool(open_) and open_[-1][2]
        in_article = any(t in ("article", "main") for t, *_ in open_)
        page_header = tag == "header" or (tag in ("div", "section", "table") and not PAGE_HEADER.isdisjoint(named.lower().split()))
        aside = tag in ASIDE_TAGS or (page_header and not in_article) or (aside and tag not in MAIN_TAGS)
        open_.append((tag, f"{tag}.{named}" if named else tag, inside or aside, marked))
    if last < len(page):
        add(page[last:])
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in found if b.text]


def _tag(step: str) -> str:
    return step.partition(".")[0]


def _selected(own: list[Block]) -> list[Block]:
    """The blocks whose tag paths score as article text."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in own:
        length[b.path] += max(len(b.text) - b.linked, 0)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        count[b.path] += 1
    ratios = np.array([[length[b.path] / count[b.path], marks[b.path] / count[b.path]] for b in own])
    padded = np.pad(ratios, ((2, 2), (0, 0)), mode="edge")
    smooth = sum(w * padded[i : i + len(own)] for i, w in enumerate(NEIGHBOURS))
    fused = smooth[:, 0] * (1 + smooth[:, 1]) * np.array([MARKED if b.marks else 1 for b in own])
    score = defaultdict(float)
    for b, s in zip(own, fused):
        score[b.path] += s / count[b.path]
    threshold = min(fused.mean(), fused.std() or fused.mean())
    return [b for b in own if score[b.path] >= threshold] or own


def content(found: list[Block]) -> list[Block]:
    """Select the blocks of the article by the scores of their tag paths."""
    own = [b for b in found if not b.aside]
    if not own:
        return []
    # An element marked by its names goes, unless it holds most of the text that scores high all the same.
    chosen, held = _selected(own), defaultdict(int)
    for b in chosen:
        for mark in b.marks:
            held[mark] += len(b.text)
    most = sum(len(b.text) for b in chosen) / 2
    own = [replace(b, marks=()) for b in own if all(held[mark] > most for mark in b.marks)]
    if not own:
        return []
    chosen = _selected(own)
    # The article's element holds all selected text; an article or main element around it is taken whole.
    root = tuple(os.path.commonprefix([b.path[:-1] for b in chosen]))
    whole = [i for i, step in enumerate(root) if _tag(step) in ("article", "main")]
    root = root[: whole[-1] + 1] if whole else root
    # A title may stand beside the element that holds the text.
    inside = [b for b in own if b.path[: len(root)] == root or (b.path and _tag(b.path[-1]) == "h1" and b.path[:-1] == root[: len(b.path) - 1])]
    inside = [b for b in inside if any(_tag(step) in ("article", "main") for step in b.path) or not COPYRIGHT_LINE.match(b.text)]
    text, linked = defaultdict(int), defaultdict(int)
    for b in inside:
        text[b.path] += len(b.text)
        linked[b.path] += 0 if SENTENCES.search(b.text) else b.linked
    # Paths that mostly hold links without sentences are lists of links, but a linked heading belongs to the text that follows it.
    kept, follows = [], False
    for b in reversed(inside):
        heading = bool(b.path) and _tag(b.path[-1]) in HEADINGS
        follows = linked[b.path] <= LINKED * text[b.path] or (heading and follows)
        if follows:
            kept.append(b)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, an empty line between them.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page, or one without an article, gives an empty
    text; plain text without tags is one block.
    """
    return "\n\n".join(b.text for b in content(blocks(page or "")))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its code points; columns of these names are replaced."""

    @F.pandas_udf("string")
    def extracted(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    rest = [c for c in pages.columns if c not in ("text", "n_chars")]
    return pages.select(*rest, extracted(html_col).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the page table."""
    return extract_main_text(spark.read.parquet(table_path(root, "pages"))).select("page_id", "url", "text", "n_chars")
