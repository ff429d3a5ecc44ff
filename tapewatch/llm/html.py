"""Main text of web pages by two-pass block rules.

The first pass decides blocks by where they stand, by stop-word density, length
and link density; the second gives undecided blocks the label of their nearest
decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapewatch.session import ship_package
from tapewatch.tables import table_path

#: Markup, elements whose content is no text, or text. A quoted value ends where an attribute can end; a tag in which
#: a quote is left open ends at the next angle bracket. No part is read twice, so broken pages take linear time.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|math|iframe|object|title|textarea|select)\b.*?(?:</\1\s*>|$)"""
    r"""|<[!?/]?[a-zA-Z](?:[^'"<>]++|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))*+>|<[!?/]?[a-zA-Z][^<>]*+>?|[^<]+|<""", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=>])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements that may hold blocks; the others that end a block.
CONTAINERS = set("html head body main article section div nav header footer aside form fieldset ul ol dl table "
                 "figure details dialog menu button blockquote".split())
BREAKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr legend summary".split())
#: Elements, and words in class, id or role, that hold no main text.
ASIDE = set("head nav header footer aside menu button dialog".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo nav navbar navigation menu breadcrumb "
                  "breadcrumbs header footer sidebar aside widget related share social cookie cookies consent gdpr notice "
                  "banner alert popup modal newsletter subscribe comment comments disqus reply replies login search "
                  "complementary contentinfo dialog".split())
#: Parts of names that tell what a page has or does, not what an element is, as in has-sidebar or comments-open.
STATES = set("has with no without open opened closed enabled disabled".split())

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset((
    "the", "of", "and", "to", "in", "that", "is", "a", "der", "die", "und", "den", "von", "zu", "das", "ist",
    "le", "la", "les", "de", "des", "et", "un", "est", "el", "que", "y", "los", "en", "se"))

SHORT_WORDS = 10
STOP_DENSITY = 0.1
LINK_DENSITY = 0.5


@dataclass
class Block:
    """Text between two block borders: where it stands and how much of it is linked.

    ``form`` is the number of the outermost form around it, 0 without one.
    """

    aside: bool
    article: bool
    form: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    text: str = ""


def names_aside(element: str, tag: str) -> bool:
    """Whether a tag's class, id or role says that the element holds no main text.

    A name counts if it, or its first or last part, is one of the words. Elements
    that hold the page or its text are exempt, but for comments marked up as articles.
    """
    if element in ("html", "body", "main"):
        return False
    for match in NAMES.finditer(tag):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            parts = re.split(r"[^a-z0-9]+", name)
            if element == "article":
                if name in ("comment", "reply"):
                    return True
            elif not STATES.intersection(parts) and (name in ASIDE_WORDS or parts[0] in ASIDE_WORDS or parts[-1] in ASIDE_WORDS):
                return True
    return False


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks with text; broken markup ends where it can."""
    found: list[Block] = []
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    block, link, forms = Block(False, False, 0), False, 0
    for token in TOKEN.finditer(html):
        raw = token.group()
        if raw[0] != "<" or len(raw) == 1:
            text = unescape(raw)
            block.pieces.append(text)
            block.linked += len(text) * link
            continue
        tag = TAG.match(raw)
        if not tag or token.group(1):
            continue
        closes, name = tag[1], tag[2].lower()
        if name == "a":
            link = not closes
            block.links += link
        elif name == "br":
            block.pieces.append(" ")
        elif name in BREAKS:
            found.append(block)
            _, aside, article, form = stack[-1]
            if not closes:
                if name == "form" and not form:
                    forms += 1
                    form = forms
                aside = name != "main" and (aside or name in ASIDE or names_aside(name, raw)) or bool(HIDDEN.search(raw))
                article = article or name in ("article", "main")
                if name in CONTAINERS:
                    stack.append((name, aside, article, form))
            elif name in CONTAINERS and any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
                _, aside, article, form = stack[-1]
            block, link = Block(aside, article, form), False
    found.append(block)
    for b in found:
        b.text = " ".join("".join(b.pieces).split())
    return [b for b in found if b.text]


def judge(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short or has too few stop words to tell."""
    words = block.text.lower().split()
    if block.aside or (block.links > 1 and block.linked > LINK_DENSITY * len(block.text)):
        return False
    if len(words) >= SHORT_WORDS and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return True
    return None


def main_text(html: str) -> str:
    """The page's main blocks in order, one per line."""
    page = blocks(html)
    verdicts = [judge(b) for b in page]
    # A form is no main text, unless it is wrapped around the page and so holds most of its text.
    good = [(b.form, len(b.text)) for b, verdict in zip(page, verdicts, strict=True) if verdict]
    for form in {b.form for b in page} - {0}:
        if 2 * sum(n for own, n in good if own == form) <= sum(n for _, n in good):
            verdicts = [False if b.form == form else verdict for b, verdict in zip(page, verdicts, strict=True)]
    if any(b.article and verdict is not False for b, verdict in zip(page, verdicts, strict=True)):
        page, verdicts = zip(*((b, verdict) for b, verdict in zip(page, verdicts, strict=True) if b.article), strict=True)
    nearest, last = [], None
    for verdict in verdicts:
        last = verdict if verdict is not None else last
        nearest.append(last)
    last = None
    for k in range(len(page) - 1, -1, -1):
        last = verdicts[k] if verdicts[k] is not None else last
        if verdicts[k] is None:
            # Inside an article only good neighbours count: its short lines are text unless marked otherwise.
            nearest[k] = page[k].article or bool(nearest[k]) or bool(last) or (nearest[k] is None and last is None)
    return "\n".join(b.text for b, keep in zip(page, nearest, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs page_id, url and html. Null and empty pages, and pages of
    nothing but menus and notices, give an empty text; repeated rows stay, and no
    rows give none. Pages of any length are read whole, one at a time. Returns
    page_id, url, text and n_chars.
    """
    ship_package(pages.sparkSession)
    frame = pages.select("page_id", "url", "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    page_id = frame.schema["page_id"].dataType.simpleString()
    return frame.mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars bigint")


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
