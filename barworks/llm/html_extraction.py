"""Extracts the main text of web pages.

A page's parts are its block elements in order.  What the markup names as
furniture (menus, forms, adverts and the like) is left out at once.  Other
boxes are judged by the site: a box that recurs, word for word, on a good share
of a host's pages is part of its template and goes too.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.arrow import append_columns
from barworks.llm.columns import written
from barworks.operators.joins import join_per_key
from barworks.sources.tables import fits_broadcast

# Elements without text that a reader came for.
FURNITURE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
             "object", "script", "select", "style", "svg", "template", "textarea"}
# What may stand first on a page, in its head.
HEAD = {"base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"}
# Names (class, id or role) of such text, alone or with a word for its place.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal",
                   "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
                   "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
PLACE_NAMES = {"area", "bar", "block", "bottom", "box", "container", "inner", "left", "links", "list", "page", "posts",
               "right", "section", "site", "top", "widget", "wrapper"}
# Names that an author would hardly give to a part of an article.  Under the
# others, only what consists mostly of links is furniture there.
SURE_NAMES = {"ad", "ads", "advert", "advertisement", "comments", "consent", "cookie", "cookies", "disqus", "navbar",
              "newsletter", "popup", "signup", "sponsored", "subscribe", "toolbar"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that hold running text; others group them into boxes.
FLOW = {"article", "blockquote", "body", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
        "html", "li", "main", "p", "pre", "td", "th", "tr"}
# Pages of a host, with different main texts, that must share a box.
TEMPLATE_PAGES = 10
# The share of the host's pages that these must be, too: on a large host, many
# articles have a list or table in common.  What an author put inside a marked
# article is template only if most pages have it.
TEMPLATE_SHARE = 0.05
ARTICLE_SHARE = 0.5
# Hosts whose template boxes, a few numbers each, are sent to every executor.
MAX_BROADCAST_HOSTS = 100_000


def furniture_names(attrs: list) -> set[str]:
    """The words that make a whole name of an element one of furniture:
    "cookie-banner" and "site-nav" are, "share-price" and "ad-hoc" are not."""
    found = set()
    for name in " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v).split():
        words = set(filter(None, re.split(r"[^a-z0-9]+", name)))
        if words <= FURNITURE_NAMES | PLACE_NAMES:
            found |= words & FURNITURE_NAMES
    return found


class _Page(HTMLParser):
    """Collects blocks as (text, in an article?, boxes around it)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.open, self.words, self.boxes = [], [], [], 0
        # Characters of text and of link text in doubtful parts of an article.
        self.doubtful: list[list[int]] = []
        self.feed(html)
        self.close()
        self.end_block()
        links = {k for k, (text, linked) in enumerate(self.doubtful) if 2 * linked >= text}
        self.blocks = [block for *block, doubts in self.blocks if not links.intersection(doubts)]

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((text, any(tag in ("article", "main") for tag, *_ in self.open),
                                [box for *_, box in self.open if box],
                                [doubt for _, _, doubt, _ in self.open if doubt is not None]))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag not in HEAD:  # a head without an end ends here
            self.leave("head")
        if tag == "p":  # a paragraph ends where the next begins
            self.leave("p", {"td", "li", "div", "article", "section", "blockquote"})
        if tag in VOID:
            return
        inside = any(t in ("article", "main") for t, *_ in self.open)
        names = furniture_names(attrs) if tag not in ("html", "body", "article", "main") else set()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        furniture = (tag in FURNITURE or tag == "header" and not inside or hidden
                     or bool(names & SURE_NAMES if inside else names))
        doubt = None
        if names and not furniture:
            doubt = len(self.doubtful)
            self.doubtful.append([0, 0])
        box = 0
        if tag not in INLINE and tag not in FLOW:
            self.boxes += 1
            box = self.boxes
        self.open.append((tag, furniture, doubt, box))

    def leave(self, tag: str, within: set[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not any(furniture for _, furniture, *_ in self.open):
            self.words.append(data)
            size, linked = len(data.strip()), any(tag == "a" for tag, *_ in self.open)
            for _, _, doubt, _ in self.open:
                if doubt is not None:
                    self.doubtful[doubt][0] += size
                    self.doubtful[doubt][1] += size * linked


def page_blocks(html: str | None) -> list[tuple[str, list[tuple[str, bool]]]]:
    """The blocks of a page's article, or of the whole page if it marks none,
    each with the boxes around it: their texts, and whether in an article.

    A box with most of the text is the article itself and not listed."""
    blocks = _Page(html or "").blocks
    if any(inside for _, inside, _ in blocks):
        blocks = [b for b in blocks if b[1]]
    parts: dict[int, list[str]] = {}
    for text, _, boxes in blocks:
        for box in boxes:
            parts.setdefault(box, []).append(text)
    half = sum(len(text) for text, *_ in blocks) / 2
    small = {box: "\n".join(texts) for box, texts in parts.items() if sum(map(len, texts)) <= half}
    return [(text, [(small[b], inside) for b in boxes if b in small]) for text, inside, boxes in blocks]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def extract(pages: DataFrame, html: str = "html", url: str = "url", template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``pages`` with the main ``text`` in place of the HTML: blocks joined
    by an empty line, white space within a block made one space.

    A null or empty page, or one without main text, gives an empty text.
    Pages without a URL count as one host.  Copies of a page count once when
    boxes are counted, so repeated rows cannot make an article look like a
    template."""
    def parse(part: pa.RecordBatch) -> list[pa.Array]:
        rows = [[{"text": text, "boxes": [{"digest": _digest(box), "inside": inside} for box, inside in boxes]}
                 for text, boxes in page_blocks(page)] for page in part.column(html).to_pylist()]
        box = pa.struct([("digest", pa.int64()), ("inside", pa.bool_())])
        return [pa.array(rows, pa.list_(pa.struct([("text", pa.string()), ("boxes", pa.list_(box))])))]

    schema = pages.sparkSession.createDataFrame(
        [], "_blocks array<struct<text:string,boxes:array<struct<digest:bigint,inside:boolean>>>>").schema
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z]+://)?([^/:?#]*)", 1)), F.lit(""))
    parsed = written(append_columns(pages, html, list(schema.fields), lambda: parse).drop(html)
                     .withColumns({"_host": host, "_page": F.xxhash64(F.col("_blocks.text"))}), "blocks")
    # Each page also counts for a null box, which so has the number of the host's pages.
    found = F.concat(F.array_distinct(F.flatten("_blocks.boxes")), F.array(F.lit(None)))
    counts = written(parsed.select("_host", "_page", F.explode(found).alias("_box")).groupBy("_host", "_box")
                     .agg(F.count_distinct("_page").alias("n")).filter(F.col("n") >= template_pages), "box-counts")
    hosts = counts.filter("_box IS NULL").select("_host", F.col("n").alias("n_pages"))
    share = F.when(F.col("_box.inside"), ARTICLE_SHARE).otherwise(TEMPLATE_SHARE)
    # Boxes need a share of the pages, so a host has few, whatever its size.
    gone = written(counts.filter("_box IS NOT NULL").join(hosts, "_host").filter(F.col("n") >= share * F.col("n_pages"))
                   .groupBy("_host").agg(F.collect_set("_box").alias("_gone")), "templates")
    left = F.filter("_blocks", lambda b: F.col("_gone").isNull() | ~F.arrays_overlap(b["boxes"], F.col("_gone")))
    # Few hosts with a template are broadcast, so that no text is shuffled.
    return (join_per_key(parsed, gone, "_host", "left", fits_broadcast(gone, MAX_BROADCAST_HOSTS), salt_columns=["_page"])
            .withColumn("text", F.array_join(F.transform(left, lambda b: b["text"]), "\n\n"))
            .drop("_host", "_page", "_blocks", "_gone"))
