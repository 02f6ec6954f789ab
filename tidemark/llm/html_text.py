"""The main text of web pages, by a style tree of every site.

The pages of a host are merged into one tree of elements (tag and class, from
the root down). An element's importance is the larger of two entropies over
the pages that have it: that of its presentation (which children it has) and
that of its content. Pages with the same text count as one page, so copies do
not make their own text look like a part of the site. Elements that look and
read the same everywhere have low importance and are removed from every page,
inside an article too. Some elements declare what they are: text outside an
``article`` or ``main`` doesn't count on pages that have one, and menus,
adverts, notices, forms and reader comments never do, even when their text
changes from page to page.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, spare_prefix
from tidemark.llm.urls import url_host

LEAST_IMPORTANCE = 0.3
# An element inside an article must be the same on at least this many different pages to be removed.
FEWEST_PAGES = 4
IN_ARTICLE = r">(article|main)([.>]|$)"

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(("article", "main"))
# Classes of these describe the layout of the whole page.
ROOT_TAGS = frozenset(("html", "body"))
NOISE_TAGS = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
# Whole classes or ids that declare an element to be no part of the article, with "_" written as "-".
NOISE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored subscribe widget "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner-ad comment-body comment-form comment-list comment-respond "
    "comments-area comments-section consent-banner cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread footer-menu left-sidebar "
    "main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-form newsletter-signup page-footer post-comments post-navigation "
    "related-articles related-links related-posts right-sidebar share-buttons share-links sidebar-left sidebar-right site-footer site-nav "
    "site-navigation social-links social-share sponsored-content subscribe-form widget-area".split()
)
HEADER_NAMES = frozenset("header page-header site-header".split())
# Starting one of these ends an open element of the same family.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
SCOPES = frozenset("article aside body div dl footer form header html main nav ol section table td th ul".split())


@dataclass(slots=True)
class _Element:
    """What an element declares about itself; its role also depends on the elements around and inside it."""

    parent: int
    path: str
    noise_tag: bool = False
    noise_name: bool = False
    header_tag: bool = False
    header_name: bool = False
    content: bool = False
    holds_article: bool = False


class _Page(HTMLParser):
    """Blocks of text with the element that holds them, and the page's elements for the style tree."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag, place in elements
        self.elements: list[_Element] = [_Element(0, "")]
        self.found: list[tuple[int, str]] = []  # place in elements, text
        self.children: dict[str, list[str]] = {}
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        roles = self._roles()
        self.blocks = [(self.elements[at].path, roles[at], text) for at, text in self.found]  # path, role, text

    def _roles(self) -> list[str]:
        """Of every element: content, noise or, when undeclared, an empty text."""
        roles = [""]
        for e in self.elements[1:]:
            role = roles[e.parent]
            if role != "noise":
                if e.noise_tag or (e.noise_name and not e.holds_article) or (
                    role != "content" and (e.header_tag or (e.header_name and not e.holds_article))
                ):
                    role = "noise"
                elif e.content:
                    role = "content"
            roles.append(role)
        return roles

    def _here(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append((self._here(), text))

    def _close(self, tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag not in INLINE:
            self._close(("p",), SCOPES)
        if tag in ENDS:
            self._close(ENDS[tag], SCOPES - set(ENDS[tag]))
        parent = self._here()
        path = self.elements[parent].path
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id")).lower().split()
        declared = set() if tag in ROOT_TAGS else {name.replace("_", "-") for name in names}
        # Ids and numbers in classes often name one page only, as "post-17" does.
        classes = " ".join(value or "" for name, value in attrs if name == "class").lower()
        style = ".".join([tag, *sorted(re.sub(r"\d+", "0", classes).replace(">", "").split())])
        if tag not in INLINE:
            self.children.setdefault(path, []).append(style)
            path = f"{path}>{style}"
        element = _Element(parent, path, tag in NOISE_TAGS, not declared.isdisjoint(NOISE_NAMES), tag == "header", not declared.isdisjoint(HEADER_NAMES), tag in CONTENT_TAGS)
        if element.content and not element.noise_name:
            for _, at in reversed(self.open):
                if self.elements[at].holds_article:
                    break
                self.elements[at].holds_article = True
        self.open.append((tag, len(self.elements)))
        self.elements.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close((tag,), frozenset() if tag in SCOPES else SCOPES)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _branches(path: str) -> list[str]:
    parts = path.split(">")
    return [">".join(parts[:n]) for n in range(2, len(parts) + 1)]


def _page_nodes(html: str) -> list[dict]:
    """Each element that holds text and is no declared noise: its path, and hashes of its children, of its text and of the page's text."""
    page = _Page(html)
    whole = "\n".join(text for _, role, text in page.blocks if role != "noise").encode("utf-8", "replace")
    copy = int.from_bytes(blake2b(whole, digest_size=8).digest(), signed=True)
    texts: dict[str, list[str]] = {}
    for path, role, text in page.blocks:
        if role != "noise":
            for branch in _branches(path):
                texts.setdefault(branch, []).append(text)
    return [{"path": path, "look": zlib.crc32(" ".join(page.children.get(path, [])).encode()), "content": zlib.crc32("\n".join(text).encode("utf-8", "replace")), "page": copy}
            for path, text in texts.items()]


def _main_text(html: str, unimportant: set[str]) -> str:
    blocks = [(path, role, text) for path, role, text in _Page(html).blocks if role != "noise"]
    article = [block for block in blocks if block[1] == "content"]
    chosen = [(set(_branches(path)), text) for path, _, text in article or blocks]
    if chosen and unimportant:
        # An element around all of the text says nothing about which part matters.
        unimportant = unimportant - set.intersection(*(branches for branches, _ in chosen))
    return "\n".join(text for branches, text in chosen if not unimportant & branches)


def _nodes(html: Column) -> Column:
    def of_pages(pages: pa.Array) -> pa.Array:
        node = pa.struct([("path", pa.string()), ("look", pa.int64()), ("content", pa.int64()), ("page", pa.int64())])
        return pa.array([_page_nodes(page.as_py() or "") for page in pages], pa.list_(node))

    return F.arrow_udf(of_pages, "array<struct<path: string, look: long, content: long, page: long>>")(html)


def _cleaned(html: Column, unimportant: Column) -> Column:
    def of_pages(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([_main_text(page.as_py() or "", set(low.as_py() or ())) for page, low in zip(pages, paths)], pa.string())

    return F.arrow_udf(of_pages, "string")(html, unimportant)


def style_tree(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, path, n_pages, importance`` of every element of each site that holds text and is no declared noise.

    The importance lies between 0 (the same on all pages) and 1 (different on
    every page, or on one page only). Pages of a site with the same text
    count once.
    """
    nodes = (
        pages.select(url_host(F.col(url)).alias("host"), F.explode(_nodes(F.col(html))).alias("node")).select("host", "node.*")
        .groupBy("host", "page", "path").agg(F.min("look").alias("look"), F.min("content").alias("content"))
    )
    # Each page counts once for the element's look and once for its content.
    seen = nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit("look").alias("kind"), F.col("look").alias("value")), F.struct(F.lit("content").alias("kind"), F.col("content").alias("value"))
    )).alias("s")).groupBy("host", "path", "s.kind", "s.value").agg(F.count("*").alias("n"))
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.log(F.sum("n"))
    return (
        seen.groupBy("host", "path", "kind").agg(F.sum("n").alias("n_pages"), F.when(F.sum("n") > 1, entropy).otherwise(1.0).alias("entropy"))
        .groupBy("host", "path").agg(F.max("n_pages").alias("n_pages"), F.max("entropy").alias("importance"))
    )


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text", least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """``pages`` with the main text of each page in column ``into`` (replaced if it exists).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break in page order. A page with an
    ``article`` or ``main`` gives the text of these, any other page all text
    but declared noise; both lose what the site's tree finds unimportant. Null
    and empty pages give an empty text; pages without a host form one site.
    Other columns and repeated rows stay, whatever the columns are called.

    A site's unimportant elements travel as one list. Only paths that read the
    same on several pages get there, so the list grows with the site's
    templates and not with its pages.
    """
    own = spare_prefix(pages)
    host, low = f"{own}host", f"{own}low"
    unimportant = (F.col("importance") < least_importance) & ((F.col("n_pages") >= FEWEST_PAGES) | ~F.col("path").rlike(IN_ARTICLE))
    noise = saved(style_tree(pages, url, html).where(unimportant).groupBy("host").agg(F.collect_set("path").alias("paths")), "site-noise")
    joined = pages.withColumn(host, url_host(F.col(url))).join(noise.select(F.col("host").alias(host), F.col("paths").alias(low)), host, "left")
    return joined.withColumn(into, _cleaned(F.col(html), F.col(low))).drop(host, low)
