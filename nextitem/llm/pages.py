"""Main text of web pages, with the templates of each site removed.

What a site repeats on many of its pages is its template. Elements are
hashed with all that they hold, the hashes are counted per host and per section of a host, and elements
that recur on many pages of either are deleted. A section's menu is thus found however large the host.
Inside marked articles only containers are compared, so a paragraph that many articles share is not lost.

Elements that are not content by their tag, role or class (menus, page headers, forms, adverts, comments
and the like) go as well. What holds the page itself stays whatever it is: a form around menus and text is no
form to fill in, and an article counts wherever it stands, except among comments, related stories and sidebars.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextitem.llm.common import stored

# A comment, an element whose content is not markup, a tag, or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*>",
    re.S | re.I,
)
_LABEL = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open element of these tags ends where one of the same group starts, unless a container lies between.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table td th ul blockquote".split())
NOT_CONTENT = frozenset("head nav footer aside form button menu dialog".split())
# Parts of a page, which show that a form around them holds the page.
LANDMARKS = frozenset("article main nav header footer aside".split())
# Elements inside an article that can belong to the site's template.
INNER_TEMPLATES = frozenset("div section ul".split())
# Whole names: parts of names also stand in wrappers of the page, such as "has-sidebar" and "no-comments".
NOT_CONTENT_LABELS = frozenset(
    "banner contentinfo footer menu modal nav navbar navigation notice pagination popup promo search share sharing social sponsor subscribe toolbar widget "
    "footer-menu global-header header-bar main-header main-menu main-nav main-navigation nav-bar nav-links nav-menu page-footer post-navigation search-form "
    "share-buttons sharing-buttons site-banner site-footer site-header site-navigation social-links social-share top-bar top-header".split()
)
# Names that begin with one of these words, such as "cookie-banner-wrap".
NOT_CONTENT_WORDS = frozenset("ad ads advert advertisement adverts breadcrumb breadcrumbs consent cookie cookies gdpr masthead newsletter sponsored".split())
# The same for places whose articles are not the page's own.
OTHERS_WORDS = frozenset("comment comments disqus related replies".split())
OTHERS_LABELS = frozenset("sidebar side-bar widget-area".split())


class Element:
    __slots__ = ("tag", "dropped", "foreign", "marked", "wraps", "parts")

    def __init__(self, tag: str, dropped: bool, foreign: bool):
        self.tag, self.dropped, self.foreign = tag, dropped, foreign
        self.marked, self.wraps = tag == "article", False
        self.parts: list = []  # texts, breaks (None) and closed elements


def _labelled(tag: str, attributes: str) -> tuple[bool, bool]:
    """(whether an element is no content by its names, whether articles in it are not the page's own)."""
    if "=" not in attributes or tag in ("html", "body", "main", "article"):
        return False, False
    names = {name for m in _LABEL.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    words = {name.split("-", 1)[0] for name in names}
    foreign = not (OTHERS_WORDS.isdisjoint(words) and OTHERS_LABELS.isdisjoint(names))
    return foreign or not (NOT_CONTENT_LABELS.isdisjoint(names) and NOT_CONTENT_WORDS.isdisjoint(words)), foreign


def _is_closed(markup: re.Match) -> bool:
    """Whether a comment or an element whose content is not markup has its end."""
    return markup[0].endswith("-->") if not markup[1] else re.search(rf"</{markup[1]}\s*>\Z", markup[0][-100:], re.I) is not None


def parse(html: str) -> Element:
    """The page as a tree. Missing end tags are implied, stray ones ignored."""
    path = [Element("", False, False)]
    # Where the open elements of each tag, and the containers, stand in ``path``.
    places: defaultdict[str, list[int]] = defaultdict(list)
    containers = [0]

    def close(depth: int) -> None:
        while len(path) > depth:
            done = path.pop()
            places[done.tag].pop()
            if done.tag in CONTAINERS:
                containers.pop()
            if done.tag == "form" and done.wraps:
                # Some sites put the whole page into a form.
                done.dropped = done.foreign
                if places["form"]:
                    path[places["form"][-1]].wraps = True
            path[-1].parts.append(done)

    # No tag ends after the last ">", so none is looked for there.
    at, last = 0, html.rfind(">") + 1
    for m in _MARKUP.finditer(html, 0, last):
        if m.start() > at:
            path[-1].parts.append(html[at : m.start()])
        at = m.end()
        if not m[3]:
            if at == last and (m[1] or m[0].startswith("<!--")) and not _is_closed(m):
                at = len(html)
            continue
        tag = m[3].lower()
        if m[2]:
            if places[tag]:
                close(places[tag][-1])
            continue
        ends = SIBLINGS.get(tag, frozenset()) | ({"p"} if tag in BLOCKS else frozenset())
        ended = max((places[t][-1] for t in ends if places[t]), default=0)
        if ended and ended >= containers[-1]:
            close(ended)
        if tag in VOID:
            path[-1].parts.append(None if tag == "hr" else " ")
            continue
        if tag in LANDMARKS and places["form"]:
            path[places["form"][-1]].wraps = True
        labelled, foreign = _labelled(tag, m[4])
        # An article's header holds its title.
        element = Element(tag, labelled or tag in NOT_CONTENT or tag == "header" and not places["article"], foreign)
        places[tag].append(len(path))
        if tag in CONTAINERS:
            containers.append(len(path))
        path.append(element)
    path[-1].parts.append(html[at:].split("<!--", 1)[0])
    close(1)
    return path[0]


def element_hashes(root: Element) -> dict[int, int]:
    """id(element) -> hash of the element with all that it holds, for every element that can be a template."""
    order: list[tuple[Element, bool]] = []
    waiting = [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        order.append((element, inside or element.marked))
        waiting += [(p, inside or element.marked) for p in element.parts if isinstance(p, Element)]
    found: dict[int, int] = {}
    for element, _ in reversed(order):
        inner = xxhash.xxh3_64(element.tag)
        for part in element.parts:
            inner.update(str(found[id(part)]) if isinstance(part, Element) else part or "\n")
        found[id(element)] = inner.intdigest() - (1 << 63)
    holders = _holders(order)
    return {id(e): found[id(e)] for e, inside in order if (e.tag in INNER_TEMPLATES if inside else id(e) not in holders)}


def _holders(order: list[tuple[Element, bool]]) -> set[int]:
    """The elements that hold a marked article, from all elements with parents first."""
    holders: set[int] = set()
    for element, _ in reversed(order):
        if any(isinstance(p, Element) and (p.marked or id(p) in holders) for p in element.parts):
            holders.add(id(element))
    return holders


def _articles(root: Element) -> list[Element]:
    """The page's articles, or else its main elements, in page order: the outermost ones.

    Those inside dropped elements count only when there are no others: then the element wraps the page.
    """
    waiting = [root]
    while waiting:
        inner: list[Element] = []
        for tag in ("article", "main"):
            found, inner = [], []
            for top in waiting:
                marked, dropped = _marked(top, tag)
                found += marked
                inner += dropped
            if found:
                return found
        waiting = [element for element in inner if not element.foreign]
    return []


def _marked(top: Element, tag: str) -> tuple[list[Element], list[Element]]:
    """The outermost elements of a tag below ``top``, and the dropped elements that were not searched."""
    found, dropped, waiting = [], [], [p for p in reversed(top.parts) if isinstance(p, Element)]
    while waiting:
        element = waiting.pop()
        if element.dropped:
            dropped.append(element)
        elif element.tag == tag:
            found.append(element)
        else:
            waiting += [p for p in reversed(element.parts) if isinstance(p, Element)]
    return found, dropped


def main_text(html: str, template: set[int]) -> str:
    """The page's article: its blocks in order, one per line. ``template``: hashes of elements to delete."""
    root = parse(html)
    articles = _articles(root)
    hashes = element_hashes(root) if template else {}
    # Words of running text, such as links, recur as well: inside a main element only blocks are deleted.
    deleted = lambda part: hashes.get(id(part)) in template and (not articles or part.tag in BLOCKS)
    blocks: list[list[str]] = [[]]
    waiting: list = list(reversed(articles or [root]))
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.dropped and not deleted(part):
            edge = [None] if part.tag in BLOCKS else []
            waiting += edge + part.parts[::-1] + edge
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def host_of(url: Column) -> Column:
    """The host in a URL, lower case; empty for null or malformed URLs."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def section_of(url: Column) -> Column:
    """The host with the first folder of the path; null for pages that are in no folder."""
    folder = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+/([^/?#]+)/", 1)
    return F.when(folder != "", F.concat(host_of(url), F.lit("/"), folder))


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """(site, template): hashes of elements on at least ``min_pages`` pages and ``min_share`` of all pages of a site.

    ``pages`` has host, section and html; both hosts and sections are sites. Equal pages count once,
    so that a page with many addresses is no template. A site's list is at most 1 / ``min_share``
    times as long as an average page has elements, however many pages it has.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [list(set(element_hashes(parse(html)).values())) for html in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "section": batch["section"], "page": batch["page"], "hashes": found})

    read = pages.select("host", "section", F.xxhash64("html").alias("page"), "html").mapInPandas(hashes, "host string, section string, page bigint, hashes array<bigint>")
    read = read.select(F.explode(F.array_compact(F.array("host", "section"))).alias("site"), "page", "hashes")
    distinct = read.groupBy("site", "page").agg(F.first("hashes").alias("hashes"))
    # A null hash counts pages.
    elements = distinct.select("site", F.explode(F.concat("hashes", F.array(F.lit(None).cast("bigint")))).alias("hash"))
    counts = stored(elements.groupBy("site", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("hash").isNull() | (F.col("n") >= min_pages)), "site-elements")
    totals = counts.where("hash is null").select("site", F.col("n").alias("pages"))
    many = counts.where("hash is not null").join(totals, "site").where(F.col("n") >= min_share * F.col("pages"))
    return stored(many.groupBy("site").agg(F.collect_list("hash").alias("template")), "site-templates")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: id, url, ``text`` and ``n_chars`` (code points).

    Null or empty pages and pages without content give an empty text. Pages without a readable host
    are one site. Repeated rows stay rows of their own. Other columns are not read.
    """
    rows = pages.select(F.col(id_col), F.col(url_col), host_of(F.col(url_col)).alias("_host"), section_of(F.col(url_col)).alias("_section"), F.coalesce(F.col(html_col), F.lit("")).alias("_html"))
    templates = site_templates(rows.select(F.col("_host").alias("host"), F.col("_section").alias("section"), F.col("_html").alias("html")))

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, found in batches:
            yield pd.Series([main_text(h, set(t.tolist())) for h, t in zip(htmls, found)], dtype=object)

    for place in ("_host", "_section"):
        found = templates.select(F.col("site").alias(f"{place}_site"), F.col("template").alias(f"{place}_template"))
        rows = rows.join(found, F.col(place) == F.col(f"{place}_site"), "left")
    none = F.array().cast("array<bigint>")
    template = F.concat(F.coalesce("_host_template", none), F.coalesce("_section_template", none))
    extracted = rows.select(id_col, url_col, text("_html", template).alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))
