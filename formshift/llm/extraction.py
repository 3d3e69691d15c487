"""Main text of web pages, with each site's template removed.

Every block element outside a page's marked article is hashed with all it
holds.  Spark counts on how many pages of a host each hash stands, and elements
found on most of them (menus, notices, banners, footers) are deleted.  As it is
the share of the host's pages that counts, passages that some pages of a large
host have in common stay.  What a page marks as something else than its article goes
too, also where it differs from page to page: menus, page headers, footers,
sidebars, notices, adverts, forms, reader comments, scripts and styles.  If a
page marks its article, only that is kept, and recurring passages inside it stay.

Pages that differ only outside their article count once for a template, so
copies of an article don't make it one.  Character references are decoded once.
A null page and a page without text give an empty text, pages without a usable
URL share one host, repeated rows are judged each, and extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.tables import keep, read

#: An element is a template if it stands on at least this share of its host's different pages, and on so many of them.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style title textarea noscript iframe template svg math xmp noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER_TAGS = frozenset("nav footer aside form head button select option dialog menu object audio video canvas".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu form".split())
#: Parts of class names, and whole ids but for a number, that mark an element as something else than the article.
OTHER_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation "
                        "newsletter notice notices popup promo promoted related share sharing sidebar signup social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


@dataclass
class Element:
    tag: str
    parent: int
    other: bool    # marked as not being article text
    article: bool  # inside the marked article
    parts: list[str] = field(default_factory=list)
    digest: int = 0


@dataclass
class Page:
    elements: list[Element]
    texts: list[tuple[int, str]]  # element and text, or a space where a block begins or ends


def _marked(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OTHER_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    if values.get("role") in OTHER_ROLES or "hidden" in attributes.split():
        return True
    # Ids are often made from headings ("related-work"), so one word of them says nothing.
    names = {*re.split(r"[^a-z0-9]+", values.get("class", "")), re.sub(r"[-_]?[0-9]*$", "", values.get("id", ""))}
    return tag not in HEADINGS and not OTHER_NAMES.isdisjoint(names)


def parse(source: str) -> Page:
    """Elements in page order and the texts between them; unclosed elements end with their parent."""
    page = Page([Element("", -1, False, False)], [])
    elements, texts, here, at = page.elements, page.texts, 0, 0
    while at < len(source):
        match = MARKUP.search(source, at)
        end = match.start() if match else len(source)
        if end > at:
            text = html.unescape(source[at:end])
            texts.append((here, text))
            elements[here].parts.append(text)
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((here, " "))
        if match[1]:
            above = here
            while above and elements[above].tag != tag:
                above = elements[above].parent
            here = elements[above].parent if above else here
        elif tag in UNREAD:
            closing = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
            at = closing.end() if closing else len(source)
        elif tag not in VOID:
            if tag in ENDS_PARAGRAPH:
                above = here
                while above and elements[above].tag != "p":
                    above = elements[above].parent if elements[above].tag in INLINE else 0
                here = elements[above].parent if above else here
            up = elements[here]
            other = up.other or _marked(tag, match[3], up.article)
            elements.append(Element(tag, here, other, not other and (up.article or tag == "article")))
            here = len(elements) - 1
    return page


def hash_subtrees(page: Page) -> None:
    """Give each element the digest of its tag and all it holds, from the innermost up."""
    for element in reversed(page.elements[1:]):
        content = "\0".join([element.tag, *element.parts])
        element.digest = xxhash.xxh64_intdigest(" ".join(content.split())) - (1 << 63)
        page.elements[element.parent].parts.append(str(element.digest))


def main_text(page: Page, templates: Iterable[int] = ()) -> str:
    """The text outside of deleted elements, blocks joined by one space."""
    templates = frozenset(templates)
    if templates:
        hash_subtrees(page)
    inside = any(e.article for e in page.elements)
    main = any(e.tag == "main" and not e.other for e in page.elements) and not inside
    gone, wanted = [False], [not (inside or main)]
    for e in page.elements[1:]:
        gone.append(gone[e.parent] or e.other or (not e.article and e.digest in templates))
        wanted.append(wanted[e.parent] or e.article or (main and e.tag == "main"))
    return " ".join("".join(text if not gone[i] and wanted[i] else " " for i, text in page.texts).split())


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digests of each page's blocks, after a null that stands for the page itself."""
    for batch in batches:
        found = []
        for source in batch["html"]:
            page = parse(source or "")
            hash_subtrees(page)
            text = "".join(text for i, text in page.texts if not page.elements[i].other)
            blocks = {e.digest for e in page.elements[1:] if not e.article and e.tag not in INLINE}
            found.append(([None, *sorted(blocks)], xxhash.xxh64_intdigest(" ".join(text.split())) - (1 << 63)))
        yield pd.DataFrame({"host": batch["host"], "subtrees": [x[0] for x in found], "content": [x[1] for x in found]})


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(parse(source or ""), () if templates is None else templates)
                 for source, templates in zip(batch["html"], batch["templates"], strict=True)]
        yield batch[["page_id", "url"]].assign(text=texts)


def extract_main_text(pages: DataFrame, template_share: float = TEMPLATE_SHARE,
                      template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """page_id, url and text for each row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    found = rows.select("host", "html").mapInPandas(_subtrees, "host string, subtrees array<long>, content long")
    counts = keep(found.select("host", "content", F.explode("subtrees").alias("subtree")).distinct()
                  .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= template_pages),
                  "recurring-elements")
    sizes = counts.where("subtree IS NULL").select(F.col("host").alias("of"), F.col("n").alias("pages"))
    # One row per host, of known size when it is joined: pages are shuffled only if the templates are many.
    templates = keep(counts.where("subtree IS NOT NULL").join(sizes, F.col("host") == F.col("of"))
                     .where(F.col("n") >= F.col("pages") * template_share)
                     .groupBy("of").agg(F.collect_list("subtree").alias("templates")), "templates")
    return (rows.join(templates, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "templates")
            .mapInPandas(_texts, rows.select("page_id", "url").withColumn("text", F.lit("")).schema))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
