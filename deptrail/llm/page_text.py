"""Main text of web pages, with the parts removed that a site repeats from page to page.

Every part of a page (a list, table, section or other container) is hashed
with all it holds, and Spark counts for each host how many different texts
every hash stands beside. Parts that stand beside many texts are the site's
template and are deleted with all they hold. Copies of one article count once,
so they are not taken for a template, and neither is a passage that many
articles quote, since paragraphs are only judged with what holds them. Parts
whose element, role or class name says that they are no article (menus,
adverts, comments) go as well, also where they stand on one page alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deptrail.llm.markup import Page
from deptrail.llm.rows import map_rows
from deptrail.llm.scratch import stored

#: A part is a template beside at least so many texts, and this share of its host's texts.
TEXTS, SHARE = 3, 0.02
#: Stands for the page as a whole in the counts.
PAGE = 0


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def template_parts(pages: DataFrame, texts: int = TEXTS, share: float = SHARE) -> DataFrame:
    """host and `parts`, the hashes of its template parts; hosts without any have no row.

    A host has at most 1 / share times as many as a page has on average.
    """
    def parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, html in rows:
            page = Page(html)
            text = xxhash.xxh3_64_intdigest(page.text().encode("utf-8", "replace")) - (1 << 63)
            yield from ((name, part, text) for part in {PAGE, *(e.digest for e in page.parts())})

    found = map_rows(pages.filter("html is not null").select("host", "html"), parts, "host string, part long, text long")
    counts = stored(found.groupBy("host", "part").agg(F.count_distinct("text").alias("texts"))
                    .filter(F.col("texts") >= texts), "page-parts")
    totals = counts.filter(F.col("part") == PAGE).select("host", F.col("texts").alias("all"))
    return (counts.filter(F.col("part") != PAGE).join(totals, "host").filter(F.col("texts") >= share * F.col("all"))
            .groupBy("host").agg(F.collect_set("part").alias("parts")))


def extract_text(pages: DataFrame, texts: int = TEXTS, share: float = SHARE) -> DataFrame:
    """page_id, url and the main `text` of every row of pages (page_id, url, html).

    The text is the article's, or that of the main part, or else the page's,
    without the site's template and whatever is marked as no part of an
    article. Character references are decoded, white space within a block
    becomes one space, and blocks are joined in page order by one space. A page
    without such text, or a null html, gives an empty text. Pages without a
    host in their URL count as one site. Repeated rows are kept. An empty
    table gives an empty result.
    """
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    # Stored, so that its size is known before the join: Spark sends it to all tasks only if it is small.
    templates = stored(template_parts(pages, texts, share), "page-templates")

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, url, html, parts in rows:
            yield key, url, Page(html or "").text(set(parts or ()))

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.join(templates, "host", "left").select("page_id", "url", "html", "parts"), extract,
                    f"page_id {kind}, url string, text string")
