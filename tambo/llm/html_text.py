"""Main text of web pages by comparing each page with its nearest neighbour.

Pages of one host that stand next to each other in the order of their URL paths
mostly share a template. Each page is cut into text blocks; the blocks of
neighbours are aligned by a longest common subsequence, and what both have is
furniture of the site and goes. Blocks inside an article element stay even if a
neighbour (a copy, a series) has them too. Only a page without a neighbour that
differs from it is judged by its markup alone.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.tokens import text_batches

#: Pages that one task compares with each other, about.
SECTION = 500
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
#: Elements whose content is code, not text: nothing in it is markup until the end tag.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
#: Elements that never hold the text a page is about.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements that run inside a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
FURNITURE = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|menu|nav\w*|sidebar|breadcrumbs?|"
    r"footer|comments?|respond|disqus\w*|share|social|related|newsletter|subscribe|complementary|contentinfo|alert)(?:$|[\s\"'_-])",
    re.I,
)


def text_blocks(page: str) -> list[tuple[str, bool]]:
    """Blocks of text outside of page furniture, and whether each stands in an article."""
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # name, furniture, article
    hidden = inside = False
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, inside))
        parts.clear()

    while True:
        found = TAG.search(page, at)
        if not hidden:
            parts.append(page[at : found.start()] if found else page[at:])
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if found[1]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
        elif name in RAW:
            end = RAW[name].search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            named = any(FURNITURE.search(x) for x in NAMES.findall(found[3])) and name not in ("body", "html", *ARTICLE)
            bad = name in ASIDE or named or (name == "header" and not inside)
            if name not in INLINE or bad:
                open_.append((name, bad, name in ARTICLE))
        hidden, inside = any(x[1] for x in open_), any(x[2] for x in open_)
    close()
    return blocks


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places of ``a`` in a longest common subsequence with ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    places: dict[str, list[int]] = {}
    for j in range(len(b) - end - 1, start - 1, -1):
        places.setdefault(b[j], []).append(j)
    lasts: list[int] = []
    links: list[tuple] = []
    for i in range(start, len(a) - end):
        for j in places.get(a[i], ()):  # from the last to the first, so that a line is used once
            k = bisect_left(lasts, j)
            link = (i, links[k - 1] if k else None)
            lasts[k : k + 1], links[k : k + 1] = [j], [link]
    out, link = {*range(start), *range(len(a) - end, len(a))}, links[-1] if links else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def main_text(blocks: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """Blocks that the neighbour does not share, and all blocks of articles."""
    shared = common_lines([t for t, _ in blocks], [t for t, _ in neighbour]) if neighbour else set()
    if not neighbour or len(shared) == len(blocks):  # a copy of the same page tells nothing
        article = any(inside for _, inside in blocks)
        shared = set(range(len(blocks))) if article else set()
    return "\n\n".join(t for i, (t, inside) in enumerate(blocks) if inside or i not in shared)


def section_bounds(keys: DataFrame) -> list[str]:
    """Keys that cut the ordered pages into sections of about ``SECTION`` pages, 20,000 at most.

    They come from the keys with the smallest hashes, so they depend on the
    pages alone and not on how these are spread over files and tasks.
    """
    sections = min(keys.count() // SECTION, 20_000)
    if sections < 2:
        return []
    sample = sorted(r.key for r in keys.orderBy(F.xxhash64("key"), "key").limit(10 * sections).collect())
    return [sample[len(sample) * i // sections] for i in range(1, sections)]


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Main text of every whole page: its id, url, ``text`` and ``n_chars``.

    White space within a block is one space and blocks are joined by an empty
    line. A null or empty page gives an empty text. Pages are ordered by host
    and path and dealt out in sections, so a host with very many pages is spread;
    the first page of a host in a section is compared with the next one, all
    others with the one before. Pages without a URL form one host. Repeated rows
    each give a row.
    """
    url = F.lower(F.coalesce(pages[url_column], F.lit("")))
    rows = pages.select(
        F.regexp_extract(url, r"^(?:[a-z]+:)?(?://)?([^/?#]*)", 1).alias("host"),
        pages[html_column].cast("string").alias("html"),
        pages[id_column].alias("id"),
        pages[url_column].alias("url"),
        F.regexp_extract(url, r"^(?:[a-z]+:)?(?://)?[^/?#]*([^?#]*)", 1).alias("path"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.select("host", "html", "id", "url", F.concat_ws("\x01", "host", "path", F.col("id").cast("string")).alias("key"))
    bounds = section_bounds(rows.select("key"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            section = [bisect_right(bounds, key) for key in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(section, pa.int32())], [*batch.schema.names, "section"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, waiting = None, None  # host and blocks of the last page; a host's first page waits for the next one

        def row(page: tuple, neighbour: list | None) -> tuple:
            text = main_text(page[1], neighbour)
            return page[2], page[3], text, len(text)

        def rows_of(out: list[tuple]) -> pa.RecordBatch:
            kinds = [id_kind, pa.string(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [id_column, url_column, "text", "n_chars"])

        id_kind = None
        for batch in text_batches(batches):
            id_kind, out = batch.column(2).type, []
            for host, source, page_id, address, section in zip(*(c.to_pylist() for c in batch.columns)):
                page = ((section, host), text_blocks(source or ""), page_id, address)
                if waiting:
                    out.append(row(waiting, page[1] if page[0] == waiting[0] else None))
                    waiting = None
                if before and before[0] == page[0]:
                    out.append(row(page, before[1]))
                else:
                    waiting = page
                before = page
            if out:
                yield rows_of(out)
        if waiting:
            yield rows_of([row(waiting, None)])

    if bounds:
        rows = rows.mapInArrow(deal, f"host string, html string, id {id_type}, url string, key string, section int")
    else:
        rows = rows.withColumn("section", F.lit(0))
    ordered = rows.repartition("section").sortWithinPartitions("section", "key").drop("key")
    return ordered.mapInArrow(extract, f"`{id_column}` {id_type}, `{url_column}` string, text string, n_chars long")
