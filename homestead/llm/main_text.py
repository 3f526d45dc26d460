"""The main text of web pages, found by what pages of one site have in common.

A page is cut into text blocks, without those that markup names as menus, sidebars, forms,
adverts, notices or reader comments. Each page is paired with the one of the nearest URL on
its host. Both pages' lines are aligned by longest common subsequence, and lines that they
share go. If nothing is left, the other page is a copy and the neighbour on the other side is
taken; if there too, all lines stay.

Where a page marks articles, the comparison says which of them are its own: one with a line
that the neighbour lacks stays whole, as an article may repeat a sentence of another page,
and one that the neighbour has too, such as a teaser, goes.

References are decoded and white space within a block becomes one space. Pages without
HTML, text or URL are fine: the first two have an empty text, and pages without a URL
count as one host. A page given several times has the same text each time.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.operators.ids import with_consecutive_ids
from homestead.session import Scratch

TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|title|iframe|select)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements that end a block of text and begin another.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody tfoot thead tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and roles, class words and ids that say the same of others.
FURNITURE = set("aside button dialog footer form head menu nav search".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|related|replies|respond|"
    r"share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
ARTICLE_NAMES = re.compile(r"(?:^|\s)(?:article-?(?:body|content|text)|(?:entry|post|story|page|main)-?(?:body|content|text))(?:$|\s)", re.I)
HEADER_NAMES = re.compile(r"(?:^|\s)(?:(?:site|page|top|main)-?)?header(?:$|\s)", re.I)
#: On an article element only this name says that it isn't one.
COMMENT = re.compile(r"(?:^|\s)comment(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _kind(tag: str, attributes: str, inside: bool, nested: bool) -> str | None:
    """'OUT' for furniture, 'ARTICLE' or 'MAIN' for an element that says it holds the text, None for all others.

    ``inside`` such an element a header belongs to the text. An article ``nested`` in another is a comment.
    """
    if tag in FURNITURE or tag == "header" and not inside or tag == "article" and nested:
        return "OUT"
    holder = tag.upper() if tag in ("article", "main") else None
    if attributes and tag not in ("html", "body"):
        values = {n.lower(): v.strip("\"'") for n, v in ATTRIBUTE.findall(attributes)}
        names, role = f"{values.get('class', '')} {values.get('id', '')}", values.get("role", "").lower()
        if role in ROLES or "hidden" in values or HIDDEN.search(values.get("style", "")):
            return "OUT"
        if (COMMENT if holder else NAMES).search(names) and not ARTICLE_NAMES.search(names) or not inside and HEADER_NAMES.search(names):
            return "OUT"
        if ARTICLE_NAMES.search(names) or values.get("itemprop", "").lower() == "articlebody" or role == "article":
            return "ARTICLE"
        holder = holder or ("MAIN" if role == "main" else None)
    return holder


def text_blocks(page: str | None) -> tuple[list[str], list[int]]:
    """The blocks of a page that may be its main text, and for each the number of the marked article it is in (0: none)."""
    page, at = page or "", 0
    open_tags: list[tuple[str, str | None]] = []
    depth = Counter()  # open elements of each tag and of each kind; kinds are in capitals
    words: list[str] = []
    blocks: dict[str | None, list[tuple[str, int]]] = {"ARTICLE": [], "MAIN": [], None: []}
    articles = 0

    def end_block() -> None:
        if words and (text := " ".join("".join(words).split())):
            kind = "ARTICLE" if depth["ARTICLE"] else "MAIN" if depth["MAIN"] else None
            blocks[kind].append((text, articles if kind else 0))
        words.clear()

    def close(first: int) -> None:
        for tag_and_kind in open_tags[first:]:
            depth.subtract(tag_and_kind)
        del open_tags[first:]

    for found in TAG.finditer(page):
        if not depth["OUT"] and found.start() > at:
            words.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            words.append(" ")
        if found[2]:
            if depth[tag]:
                close(next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag))
            continue
        if tag in BLOCKS:  # a paragraph ends where the next block begins, a list entry at the next one
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == "p" or open_tags[k][0] == tag == "li":
                    close(k)
                    break
                if open_tags[k][0] in BLOCKS:
                    break
        if tag not in EMPTY and not found[4].endswith("/"):
            kind = _kind(tag, found[4], depth["ARTICLE"] + depth["MAIN"] > 0, depth["article"] > 0)
            articles += kind in ("ARTICLE", "MAIN") and not depth[kind]
            open_tags.append((tag, kind))
            depth.update(open_tags[-1])
    if not depth["OUT"]:
        words.append(html.unescape(page[at:]))
    end_block()
    found = blocks["ARTICLE"] or blocks["MAIN"] or blocks[None]
    return [text for text, _ in found], [article for _, article in found]


def shared_lines(own: list, other: list) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    least = min(len(own), len(other))
    start = next((k for k in range(least) if own[k] != other[k]), least)
    end = next((k for k in range(least - start) if own[-1 - k] != other[-1 - k]), least - start)
    ends_alike = {*range(start), *range(len(own) - end, len(own))}
    middle = _shared_lines(own[start : len(own) - end], other[start : len(other) - end])
    return ends_alike | {start + k for k in middle}


def _shared_lines(own: list, other: list) -> set[int]:
    places: dict = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends: list[int] = []  # the earliest place in ``other`` where a common subsequence of each length can end
    last: list[tuple] = []
    for i, line in enumerate(own):
        for k in reversed(places.get(line, ())):
            at = bisect_left(ends, k)
            link = (i, last[at - 1] if at else None)
            if at == len(ends):
                ends.append(k)
                last.append(link)
            elif k < ends[at]:
                ends[at], last[at] = k, link
    found, link = set(), last[-1] if last else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _own_lines(lines: list, articles: list[int], neighbours: list[list]) -> list[int]:
    """Places of the lines that the first neighbour that is no copy doesn't share, and of all others in the same marked articles."""
    for other in neighbours:
        if other and len(shared := shared_lines(lines, other)) < len(lines):
            own = {articles[k] for k in range(len(lines)) if k not in shared} - {0}
            return [k for k in range(len(lines)) if k not in shared or articles[k] in own]
    return list(range(len(lines)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            found = [text_blocks(page.as_py()) for page in rows.column(2)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([f[0] for f in found], pa.list_(pa.string())),
                 pa.array([f[1] for f in found], pa.list_(pa.int32()))],
                ["page_id", "url", "blocks", "articles"],
            )


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_own_lines(r["lines"], r["articles"], [r["near"] or [], r["far"] or []]) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["page", "own"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """Per page the lines of the next ones of its host in URL order, the one with the longer common path first.

    ``pages`` has page (a unique key), host, path, lines and articles. Hosts of any size spread over many tasks.
    """
    placed = with_consecutive_ids(pages, ["host", "path", "page"], 0, "place")
    side = lambda name, step: placed.select((F.col("place") + step).alias("place"), F.col("host").alias(f"{name}_host"),
                                            F.col("path").alias(f"{name}_path"), F.col("lines").alias(f"{name}_lines"))
    joined = placed.join(side("before", 1), "place", "left").join(side("after", -1), "place", "left")
    # In sorted order the neighbour with the longer common beginning is the nearer one.
    common = lambda name: F.when(F.col(f"{name}_host") == F.col("host"), F.coalesce(F.array_position(F.zip_with(
        F.split("path", ""), F.split(f"{name}_path", ""), lambda a, b: a.eqNullSafe(b)), False), F.lit(0)))
    lines = lambda name: F.when(F.col(f"{name}_host") == F.col("host"), F.col(f"{name}_lines"))
    nearer = F.coalesce(common("before"), F.lit(-1)) >= F.coalesce(common("after"), F.lit(-1))
    return joined.select("page", "lines", "articles", F.when(nearer, lines("before")).otherwise(lines("after")).alias("near"),
                         F.when(nearer, lines("after")).otherwise(lines("before")).alias("far"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by newlines) and n_chars."""
    scratch = Scratch(pages.sparkSession, "main-text")
    read = pages.select("page_id", "url", "html").mapInArrow(_read, "page_id long, url string, blocks array<string>, articles array<int>")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host, path = F.lower(F.regexp_extract(url, "^[^/?]*", 0)), F.regexp_extract(url, "^[^/?]*(.*)$", 1)
    read = read.withColumns({"host": host, "path": path})
    read = read.withColumn("page", F.md5(F.concat_ws("\n", "host", "path", "blocks", F.col("articles").cast("array<string>"))))
    lines = F.transform("blocks", lambda line: F.xxhash64(line)).alias("lines")
    # Only the lines' hashes are written. Reading the pages again for their texts takes less disk than keeping these.
    compared = scratch.keep(read.select("page", "host", "path", lines, "articles").dropDuplicates(["page"]), "lines")
    near = nearest_pages(compared)
    own = near.mapInArrow(_differ, "page string, own array<int>")
    kept = F.transform("own", lambda k: F.get("blocks", k))
    texts = read.join(own, "page").select("page_id", "url", kept.alias("blocks"))
    text = F.array_join("blocks", "\n")
    return texts.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
