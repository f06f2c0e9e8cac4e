"""Main text of web pages by differencing pages with near-by addresses.

Pages of one site repeat their template. Each page is cut into text lines (one
per block element) and aligned with the page nearest to it by URL path on the
same host; lines in the longest common subsequence of both are template and are
deleted. Copies of a page, also if only their numbers differ, are passed over for
the next page that says something else. Two checks against the markup follow:
where a page marks its article, lines outside it go even if the neighbour has
others, and if most of the article is in the neighbour too, that is the same
article and no template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.llm.columns import fresh

ARTICLE = {"article", "main"}
# Elements that never hold main text, and class or id words that say the same of other elements.
CHROME = set("nav footer aside form menu dialog select button noscript template iframe svg".split())
CHROME_WORDS = set(
    "ad ads advert banner breadcrumb comment comments cookie menu newsletter notice promo related share sidebar social".split()
)
# Here such words speak of the layout or of the subject.
NEVER_CHROME = ARTICLE | {"html", "body"}
HIDDEN = {"script", "style", "head", "title"}
INLINE = set(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag is often left out: they end with the next one or with what holds them.
LOOSE = set("p li dt dd tr td th option body html".split())


class _Element:
    def __init__(self, tag: str, kind: str):
        self.tag, self.kind, self.size = tag, kind, 0


class _Lines(HTMLParser):
    """Collects the text of each block with the elements that hold it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, list[_Element]]] = []
        self.open: list[_Element] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.lines.append((text, self.open.copy()))

    def judged(self) -> list[tuple[str, bool, bool]]:
        """(text, inside an article, inside page furniture) per block.

        An element that holds the article is no furniture, whatever its class
        is called. The article is the longest one, if it is longer than the text
        outside of articles and furniture.
        """
        plain = 0
        for text, held in self.lines:
            for element in held:
                element.size += len(text)
            plain += 0 if any(e.kind for e in held) else len(text)
        articles = [e for _, held in self.lines for e in held if e.kind == "article"]
        longest = max(articles, key=lambda e: e.size, default=None)
        if longest and longest.size > plain:
            for _, held in self.lines:
                # An article element within main that has most of its text is the same article.
                inner = [i for i, e in enumerate(held) if e.kind == "article" and 2 * e.size > longest.size and longest in held]
                for element in held[: max(inner, default=0)]:
                    if element.kind == "named":
                        element.kind = ""
        kinds = [(text, {e.kind for e in held}) for text, held in self.lines]
        return [(text, "article" in k, "chrome" in k or "named" in k) for text, k in kinds]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        named = {w.lower() for k, v in attrs if k in ("class", "id") and v for w in v.replace("-", " ").replace("_", " ").split()}
        inside = any(e.kind == "article" for e in self.open)
        if tag in HIDDEN:
            kind = "hidden"
        elif tag in CHROME or (tag == "header" and not inside):
            kind = "chrome"
        elif named & CHROME_WORDS and tag not in NEVER_CHROME:
            kind = "named"
        else:
            kind = "article" if tag in ARTICLE else ""
        if tag not in LOOSE or kind:
            self.open.append(_Element(tag, kind))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not any(e.kind == "hidden" for e in self.open):
            self.text.append(data)


def lines_of(html: str | None) -> list[tuple[str, bool, bool]]:
    """The text blocks of a page in order, with character references decoded."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.judged()


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of one longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for j in range(len(other) - 1, -1, -1):
        places.setdefault(other[j], []).append(j)
    ends: list[int] = []  # ends[k]: least end in ``other`` of a common subsequence of k + 1 lines
    chains: list[tuple | None] = []
    for i, line in enumerate(own):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_lines(page: list[tuple[str, bool, bool]], neighbour: list[tuple[str, bool, bool]] | None) -> list[str]:
    """The lines of ``page`` that are neither template nor page furniture."""
    shared = shared_lines([x[0] for x in page], [x[0] for x in neighbour]) if neighbour else set()
    inside = {i: len(text) for i, (text, article, chrome) in enumerate(page) if article and not chrome}
    if 2 * sum(inside[i] for i in shared & inside.keys()) > sum(inside.values()):
        shared -= inside.keys()
    return [text for i, (text, _, chrome) in enumerate(page) if i not in shared and not chrome and (i in inside or not inside)]


def content(page: list[tuple[str, bool, bool]]) -> int:
    """A hash of the lines outside page furniture that is the same for pages that differ in numbers only."""
    return hash(re.sub(r"\d+", "0", "\n".join(text for text, _, chrome in page if not chrome)))


def _paired(rows: Iterable[tuple]) -> Iterator[tuple[tuple, tuple | None]]:
    """Each row (host, path, lines, content) with the nearer of its two neighbours of other content on the same host."""
    before, alike = None, []
    for after in chain(rows, [None]):
        if alike and after is not None and (after[0], after[3]) == (alike[0][0], alike[0][3]):
            alike.append(after)
            continue
        for row in alike:
            near = [x for x in (before, after) if x is not None and x[0] == row[0]]
            yield row, max(near, key=lambda x: len(commonprefix([x[1], row[1]])), default=None)
        before, alike = alike[-1] if alike else None, [after]


def extract(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text") -> DataFrame:
    """Add the string ``into``: the main text of each page, one line per block; empty if there is none.

    Pages are sorted by host and path over the whole cluster and compared as
    they stream by, so a host may hold any share of all pages. A page alone on
    its host (or at the border of two sorted parts, on that side) has no
    neighbour there. Null pages are empty; null addresses are a host of their own.
    """
    pages = pages.drop(into)
    host, path, order = fresh(pages.withColumn(into, F.lit("")), "host", "path", "order")
    address = F.coalesce(F.col(url), F.lit(""))
    placed = (
        pages.withColumn(host, F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)))
        .withColumn(path, F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1))
        .withColumn(order, F.xxhash64(address, F.coalesce(F.col(html), F.lit(""))))
    )
    kept = pages.columns

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def rows() -> Iterator[tuple]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    for name, place, page in zip(*(batch.column(c).to_pylist() for c in (host, path, html))):
                        lines = lines_of(page)
                        yield name, place, lines, content(lines)

        texts: list[str] = []
        for (_, _, own, _), near in _paired(rows()):
            texts.append("\n".join(main_lines(own, near and near[2])))
            if len(texts) == waiting[0].num_rows:
                done = waiting.popleft()
                yield pa.RecordBatch.from_arrays([*(done.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, into])
                texts = []

    schema = T.StructType([*pages.schema.fields, T.StructField(into, T.StringType())])
    return placed.repartitionByRange(host, path, order).sortWithinPartitions(host, path, order).mapInArrow(difference, schema)
