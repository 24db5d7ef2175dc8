"""The main text of web pages, found by comparing each page with its neighbour.

Pages of one host are sorted by URL path.  The text lines of a page are aligned with
those of the page nearest to it (the longest common subsequence); what both have is
the site's template and is deleted, be it a menu, a notice or an advert.

Markup corrects this where a comparison can't tell.  Lines inside an ``article`` stay
even if another page has them too, as copied articles and quotations do; beside it, lines
of the ``main`` element stay only if a comparison shows that they are the page's own.
Elements that never hold the main text go even if they are unique or the host has one page.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from math import isqrt
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import slices
from roomledger.session import shared_dir

#: Elements that don't end a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without a closing tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text.
UNSEEN = frozenset("audio canvas head iframe noscript object script select style svg template textarea title video".split())
#: Elements, and words in ``class``, ``id`` or ``role``, that mark what isn't the main text.
ASIDE = frozenset("aside button dialog footer form menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer login menu modal nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Inside an article these hold its headline.
HEADERS = frozenset("header masthead".split())

ARTICLE, MAIN, OPEN, OUT = range(4)
#: Begins stored lines of an article; no other line has a tab, as white space is one space.
_IN_ARTICLE = "\t"
_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PAGES = "page_id long, url string, host string, path string, lines binary, shown binary, part int"


class PageLines(HTMLParser):
    """The text lines of a page, each with the part of the page that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.articles = self.mains = 0
        self.left_out, self.nested, self.unseen = "", 0, False
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append((line, OUT if self.left_out else ARTICLE if self.articles else MAIN if self.mains else OPEN))

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in UNSEEN or tag in ASIDE or (tag in HEADERS and not self.articles):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
        # an article's class may list its topics, so only a whole name counts there
        words = {w for n in names for w in (n.split() if tag == "article" else _WORD.findall(n))}
        return not words.isdisjoint(ASIDE_WORDS) or (not self.articles and not words.isdisjoint(HEADERS)) or any(k == "hidden" for k, _ in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in EMPTY:
            return
        if self.left_out and not self.unseen and ((self.left_out == "p" and tag not in INLINE) or (tag in ("article", "main") and not self.lines_in_article())):
            self.left_out = ""  # it was never closed
        if self.left_out:
            self.nested += tag == self.left_out
        elif self._is_aside(tag, attrs):
            self.end_line()
            self.left_out, self.nested, self.unseen = tag, 1, tag in UNSEEN
        else:
            self.articles += tag == "article"
            self.mains += tag == "main"

    def lines_in_article(self) -> bool:
        return self.articles > 0 or any(part == ARTICLE for _, part in self.lines)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE or tag == self.left_out:
            self.end_line()
        if self.left_out:
            self.nested -= tag == self.left_out
            if not self.nested or tag == "body":
                self.left_out, self.unseen = "", False
        else:
            self.articles -= tag == "article" and self.articles > 0
            self.mains -= tag == "main" and self.mains > 0

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)


def in_common(ours: list, theirs: list) -> set[int]:
    """Places in ``ours`` of a longest common subsequence of both.

    Rows of the alignment are bit sets over ``theirs``, and only every so many are
    kept; those between are made again on the way back.
    """
    both = set(ours) & set(theirs)
    at = [i for i, x in enumerate(ours) if x in both]
    theirs = [x for x in theirs if x in both]
    where: dict = dict.fromkeys(both, 0)
    for j, x in enumerate(theirs):
        where[x] |= 1 << j
    full = (1 << len(theirs)) - 1

    def rows(first: int, last: int, row: int) -> Iterator[int]:
        for i in at[first:last]:
            hit = row & where[ours[i]]
            row = ((row + hit) | (row - hit)) & full  # a zero bit is where the length grows
            yield row

    step = isqrt(len(at)) + 1
    starts = [full]
    for first in range(0, len(at), step):
        *_, last = rows(first, first + step, starts[-1])
        starts.append(last)
    found, column = set(), len(theirs)
    for block in reversed(range(len(starts) - 1)):
        kept = [starts[block], *rows(block * step, (block + 1) * step, starts[block])]
        row = len(kept) - 1
        while row and column:
            if kept[row] >> (column - 1) & 1:
                column -= 1
                continue
            row -= 1
            if kept[row] >> (column - 1) & 1:
                found.add(at[block * step + row])
                column -= 1
    return found


def page_row(page_id: int | None, url: str | None, html: str | None, part: int | None = None) -> dict:
    """A page as digests of all its lines, and the text of those that may be shown, the others being empty."""
    lines = PageLines(html or "").lines
    marked = any(kind in (ARTICLE, MAIN) for _, kind in lines)
    shown = [_IN_ARTICLE + t if kind == ARTICLE else t if kind == (MAIN if marked else OPEN) else "" for t, kind in lines]
    found = _URL.match(url or "")
    return {
        "page_id": page_id,
        "url": url,
        "host": found[1].lower() if found else "",
        "path": found[2] if found else "",
        "lines": b"".join(blake2b(t.encode("utf-8", "replace"), digest_size=8).digest() for t, _ in lines),
        "shown": zlib.compress("\n".join(shown).encode("utf-8", "replace")),
    }


def digests(page: dict) -> list[bytes]:
    return [page["lines"][i : i + 8] for i in range(0, len(page["lines"]), 8)]


def nearest(page: dict, others: list[dict | None]) -> dict | None:
    """Of some pages the one of the same host whose path agrees longest; copies don't count."""
    near = [o for o in others if o and page["host"] and o["host"] == page["host"] and o["lines"] != page["lines"]]
    return max(near, key=lambda o: len(commonprefix([o["path"], page["path"]])), default=None)


def pass_page(before: list[dict], page: dict) -> list[dict]:
    """The last page passed, after the last one that isn't a copy of it."""
    if before and before[-1]["lines"] == page["lines"]:
        return [*before[:-1], page]
    return [*before[-1:], page]


def main_text(page: dict, other: dict | None) -> str:
    """The lines of a page that may be shown and that the other page doesn't have, and all of its article."""
    shown = zlib.decompress(page["shown"]).decode().split("\n")
    if other:
        template = in_common(digests(page), digests(other))
    else:  # nothing shows which lines beside an article are the page's own
        template = range(len(shown) if any(t.startswith(_IN_ARTICLE) for t in shown) else 0)
    return " ".join(t.removeprefix(_IN_ARTICLE) for i, t in enumerate(shown) if t and (t.startswith(_IN_ARTICLE) or i not in template))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id`` (an integer), ``url`` and ``html``.  White space inside a
    block becomes one space, and one space joins the blocks.  A page without main text,
    or without any ``html``, has an empty one.  Pages without a host in their ``url``
    are compared with none.  Copies of a page are compared with the last different page
    before them or the one right after.
    """
    shared_dir(pages.sparkSession)
    names = [c.split()[0] for c in _PAGES.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 3, pa.binary(), pa.binary(), pa.int32()]
    schema = pa.schema(list(zip(names, kinds)))
    pack = lambda rows: pa.RecordBatch.from_pylist(rows, schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                yield pack([page_row(**row) for row in part.to_pylist()])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, []
        for batch in batches:
            for page in batch.drop_columns(["shown"]).to_pylist():
                first, last = first or page, pass_page(last, page)
        here = {"part": TaskContext.get().partitionId(), "shown": None}
        yield pack([page | here for page in (first, *last) if page])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    order = ["host", "path", "page_id", "lines"]
    in_order = pages.select(*columns).mapInArrow(read, _PAGES).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # up to three pages of each partition: its first, and the last that differ
    ends = sorted((p.asDict() for p in in_order.mapInArrow(edges, _PAGES).collect()), key=lambda p: p["part"])
    known = pages.sparkSession.sparkContext.broadcast(ends)
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, before, page, done = TaskContext.get().partitionId(), [], None, []
        for other in known.value:
            if other["part"] < here:
                before = pass_page(before, other)

        def finish(following: dict | None) -> None:
            text = main_text(page, nearest(page, [*reversed(before), following]))
            done.append({"page_id": page["page_id"], "url": page["url"], "text": text, "n_chars": len(text)})

        for batch in batches:
            for row in batch.to_pylist():
                if page:
                    finish(row)
                    before = pass_page(before, page)
                page = row
            yield pa.RecordBatch.from_pylist(done, schema=out)
            done.clear()
        if page:
            finish(next((other for other in known.value if other["part"] > here), None))
            yield pa.RecordBatch.from_pylist(done, schema=out)

    return in_order.mapInArrow(compare, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
