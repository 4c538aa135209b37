"""Main text of web pages, taken from the containers that the pages of a host agree on."""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.encoding import runs
from creditlens.llm.workspace import written

# Elements without an end tag, and those that hold no text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head title script style noscript template iframe object svg math canvas audio video nav aside form button select textarea dialog menu".split())
# Elements that stand in lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
    " hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# An element that may lack its end tag ends where one of these begins, unless the list or table around it is a new one.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": BLOCKS}
ENCLOSING = frozenset("html body ul ol dl table article section div main aside blockquote".split())
# Words in classes, ids and roles of page furniture. Headers are furniture only outside articles.
FURNITURE = re.compile(
    r"(ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|sidebar|breadcrumbs?|footer|contentinfo|complementary|cookies?|consent"
    r"|notices?|gdpr|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|shar(?:e|ing)|social|related|recommended|comment\w*|disqus|repl(?:y|ies)"
    r"|respond|pagination|pager|toolbar|widgets?)"
)
HEADER = frozenset(("header", "masthead", "topbar"))
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes like "has-sidebar" and "no-comments" say what is elsewhere on the page.
ELSEWHERE = re.compile(r"(?:has|with|without|no|is)[-_]", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@functools.lru_cache(maxsize=1 << 14)
def _kind(tag: str, classes: str, label: str) -> tuple[str, bool, bool]:
    """An element's step in a path, whether it is furniture, and whether it is a header."""
    general = sorted({re.sub(r"[\d_-]+", "-", x.lower()).strip("-") for x in classes.split()} - {""})
    words = {x.lower() for name in f"{classes} {label}".split() if not ELSEWHERE.match(name) for x in WORD.findall(name)}
    if tag in ("html", "body", "main"):
        words = set()
    furniture = tag in UNREAD or tag == "footer" or any(map(FURNITURE.fullmatch, words))
    return ".".join([tag, *general]), furniture, tag == "header" or bool(HEADER & words)


class Element:
    __slots__ = ("tag", "path", "parent", "in_article", "unread")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]], parent: Element | None):
        self.tag, self.parent = tag, parent
        if parent is None:
            self.path, self.in_article, self.unread = "", False, False
            return
        named = dict(attributes)
        step, furniture, header = _kind(tag, named.get("class") or "", f"{named.get('id') or ''} {named.get('role') or ''}")
        self.path = f"{parent.path}/{step}"
        self.in_article = parent.in_article or tag in ("article", "main")
        self.unread = parent.unread or furniture or "hidden" in named or (header and not self.in_article)


class PageBlocks(HTMLParser):
    """Text blocks of a page in order, each with the element that holds it.

    ``blocks`` has [element, text, characters inside links]. White space within a block is one
    space; page furniture and what browsers don't show are left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Element, str, int]] = []
        self.open = [Element("", [], None)]
        self.pieces: list[str] = []
        self.links, self.linked = 0, 0
        self.feed(html)
        self.close()
        self._end_block()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which take a tenth of the time, are not needed

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = self.open[-1]
                while holder.parent and holder.tag not in BLOCKS:
                    holder = holder.parent
                self.blocks.append((holder, text, self.linked))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            for i in range(len(self.open) - 1, 0, -1):
                above = self.open[i].tag
                if tag in ENDED_BY.get(above, ()) or (above == "head" and tag == "body"):
                    del self.open[i:]
                elif above in ENCLOSING:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag not in EMPTY:
            self.open.append(Element(tag, attributes, self.open[-1]))
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.links -= sum(x.tag == "a" for x in self.open[i:])
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def best_container(page: PageBlocks) -> str | None:
    """Path of the container with the most running text: a block counts whole for the element around it and half for the next one."""
    score: dict[Element, float] = defaultdict(float)
    for holder, text, linked in page.blocks:
        around = holder.parent if holder.parent and holder.tag not in ENCLOSING else holder
        worth = max(0, len(text) - 2 * linked)
        score[around] += worth
        if around.parent:
            score[around.parent] += worth / 2
    return max(score, key=score.__getitem__).path if score else None


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(url, HOST, 1))


def parsed(pages: DataFrame) -> DataFrame:
    """``page`` (all columns but html), its ``host``, the path of its ``best`` container and its ``blocks`` of path and text."""

    @F.arrow_udf("best string, blocks array<struct<path: string, text: string>>")
    def read(htmls: pa.Array) -> pa.Array:
        best, starts, paths, texts = [], [0], [], []
        for run in runs(pc.fill_null(htmls, "")):
            for html in run.to_pylist():
                page = PageBlocks(html)
                best.append(best_container(page))
                paths += [holder.path for holder, _, _ in page.blocks]
                texts += [text for _, text, _ in page.blocks]
                starts.append(len(texts))
        blocks = pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(texts, pa.string())], ["path", "text"])
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), blocks)], ["best", "blocks"])

    kept = F.struct(*(x for x in pages.columns if x != "html"))
    read_once = read.asNondeterministic()("html")
    return pages.select(kept.alias("page"), _host("url").alias("host"), read_once.alias("read")).select("page", "host", "read.*")


def agreed_paths(votes: DataFrame, least: float = 0.05) -> DataFrame:
    """host and paths: the containers that at least a share ``least`` of the host's pages choose, most votes first.

    ``votes`` has host and best, a path of tags and classes from the top of the page down, without the
    numbers in classes. Only counts per host and path are shuffled, so that a host may hold any number of pages.
    """
    counts = votes.where("host != '' and best is not null").groupBy("host", "best").agg(F.count("*").alias("n"))
    chosen = counts.join(counts.groupBy("host").agg(F.sum("n").alias("total")), "host").where(F.col("n") >= least * F.col("total"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "best")))
    return chosen.groupBy("host").agg(ranked.alias("ranked")).select("host", F.col("ranked.best").alias("paths"))


def _within(path: Column, container: Column) -> Column:
    return F.concat(path, F.lit("/")).startswith(F.concat(container, F.lit("/")))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with the column ``text``, the main text of every page, in place of html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and readers' comments are left out.
    Every page's containers are scored, the best ones voted on per host, and the text taken from the first
    of the host's winning paths that the page has text in; pages without any, or without a host in their url, use
    their own best container. Blocks are joined by line ends. A null or empty html gives an empty text,
    repeated rows are all returned, and other columns stay (one named ``text`` is replaced).
    """
    rows = written(parsed(pages), "page-blocks")
    agreed = written(agreed_paths(rows.select("host", "best")), "agreed")  # its size is known before the join is planned
    present = F.filter("paths", lambda path: F.exists("blocks", lambda x: _within(x["path"], path)))
    container = F.coalesce(F.get(present, F.lit(0)), "best")
    # A function of the container, so that it is found once for a page and not for each of its blocks.
    texts = F.transform(F.array(container), lambda chosen: F.array_join(F.filter("blocks", lambda x: _within(x["path"], chosen))["text"], "\n"))
    kept = [F.col("page")[x].alias(x) for x in pages.columns if x not in ("html", "text")]
    return rows.join(agreed, "host", "left").select(*kept, F.coalesce(texts[0], F.lit("")).alias("text"))
