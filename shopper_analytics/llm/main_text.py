"""Main text of web pages by paths that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .storage import written
from .url_filter import url_host

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = set("nav footer aside form script style noscript template iframe svg button select textarea dialog menu head title".split())
#: Words in an element's class or id that mark it as something beside the main text.
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Beginnings of names that say what an element has or is about, not what it is.
ABOUT = ("has-", "with-", "no-", "category-", "tag-")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that may be a page's main container.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: An opening tag that ends an open element of these kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}
CLOSES |= {tag: {"p"} for tag in "address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
WHITE = re.compile(r"[\x20\x09-\x0D]+")
WORD = re.compile(r"\w")


class Run(NamedTuple):
    """A piece of text with the innermost container and element marked by name around it; ``linked`` is None for the end of a block."""

    inside: int
    text: str
    linked: bool | None
    heading: bool
    mark: int


class Nested:
    """Elements numbered as they open, each with the one around it (-1: none)."""

    def __init__(self) -> None:
        self.above: list[int] = []
        self.inside = -1

    def enter(self) -> int:
        self.above.append(self.inside)
        self.inside = len(self.above) - 1
        return self.inside

    def leave(self) -> None:
        self.inside = self.above[self.inside]

    def around(self, i: int) -> Iterator[int]:
        """The element and all around it, outwards."""
        while i >= 0:
            yield i
            i = self.above[i]

    def within(self, chosen: Container[int]) -> set[int]:
        """All elements that are chosen or lie in a chosen one."""
        found: set[int] = set()
        for i, above in enumerate(self.above):
            if i in chosen or above in found:
                found.add(i)
        return found

    def summed(self, own: dict[int, int]) -> list[int]:
        """Each element's own size and that of all in it."""
        sizes = [own.get(i, 0) for i in range(len(self.above))]
        for i in range(len(sizes) - 1, -1, -1):
            if self.above[i] >= 0:
                sizes[self.above[i]] += sizes[i]
        return sizes


class PageText(HTMLParser):
    """Collects a page's text together with the containers that it stands in.

    ``runs`` has the text outside menus, notices and the like; a line break or a new
    block puts a space between pieces. Containers are numbers into ``paths``, a digest
    of the tags and classes, without digits, of the element and those around it.
    ``blocks`` has (container, is a heading, length) for each heading and each block that is
    mostly unlinked: the page's article text. Memory grows with the page's length,
    however deep its elements lie.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.tags: Counter[str] = Counter()
        self.paths: list[str] = []
        self.runs: list[Run] = []
        self.aside = self.links = self.headings = self.main = 0
        self.containers, self.marked = Nested(), Nested()
        self.articles: dict[int, int] = {}
        self.feed(html)
        self.close()
        if self.marked.above:
            dropped = self.marked.within(set(range(len(self.marked.above))) - self._kept_marks())
            self.runs = [run for run in self.runs if run.mark not in dropped]
        self.blocks = list(self._article_blocks())

    def _break(self) -> None:
        if self.runs and self.runs[-1].linked is not None:
            self.runs.append(Run(self.containers.inside, " ", None, False, -1))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        if tag in VOID:
            return
        if ends := CLOSES.get(tag):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self._close_down_to(i)
                    break
                if self.open[i][1] or self.open[i][0] in {"ul", "ol", "table", "dl"}:
                    break
        aside = tag in ASIDE or (tag == "header" and not self.main)
        names = [n for key in ("class", "id") for n in (dict(attrs).get(key) or "").lower().split() if not n.startswith(ABOUT)]
        named = tag not in {"html", "body", "main", "article"} and any(part in ASIDE_NAMES for n in names for part in re.split(r"[^a-z]+", n))
        if named:
            self.marked.enter()
        if container := tag in CONTAINERS:
            classes = sorted({re.sub(r"\d+", "#", n) for n in (dict(attrs).get("class") or "").lower().split()})
            above = self.containers.inside
            number = self.containers.enter()
            around = self.paths[above] if above >= 0 else ""
            self.paths.append(blake2b(" ".join([around, tag, *classes]).encode("utf-8", "replace"), digest_size=16).hexdigest())
            if tag in {"article", "main"}:
                self.articles[number] = self.marked.inside
        self.open.append((tag, container, aside, named))
        self.tags[tag] += 1
        self.main += tag in {"article", "main"}
        self.aside += aside
        self.links += tag == "a"
        self.headings += tag in HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        if not self.tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_down_to(i)
                break
            if tag in INLINE and self.open[i][1]:
                break  # an inline end tag doesn't reach out of its container

    def _close_down_to(self, i: int) -> None:
        for tag, container, aside, named in self.open[i:]:
            self.aside -= aside
            self.links -= tag == "a"
            self.headings -= tag in HEADINGS
            self.main -= tag in {"article", "main"}
            self.tags[tag] -= 1
            if container:
                self.containers.leave()
            if named:
                self.marked.leave()
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.runs.append(Run(self.containers.inside, data, self.links > 0, self.headings > 0, self.marked.inside))

    def _kept_marks(self) -> set[int]:
        """The elements that stay although their name marks them as something beside the main text.

        These wrap the page's first or longest article or, on a page without
        articles, two thirds of the unlinked text.
        """
        held, marks = Counter(), Counter()
        for run in self.runs:
            if not run.linked and (size := len(run.text.strip())):
                held[run.inside] += size
                marks[run.mark] += size
        sizes = self.containers.summed(held)
        if filled := [i for i in self.articles if sizes[i]]:
            return {mark for i in (filled[0], max(filled, key=sizes.__getitem__)) for mark in self.marked.around(self.articles[i])}
        return {i for i, size in enumerate(self.marked.summed(marks)) if 3 * size > 2 * marks.total()}

    def _article_blocks(self) -> Iterator[tuple[int, bool, int]]:
        inside, heading, sizes = -1, False, [0, 0]
        for run in [*self.runs, Run(-1, " ", None, False, -1)]:
            if run.linked is None:
                if sizes[0] > sizes[1] or (heading and sizes[1]):
                    yield inside, heading, sum(sizes)
                heading, sizes = False, [0, 0]
            elif WORD.search(run.text):
                inside, heading = run.inside, heading or run.heading
                sizes[run.linked] += len(run.text.strip())

    def best_path(self) -> str | None:
        """The path of the innermost container that holds all of the page's article text."""
        if not self.blocks:
            return None
        shared = self.blocks[0][0]
        for other, _, _ in self.blocks:
            while shared != other:  # an element has a higher number than those around it
                shared, other = (self.containers.above[shared], other) if shared > other else (shared, self.containers.above[other])
        return self.paths[shared] if shared >= 0 else None

    def _in(self, path: str) -> set[int]:
        return self.containers.within({i for i, p in enumerate(self.paths) if p == path})

    def fits(self, path: str | None) -> bool:
        """Whether the containers of this path hold the page's article.

        Only remarks may stand outside them: shorter text without a heading that lies
        loose around the containers, neither in one of its own nor in an article.
        """
        if path is None:
            return False
        wanted = self._in(path)
        if not self.blocks:
            return bool(self.text(path))
        outside = [block for block in self.blocks if block[0] not in wanted]
        if not outside:
            return True
        holding = self.containers.summed(dict.fromkeys(wanted, 1))
        around = {-1} | {i for i, n in enumerate(holding) if n and i not in wanted}
        articles = self.containers.within(self.articles)
        loose = all(inside in around and inside not in articles and not heading for inside, heading, _ in outside)
        return loose and 2 * sum(size for _, _, size in outside) < sum(size for _, _, size in self.blocks)

    def text(self, path: str | None) -> str:
        """The text in the containers of this path, or all of it if the path is None."""
        wanted = self._in(path) if path is not None else None
        return WHITE.sub(" ", "".join(run.text for run in self.runs if wanted is None or run.inside in wanted)).strip(" ")


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"host": rows["host"], "path": [PageText(html or "").best_path() for html in rows["html"]]})


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts, agreed = [], []
        for html, path in zip(rows["html"], rows["path"], strict=True):
            page = PageText(html or "")
            agreed.append(page.fits(path))
            texts.append(page.text(path if agreed[-1] else page.best_path()))
        yield rows.drop(columns=["html", "path"]).assign(text=texts, by_consensus=agreed)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, by_consensus``: the article on every page.

    1. Each page votes for the path of the innermost container that holds all its
       headings and unlinked blocks outside menus, adverts, comments and the like.
    2. The path with most votes wins its host; ties go to the first by name.
    3. Every page is read again, taking the containers of the winning path. A page
       whose article isn't in them uses its own vote (``by_consensus`` false).

    White space in a block becomes one space, as does the end of a block. Null and
    empty html and pages without text give an empty text. Pages without a host
    count as one host. Repeated rows each give a row; an empty table gives none.
    """
    known = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host"))
    votes = known.select("host", "html").mapInPandas(_votes, "host string, path string").where("path is not null").groupBy("host", "path").count()
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    winners = written(votes.withColumn("place", place).where("place = 1").select("host", "path"), "host-paths")
    rows = known.join(winners, "host", "left").select("page_id", "url", "html", "path")
    schema = rows.selectExpr("page_id", "url", "'' AS text", "false AS by_consensus").schema
    return rows.mapInPandas(_extracted, schema)
