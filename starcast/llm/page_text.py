"""Main text of web pages, found by the consensus of each host's pages.

Pages of one host share a layout. Every page votes for the container that holds most of its
running text, widened to take in the headline and the text beside it, and named by its path of
tags and classes without digits; per host the path with
the most votes wins. The pages are then read again and the text inside the winning path is
kept, so a page with little text of its own still gets the right container.

Menus, comments and the like are no part of the article. An element is taken for one of them by
its name, unless it turns out to be a wrapper around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import free_name, stored
from starcast.sources.archive import read_table

# Elements without content, elements that part blocks of text, and elements that never hold article text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody tfoot thead tr ul".split())
NEVER = set("aside button canvas dialog footer head iframe menu nav noscript object script select style svg "
            "template textarea title".split())
# Blocks that hold text themselves rather than other blocks.
LEAVES = set("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split())
# Blocks inside a text: an article is never just one of them.
PARTS = set("blockquote dl figure ol table tbody tfoot thead ul".split())
CONTAINERS = BLOCKS - LEAVES - PARTS
HEADINGS = {f"h{level}": level for level in range(1, 7)}
ARTICLE = {"article", "main"}
# An element named so by its class, id or role is no part of the article.
NOISE = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar aside "
            "complementary menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices "
            "popup modal newsletter subscribe signup login share sharing social comment comments disqus reply replies "
            "respond related recommended footer contentinfo masthead toolbar pagination pager search".split())
# Readers' own text can outweigh the article.
READERS = set("comment comments disqus reply replies respond".split())
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ARTICLE_WEIGHT = 3.0
NESTED_WEIGHT = 0.5


class _Doubtful:
    """An element that is left out unless it wraps the article."""

    __slots__ = ("outer", "firm", "holds_article", "running", "skipped")

    def __init__(self, outer, firm):
        self.outer, self.firm = outer, firm
        self.holds_article = self.skipped = False
        self.running = 0.0


class _Element:
    __slots__ = ("tag", "path", "never", "doubt", "in_article", "in_link", "level")

    def __init__(self, tag, path, never, doubt, in_article, in_link, level):
        self.tag, self.path, self.never, self.doubt = tag, path, never, doubt
        self.in_article, self.in_link, self.level = in_article, in_link, level


class _Page(HTMLParser):
    """A page's blocks of text, each with the path of its container."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._doubts = [_Doubtful(None, False)]
        self._open = [_Element("", 0, False, self._doubts[0], False, False, 0)]
        self._tags: Counter = Counter()
        self._text: list[tuple[_Doubtful, str]] = []
        self._raw: list[tuple[int, int, list[tuple[_Doubtful, str]]]] = []
        self._outer: dict[int, int | None] = {0: None}
        self._articles: set[int] = set()
        self._whole_page = {0}
        self.feed(html)
        self.close()
        self._end_block()
        self._judge()
        self._blocks = [(path, level, text) for path, level, parts in self._raw
                        if (text := " ".join("".join(t for d, t in parts if not d.skipped).split()))]

    def _end_block(self) -> None:
        if self._text:
            self._raw.append((self._open[-1].path, self._open[-1].level, self._text))
            self._text = []

    def _judge(self) -> None:
        """Doubtful elements stay when they hold the article's headline, <main> or most of the running text."""
        page, *doubts = self._doubts
        for d in reversed(doubts):
            d.outer.holds_article |= d.holds_article
            if d.holds_article or not d.firm:
                d.outer.running += d.running
        for d in doubts:
            wraps = d.holds_article or (not d.firm and 2 * d.running > page.running)
            d.skipped = d.outer.skipped or not wraps

    def best(self) -> int | None:
        """The path of the container with the most running text; None for a page without text."""
        own: Counter = Counter()
        for path, _, text in self._blocks:
            own[path] += len(text)
        whole = Counter(own)
        # A container is known before those inside it.
        for path in reversed(self._outer):
            if whole[path] and (outer := self._outer[path]) is not None:
                whole[outer] += whole[path]
        scores = {path: (own[path] + NESTED_WEIGHT * (n - own[path])) * (ARTICLE_WEIGHT if path in self._articles else 1.0)
                  for path, n in whole.items() if n}
        if not scores:
            return None
        path = max(scores, key=lambda path: (scores[path], path))
        return path if path in self._articles else self._with_neighbours(self._with_headline(path), own, whole)

    def _upwards(self, path: int | None) -> list[int]:
        """``path`` and all containers around it."""
        found = []
        while path is not None:
            found.append(path)
            path = self._outer[path]
        return found

    def _with_headline(self, path: int) -> int:
        """The smallest container that holds ``path`` and the headline before it."""
        inside = self._inside(path)
        if any(level == 1 and home in inside for home, level, _ in self._blocks):
            return path
        first = next(i for i, (home, _, _) in enumerate(self._blocks) if home in inside)
        titled = self._blocks[first][1] > 0
        for wanted in (1,) if titled else (1, 2):
            homes = [home for home, level, _ in self._blocks[:first] if level == wanted]
            if homes:
                around = set(self._upwards(homes[-1]))
                both = next(p for p in self._upwards(path) if p in around)
                # Far from a text with a title of its own, it is the site's name; a lesser one is another text's.
                return path if both in self._whole_page and (titled or wanted > 1) else both
        return path

    def _with_neighbours(self, path: int, own: Counter, whole: Counter) -> int:
        """The container whose own text stands beside ``path``, if there is one."""
        inside = self._inside(path)
        titled = any(level == 1 and home in inside for home, level, _ in self._blocks)
        for outer in self._upwards(path)[1:]:
            if titled and outer in self._whole_page:
                break
            if own[outer]:
                path = outer
            elif whole[outer] > whole[path]:
                break
        return path

    def _inside(self, path: int) -> set[int]:
        inside = {path}
        for inner, outer in self._outer.items():
            if outer in inside:
                inside.add(inner)
        return inside

    def within(self, path: int) -> list[str]:
        inside = self._inside(path)
        return [text for home, _, text in self._blocks if home in inside]

    def _pop(self) -> None:
        self._tags[self._open.pop().tag] -= 1

    def _close(self, tags: set[str]) -> None:
        while self._open[-1].tag not in tags:
            self._pop()
        self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if self._tags["p"]:
                self._close({"p"})
        elif tag in ("br", "td", "th"):
            self._text.append((self._open[-1].doubt, " "))
        if tag in VOID:
            return
        if ends := ENDS.get(tag):
            inner = next((e.tag for e in reversed(self._open) if e.tag in ends | {"ul", "ol", "dl", "table", "select"}), "")
            if inner in ends:
                self._close({inner})
        up = self._open[-1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        never = up.never or tag in NEVER or (tag == "header" and not up.in_article)
        doubt = up.doubt
        if not never and (named or tag == "form") and tag not in ARTICLE | {"html", "body"}:
            words = set(re.split(r"[^a-z]+", " ".join(named.values()).lower())) - {""}
            if tag == "form" or words & NOISE:
                # A name of nothing else, such as "cookie-notice", is no wrapper's, however long the text.
                doubt = _Doubtful(up.doubt, bool(words) and (words <= NOISE or bool(words & READERS)))
                self._doubts.append(doubt)
        in_article = up.in_article or tag in ARTICLE
        if not never and (tag == "main" or (tag == "h1" and in_article)):
            doubt.holds_article = True
        path = up.path
        if tag in CONTAINERS:
            kind = " ".join(sorted(re.sub(r"\d+", "", named.get("class", "")).split()))
            path = xxhash.xxh64_intdigest(f"{path}>{tag}.{kind}") >> 1
            self._outer.setdefault(path, up.path)
            if tag in ARTICLE:
                self._articles.add(path)
            if tag in ("html", "body"):
                self._whole_page.add(path)
        self._open.append(_Element(tag, path, never, doubt, in_article, up.in_link or tag == "a", HEADINGS.get(tag, up.level)))
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self._tags[tag] > 0:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        e = self._open[-1]
        if not e.never:
            self._text.append((e.doubt, data))
            if not e.in_link:
                e.doubt.running += len(data.strip()) * (ARTICLE_WEIGHT if e.in_article else 1.0)


def best_path(html: str | None) -> int | None:
    """The path of the container that holds the page's article; None for a page without text."""
    return _Page(html or "").best()


def text_within(html: str | None, path: int | None) -> str:
    """Blocks of text inside ``path``, or inside the page's own best container if it lacks that path."""
    if not html:
        return ""
    page = _Page(html)
    blocks = page.within(path) if path is not None else []
    if not blocks and (own := page.best()) is not None:
        blocks = page.within(own)
    return "\n\n".join(blocks)


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", result: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``result``.

    Blocks are parted by an empty line, white space inside a block is one space. A page without
    text or html gives an empty text. Pages without a host vote together. Repeated pages vote
    each time and get the same text.
    """
    @F.arrow_udf("long")
    def vote(html: pa.Array) -> pa.Array:
        return pa.array((best_path(h.as_py()) for h in html), pa.int64())

    @F.arrow_udf("string")
    def read(html: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array((text_within(h.as_py(), p.as_py()) for h, p in zip(html, path)), pa.string())

    host, path = free_name(pages, "_host"), free_name(pages, "_path")
    host_of = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    votes = pages.select(host_of.alias(host), vote(F.col(html_col)).alias(path)).where(F.col(path).isNotNull())
    # Read from a file, the winners leave the join free to split a host with very many pages.
    winners = stored(votes.groupBy(host, path).agg(F.count("*").alias("n")).groupBy(host).agg(
        F.max_by(path, F.struct("n", path)).alias(path)), "host-paths")
    kept = [c for c in pages.columns if c.lower() != result.lower()]
    return (pages.withColumn(host, host_of).join(winners, host, "left")
            .withColumn(result, read(F.col(html_col), F.col(path))).select(*kept, result))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
