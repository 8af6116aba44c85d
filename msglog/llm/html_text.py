"""The main text of web pages, with site templates removed.

Every element's subtree (tag, class and text) is hashed, and the hashes are
counted per host. A subtree that recurs across many different pages of its host
is part of the site's template and goes, whatever it looks like. What differs
from page to page but is no article text either (menus, notices, comments and
so on) goes by its tag, class, id or role, unless it is a wrapper around the
main text. A page with an article or main element gives only the text inside it.

Running text inside an article is never counted as a template, so that copied
articles and passages that many articles share stay whole; only boxes of links
are. What lies in a main element beside its article is counted like the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.tables import written

#: A template recurs on at least so many different pages of a host, however many the host has.
#: Passages outside articles that fewer pages quote stay.
MIN_PAGES = 8

RAW = "script|style|noscript|template|textarea|svg|iframe|title"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a start tag of the same kind ends, and what such a search doesn't leave.
ENDS_OWN_KIND = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}
HOLDS_BLOCKS = frozenset("article aside body blockquote dd details div fieldset figure footer form header li main nav section table td th ul ol".split())
NO_TEXT = frozenset("head nav footer aside form menu button select dialog".split())
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split()
)

COMMENTS = frozenset("comment comments disqus".split())
#: Whole class names and ids that name the main content.
MAIN_NAMES = frozenset("main main-content main_content maincontent".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ROLE_MAIN = re.compile(r"""(?<![\w-])role\s*=\s*["']?\s*main(?![\w-])""", re.I)
WORD = re.compile(r"[a-z]+")


class Page:
    """A page as a flat list of steps: a text, the opening of element k as k, its
    end as -1 - k. Elements know their tag, marks (words of class, id and role),
    digest, and the place of their end."""

    def __init__(self, source: str) -> None:
        self.steps: list[str | int] = []
        self.tag: list[str] = []
        self.marks: list[frozenset[str]] = []
        self.is_main: list[bool] = []
        self.named_main: list[bool] = []
        self.digest: list[int] = []
        self.end: list[int] = []
        self.up: list[int] = []
        self.chars: list[int] = []
        self.link_chars: list[int] = []
        self._open: list[int] = []
        self._open_tags: Counter[str] = Counter()
        self._inner: list[list[str]] = []
        self._start("", "")
        at = 0
        for token in TOKEN.finditer(source):
            self._text(source[at : token.start()])
            at = token.end()
            if tag := token["tag"]:
                self._close(tag.lower()) if token["end"] else self._begin(tag.lower(), token["attributes"])
        self._text(source[at:])
        self._end_down_to(0)
        self.roots = {k for k in range(len(self.tag)) if self.is_root(k)}
        self.wrappers = self._wrappers()
        self.boxes = self._boxes()

    def _text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self.steps.append(text)
            words = " ".join(text.split())
            self._inner[-1].append(words)
            self.chars[self._open[-1]] += len(words)

    def _start(self, tag: str, attributes: str) -> None:
        found = " ".join(MARKS.findall(attributes)).lower() if attributes else ""
        self.steps.append(len(self.tag))
        self.up.append(self._open[-1] if self._open else -1)
        self._open.append(len(self.tag))
        self._open_tags[tag] += 1
        self._inner.append([tag, found])
        self.tag.append(tag)
        self.marks.append(frozenset(WORD.findall(found)))
        self.is_main.append(tag == "main" or "main" in found and bool(ROLE_MAIN.search(attributes)))
        self.named_main.append("main" in found and not MAIN_NAMES.isdisjoint(re.split(r"[\s\"']+", found)))
        for column in (self.digest, self.end, self.chars, self.link_chars):
            column.append(0)

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and tag != "br":
            self._end_nearest("p", HOLDS_BLOCKS)
        if tag in ENDS_OWN_KIND:
            for kind in ("td", "th") if tag in ("td", "th") else ("dt", "dd") if tag in ("dt", "dd") else (tag,):
                self._end_nearest(kind, ENDS_OWN_KIND[tag])
        self._start(tag, attributes)
        if tag in VOID:
            self._end_down_to(len(self._open) - 1)

    def _close(self, tag: str) -> None:
        self._end_nearest(tag, ())

    def _end_nearest(self, tag: str, fence: tuple[str, ...] | frozenset[str]) -> None:
        if not self._open_tags[tag]:
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tag[self._open[depth]]
            if name == tag:
                return self._end_down_to(depth)
            if name in fence:
                return None
        return None

    def _end_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            k = self._open.pop()
            self._open_tags[self.tag[k]] -= 1
            self.digest[k] = xxhash.xxh3_64_intdigest("\0".join(self._inner.pop())) - 2**63
            self.end[k] = len(self.steps)
            self.steps.append(-1 - k)
            if self.tag[k] == "a":
                self.link_chars[k] = self.chars[k]
            if self._open:
                up = self._open[-1]
                self._inner[-1].append(str(self.digest[k]))
                self.chars[up] += self.chars[k]
                self.link_chars[up] += self.link_chars[k]

    def holds_most(self, k: int) -> bool:
        """Whether most of the page's text that isn't in links lies in element k."""
        return 2 * (self.chars[k] - self.link_chars[k]) > self.chars[0] - self.link_chars[0]

    def is_root(self, k: int) -> bool:
        """Whether an element's text is main text. One that is named like noise
        isn't, unless it is the main element or holds most of the page's text."""
        tag = self.tag[k]
        if not self.chars[k] or tag not in BLOCKS or tag == "header" or tag in NO_TEXT and tag != "form":
            return False
        return self.is_main[k] or (tag == "article" or self.named_main[k]) and (NOISE.isdisjoint(self.marks[k]) or self.holds_most(k))

    def _with_all_above(self, elements: Iterable[int]) -> set[int]:
        """The elements and everything around them."""
        found: set[int] = set()
        for k in elements:
            while k >= 0 and k not in found:
                found.add(k)
                k = self.up[k]
        return found

    def _inside(self, elements: set[int]) -> list[bool]:
        """For each element, whether it lies in one of the elements."""
        found = [False]
        for up in self.up[1:]:
            found.append(found[up] or up in elements)
        return found

    def _wrappers(self) -> set[int]:
        """Elements around the main text, which stay whatever they are called.
        An article much shorter than the longest one may be a teaser in a box of
        related pages and saves no element around it. Without an article, and
        inside one, what holds most of the page's text stays; comments on an
        article don't, however long they are."""
        mains = {k for k in self.roots if self.is_main[k]}
        in_main = self._inside(mains)
        articles = {k for k in self.roots - mains if not mains or in_main[k]}
        in_article = self._inside(articles)
        longest = max((self.chars[k] for k in articles), default=0)
        found = {k for k, tag in enumerate(self.tag) if tag in ("", "html", "body")}
        kept = mains | {k for k in articles if 2 * self.chars[k] >= longest}
        found |= self._with_all_above(self.up[k] for k in kept)
        for k, tag in enumerate(self.tag):
            if (tag == "form" or tag not in NO_TEXT and not NOISE.isdisjoint(self.marks[k])) and self.holds_most(k):
                if not articles or COMMENTS.isdisjoint(self.marks[k]) and in_article[k]:
                    found.add(k)
        return found

    def is_noise(self, k: int, inside: bool) -> bool:
        """A header inside an article is the article's own."""
        if k in self.wrappers:
            return False
        return self.tag[k] in NO_TEXT or not NOISE.isdisjoint(self.marks[k]) or (self.tag[k] == "header" and not inside)

    def _boxes(self) -> set[int]:
        """Elements that go if they recur: all blocks that neither are nor hold main
        text as a whole and, inside an article, only those that are mostly links."""
        around = self._with_all_above(self.roots)
        in_article = self._inside({k for k in self.roots if self.tag[k] == "article"})
        return {
            k
            for k in range(1, len(self.tag))
            if self.chars[k] and k not in around and self.tag[k] in BLOCKS and (not in_article[k] or 2 * self.link_chars[k] > self.chars[k])
        }

    def candidates(self) -> set[int]:
        """Digests of the subtrees that may belong to a template."""
        return {self.digest[k] for k in self.boxes}

    def candidates_in_text(self) -> set[int]:
        """Those whose removal can change the page's text: on a page with main
        elements or articles, only what lies inside them."""
        inside = self._inside(self.roots)
        return {self.digest[k] for k in self.boxes if inside[k] or not self.roots}

    def text(self, templates: frozenset[int] | set[int]) -> str:
        """The blocks of the main text, one a line."""
        skip = lambda k, inside: k in self.boxes and self.digest[k] in templates or self.is_noise(k, inside > 0)
        for rooted in (True, False):
            lines, block, inside, at, seen = [], [], 0, 0, False
            while at < len(self.steps):
                step = self.steps[at]
                if isinstance(step, str):
                    if inside or not rooted:
                        block.append(step)
                else:
                    k = step if step >= 0 else -1 - step
                    if self.tag[k] in BLOCKS:
                        lines.append(" ".join("".join(block).split()))
                        block = []
                    if k in self.roots:
                        seen = True
                        inside += 1 if step >= 0 else -1
                    elif step >= 0 and k and skip(k, inside):
                        at = self.end[k]
                at += 1
            if seen or not rooted:
                return "\n".join(filter(None, [*lines, " ".join("".join(block).split())]))
        return ""


def host(url: str = "url"):
    """The host of an address in lower case, without user and port; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def page_templates(pages: DataFrame) -> DataFrame:
    """(page, templates) for pages(page, host, html): the digests of those of a
    page's subtrees that recur across its host and can hold text of the page.
    Pages without any are left out. Counts cover every subtree that may belong to
    a template, as one page's menu can stand in another page's text. Copies of a
    page count once."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([p.digest[0] for p in found], pa.int64()),
                    pa.array([sorted(p.candidates()) for p in found], pa.list_(pa.int64())),
                    pa.array([sorted(p.candidates_in_text()) for p in found], pa.list_(pa.int64())),
                ],
                ["page", "host", "content", "digests", "in_text"],
            )

    columns = "page long, host string, content long, digests array<long>, in_text array<long>"
    seen = written(pages.select("page", "host", "html").mapInArrow(digest, columns), "page-digests")
    boxes = seen.select("host", "content", F.explode("digests").alias("digest"))
    counts = boxes.distinct().groupBy("host", "digest").count()
    recurring = counts.where(F.col("count") >= MIN_PAGES).select("host", "digest")
    in_text = seen.select("page", "host", F.explode("in_text").alias("digest"))
    return in_text.join(recurring, ["host", "digest"]).groupBy("page").agg(F.collect_set("digest").alias("templates"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages(page_id, url, html): the main
    text's blocks in page order, one a line, white space inside a block as one
    space. A null html has an empty text; pages without a host in their address
    make a host of their own. Repeated rows come back each."""
    html_ = F.col("html").cast("string")
    keyed = pages.select("page_id", "url", html_.alias("html"), host().alias("host"), F.xxhash64("page_id", "url", html_).alias("page"))
    # Stored first, so that Spark knows the table's size before it decides whether the pages have to move.
    joined = keyed.join(written(page_templates(keyed), "page-templates"), "page", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source.as_py() or "").text(set(digests or ())) for source, digests in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "templates").mapInArrow(extract, f"page_id {kind}, url string, text string")
