"""The main text of web pages, found by what the pages of a host agree on.

Each page looks for the lowest container that holds nearly all of its text.  The
pages of a host then vote on the path of tags and classes that leads to it, and
the text is taken from the winning path: a page whose own best container
misleads (a long comment, a short article) follows its host.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from viewtrends.operators.sizing import broadcast_if_small

# Comments, elements whose content is no markup, tags, declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|object|annotation-xml|annotation)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"<]*\"|'[^'<]*')*+[^>]*)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ARTICLE = re.compile(r"article|main|content|post|entry|story", re.I)  # a header below one of these is the article's own
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
    # Formulas are read as text.
    " math merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_CONTAINERS = frozenset("html body div main article section td content center".split())
_SET_ASIDE = frozenset("nav footer aside form menu dialog button select".split())
_SET_ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu".split())
# What class names and ids call reader comments, and other things beside the article.
_COMMENTS = frozenset("comment comments disqus replies reply respond".split())
_SET_ASIDE_NAMES = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav"
    " navbar navigation newsletter notice notices popup promo promoted recommended related share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# The word before these says what a thing is: comment-list is comments, share-price is no share button.
_PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content count form group holder icons inner item items layer left level"
    " link links list message outer panel posts region right row section slot stories thread title top unit wrap wrapper".split()
)
_ONLY_MENTIONS = frozenset("has hide no show with without".split())  # content has-sidebar is no sidebar
_NEARLY_ALL = 0.9  # share of a page's text outside links
# A start tag that ends an open element of the same group.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


def _kind(name: str) -> str:
    """The word of a class name or id that says what the element is."""
    words = [w.lower() for w in _NAME_PART.findall(name)]
    while len(words) > 1 and words[-1] in _PLAIN_WORDS:
        words.pop()
    return "" if not words or words[0] in _ONLY_MENTIONS else words[-1]


class _Mark:
    """An element that reads like no article, and the next such one around it."""

    __slots__ = ("around", "comments", "article")

    def __init__(self, around: int, comments: bool = False):
        self.around, self.comments, self.article = around, comments, False


class _Element:
    __slots__ = ("tag", "path", "mark")

    def __init__(self, tag: str, path: str, mark: int):
        self.tag, self.path, self.mark = tag, path, mark


def _opened(tag: str, rest: str, parent: _Element, marks: list[_Mark]) -> _Element:
    """The element that a start tag opens.  Its path holds tags and classes
    without digits, so that numbered classes of a host's pages agree.  An
    element that reads like no article is added to ``marks``."""
    aside = tag in _SET_ASIDE or (tag == "header" and not _ARTICLE.search(parent.path))
    step, comments = tag, False
    if rest and not rest.isspace():
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(rest)}
        names = sorted({re.sub(r"\d+", "", c) for c in values.get("class", "").split()} - {""})
        step = ".".join([tag, *names])
        if tag not in ("html", "body"):
            kinds = {_kind(name) for name in (*names, values.get("id", ""))}
            comments = not kinds.isdisjoint(_COMMENTS)
            hidden = re.search(r"(?i)(?:^|\s)hidden(?:\s|=|/|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", rest)) or values.get("aria-hidden") == "true"
            aside = bool(
                aside
                or kinds & _SET_ASIDE_NAMES
                or values.get("role", "").lower() in _SET_ASIDE_ROLES
                or hidden
                or "display:none" in values.get("style", "").replace(" ", "").lower()
            )
    if aside:
        marks.append(_Mark(parent.mark, comments))
    elif tag == "h1" or (tag in _CONTAINERS and _ARTICLE.search(step)):
        marks[parent.mark].article = True
    return _Element(tag, f"{parent.path}>{step}" if tag in _CONTAINERS else parent.path, len(marks) - 1 if aside else parent.mark)


def _set_aside(marks: list[_Mark], own: list[int]) -> list[bool]:
    """Which marked elements to leave out, given the text that each has
    outside links and outside other marked ones.  One that has the article's
    heading or container in it, and most of the text that is not comments, is a
    wrapper and stays.  If no text would be left, all but comments stay."""
    held = own.copy()
    for i in range(len(marks) - 1, 0, -1):
        if not marks[i].comments:
            held[marks[i].around] += held[i]
            marks[marks[i].around].article |= marks[i].article
    aside, comments = [False], [False]
    for i, mark in enumerate(marks[1:], 1):
        wrapper = mark.article and 2 * held[i] > held[0]
        comments.append(mark.comments or comments[mark.around])
        aside.append(aside[mark.around] or comments[i] or not wrapper)
    left = any(n for n, out in zip(own, aside) if not out)
    return aside if left or not held[0] else comments


def text_runs(page: str) -> Iterator[tuple[str, str, bool]]:
    """The page's text in pieces: container path, raw text (None where a
    block ends), and whether it stands in a link.  Parts that are no article
    are left out."""
    stack = [_Element("", "", 0)]
    runs: list[tuple[int, str, str | None, bool]] = []
    marks = [_Mark(0)]
    done, links = 0, 0
    for m in _MARKUP.finditer(page):
        top = stack[-1]
        if m.start() > done:
            runs.append((top.mark, top.path, page[done : m.start()], links > 0))
        done = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if m["close"] else 1
        if tag in _INLINE:
            if tag == "br":
                runs.append((top.mark, top.path, " ", False))
            continue
        runs.append((top.mark, top.path, None, False))
        if m["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag == "p" and stack[i].tag in _CONTAINERS:
                    break
        elif tag not in _VOID:
            if top.tag == "p":
                stack.pop()
            elif top.tag in _ENDS.get(tag, ()):
                stack.pop()
            stack.append(_opened(tag, m["rest"], stack[-1], marks))
    if done < len(page):
        runs.append((stack[-1].mark, stack[-1].path, page[done:], links > 0))
    own = [0] * len(marks)
    for mark, _, text, linked in runs:
        if text and not linked:
            own[mark] += len(text.strip())
    aside = _set_aside(marks, own)
    for mark, path, text, linked in runs:
        if not aside[mark]:
            yield path, text, linked


def best_container(page: str) -> tuple[str, float]:
    """Path of the page's main container, and how much text it holds outside
    links.  It is the lowest one with nearly all of the page's text, or the
    outermost around that which is named like an article or has text of its
    own: headline and introduction often stand beside the longest part."""
    own: dict[str, int] = defaultdict(int)
    for path, text, linked in text_runs(page):
        if text:
            own[path] += -len(text.strip()) if linked else len(text.strip())
    held: dict[str, int] = defaultdict(int)
    for path, score in own.items():
        while path:
            held[path] += max(score, 0)
            path = path.rpartition(">")[0]
        held[""] += max(score, 0)
    if not held[""]:
        return "", 0.0
    best = around = max((p for p, n in held.items() if n >= _NEARLY_ALL * held[""]), key=len)
    while around := around.rpartition(">")[0]:
        if own.get(around, 0) > 0 or _ARTICLE.search(around.rpartition(">")[2]):
            best = around
    return best, float(held[best])


def blocks_under(page: str, container: str) -> list[str]:
    """The text blocks of the containers with this path, white space within
    each made single spaces."""
    blocks, pieces = [], []
    below = container + ">"
    for path, text, _ in (*text_runs(page), ("", None, False)):
        if text is None:
            if pieces:
                if block := " ".join(html.unescape("".join(pieces)).split()):
                    blocks.append(block)
                pieces = []
        elif path == container or path.startswith(below):
            pieces.append(text)
    return blocks


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_container(page or "") for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["host", "path", "score"]
        )


@F.arrow_udf(StringType())
def _text_under(pages: pa.Array, paths: pa.Array) -> pa.Array:
    """Text under the host's path, or under the page's own best container
    where it has nothing at that path."""
    texts = []
    for page, path in zip(pages.to_pylist(), paths.to_pylist()):
        blocks = blocks_under(page or "", path) if path else []
        texts.append("\n\n".join(blocks or blocks_under(page or "", best_container(page or "")[0])))
    return pa.array(texts, pa.string())


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without port; empty if it has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The winning container path of every host: the one with most votes,
    then the greatest score.  Pages without text have no vote."""
    votes = pages.select(host_of(F.coalesce(url_col, F.lit(""))).alias("host"), F.col(html_col)).mapInArrow(_vote, "host string, path string, score double")
    tally = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"), F.sum("score").alias("score"))
    return tally.groupBy("host").agg(F.max_by("path", F.struct("votes", "score", "path")).alias("path"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: its id and url, ``text`` (the main text,
    blocks parted by an empty line; empty if there is none) and ``n_chars``.

    Character references are decoded.  Pages without a host vote together.
    Null pages give an empty text.  The pages are read twice, once to vote and
    once to extract, and never exchanged if the hosts' paths can be broadcast.
    """
    paths = broadcast_if_small(host_paths(pages, url_col, html_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.coalesce(url_col, F.lit(""))).alias("host"))
    texts = rows.join(paths, "host", "left").select("id", "url", _text_under("html", "path").alias("text"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
