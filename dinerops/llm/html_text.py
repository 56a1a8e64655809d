"""Splits a web page into blocks of text and the containers that hold them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Attributes end at the next tag if a bracket is missing, so that broken pages are read only once.
_REST = r"(?:[^<>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|button)\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/<>]*)(?P<rest>{_REST})>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
_CLASS = re.compile(r"(?:^|\s)(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that hold other blocks and can be the frame of a text.
CONTAINERS = frozenset(
    "html body main article section div table tbody tr td aside nav header footer form dialog center".split()
)
# Elements that begin a new block of text.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption hr address fieldset th thead tfoot "
    "caption details summary title head menu".split()
)
LISTS = frozenset(["ul", "ol"])
DEEPEST = 512  # elements within so many others belong to the last of these, as in browsers
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements and class names that mark what surrounds an article.
AROUND = frozenset("nav aside header footer form dialog head title menu".split())
COMMENTS = frozenset("comment comments disqus replies respond".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promotion related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe tags "
    "toolbar widget widgets".split()
)


class Block(NamedTuple):
    path: str  # containers from the outside in, each as its tag and classes
    text: str
    linked: int  # characters that are links
    around: bool  # lies in something that surrounds an article


SURE, DOUBT, PART = "surrounds articles", "may surround articles", "part of its parent"


def _frame(name: str, rest: str, in_article: bool) -> tuple[str, str]:
    """A container as tag and classes, with numbers generalised, and whether it surrounds articles.

    A word in a longer class name, as in has-sidebar, and a form leave that in doubt.  The header
    of an article is a part of it.
    """
    found = _CLASS.search(rest) if rest else None
    names = sorted(set(next(filter(None, found.groups()), "").lower().split())) if found else []
    label = ".".join([name, *(re.sub(r"\d+", "#", n) for n in names)])
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    if name in ("html", "body", "main", "article") and not COMMENTS & words:
        return label, PART
    if AROUND_NAMES & set(names) or COMMENTS & words or name in AROUND - {"form", "header"}:
        return label, SURE
    if name == "header" and not in_article:
        return label, SURE
    return label, DOUBT if AROUND_NAMES & words or name == "form" else PART


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; white space within a block is one space.

    Containers in doubt surround articles unless they hold an article or most of the page's text.
    """
    out: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, path down to it, whether it lies in what surrounds articles, and the containers in doubt.
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    holds: list[float] = []  # text outside links of each container in doubt
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                _, path, around, doubts = stack[-1] if stack else ("", "", False, ())
                out.append((Block(path, text, linked, around), doubts))
                for k in () if around else doubts:
                    holds[k] += len(text) - linked
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += in_link * len(text)

    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not tag["close"]
        elif name in BLOCKS:
            end_block()
            if tag["close"]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
                in_link = False
            elif name not in VOID:
                # A block of text ends where another block begins.
                while stack and stack[-1][0] not in CONTAINERS and stack[-1][0] not in AROUND | {"ul", "ol", "dl", "blockquote"}:
                    stack.pop()
                _, path, around, doubts = stack[-1] if stack else ("", "", False, ())
                if name in CONTAINERS or name in AROUND or name in LISTS:
                    label, kind = _frame(name, tag["rest"], "/article" in path or "/main" in path)
                    path, around = path if name in LISTS else f"{path}/{label}", around or kind == SURE
                    if kind == DOUBT:
                        doubts = (*doubts, len(holds))
                        holds.append(0)
                    if name in ("article", "main") and not around:
                        for k in doubts:
                            holds[k] = float("inf")
                if len(stack) < DEEPEST:
                    stack.append((name, path, around, doubts))
    add(html[at:])
    end_block()
    half = sum(len(b.text) - b.linked for b, _ in out if not b.around) / 2
    return [b._replace(around=b.around or any(holds[k] <= half for k in doubts)) for b, doubts in out]
