"""Title, language and readable text of an HTML page.

A scanner for tags, comments and raw text as browsers see them; it builds no
tree.  Patterns never step back, so a page costs time in proportion to its length.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from typing import NamedTuple

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP = re.compile(r"<(?:[A-Za-z!?]|/.)", re.DOTALL)
_NAME = re.compile(r"</?([A-Za-z][^\s/>]*+)")
# After '=' a value may be quoted and then hold '>'; quotes elsewhere mean nothing.
_ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+""")
_OPEN_VALUE = re.compile(r"\s*+=")
_END = re.compile(r"[\s/]*+>")
_COMMENT_END = re.compile(r"--!?>")
_RAW = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE) for name in ("script", "style", "title")}


class Page(NamedTuple):
    title: str | None
    lang: str | None
    content: str
    complete: bool


def _tidy(parts: list[str]) -> str:
    """Resolve character references, then turn each run of white space into one space."""
    return " ".join(unescape(" ".join(parts)).split())


def _tag(page: str, at: int) -> tuple[int, dict[str, str]] | None:
    """(end, attributes) of the tag whose name ends at ``at``; None if the page ends within it."""
    found: dict[str, str] = {}
    while not (end := _END.match(page, at)):
        attribute = _ATTRIBUTE.match(page, at)
        if not attribute:
            return None
        value = attribute[2] or ""
        found.setdefault(attribute[1].lower(), unescape(value[1:-1] if value[:1] in ('"', "'") and value else value))
        at = attribute.end()
        if _OPEN_VALUE.match(page, at):  # a quoted value without its closing quote
            return None
    return end.end(), found


def read_page(page: str | None) -> Page:
    """Read a page; what it lacks is null, and a page cut off anywhere gives what it holds up to there.

    ``content`` is the text outside tags, comments and head, script and style
    elements.  A head that is not closed ends where the body begins.
    """
    page = page or ""
    title = lang = None
    texts: list[str] = []
    in_head = complete = False
    at = text = 0  # where to look for the next tag, and where the text before it begins
    while True:
        start = page.find("<", at)
        if start >= 0 and not _MARKUP.match(page, start):  # a plain '<'
            at = start + 1
            continue
        if not in_head:
            texts.append(page[text:] if start < 0 else page[text:start])
        if start < 0:
            break
        name = _NAME.match(page, start)
        if not name:
            if page.startswith("<!--", start):
                # '<!-->' and '<!--->' are whole comments.
                short = next((n for n in (5, 6) if page[start : start + n] in ("<!-->", "<!--->")), None)
                end = None if short else _COMMENT_END.search(page, start + 4)
                at = start + short if short else end.end() if end else len(page)
            else:
                end = page.find(">", start)
                at = end + 1 if end >= 0 else len(page)
            text = at
            continue
        tag = _tag(page, name.end())
        if tag is None:
            break
        at, attributes = tag
        element, closing = name[1].lower(), page[start + 1] == "/"
        if element == "head":
            in_head = not closing
        elif element == "body":
            in_head = False
        elif element == "html":
            complete |= closing
            if not closing and lang is None:
                lang = attributes.get("lang")
        elif element in _RAW and not closing:
            end = _RAW[element].search(page, at)
            stop = end.start() if end else len(page)
            if element == "title":
                if title is None:
                    title = _tidy([page[at:stop]])
                if not in_head:
                    texts.append(page[at:stop])
            at = stop
        text = at
    return Page(title, lang, _tidy(texts), complete)
