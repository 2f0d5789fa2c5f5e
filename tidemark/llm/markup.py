"""HTML pages as streams of elements and text, tolerant of unclosed and misplaced tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

#: Elements that hold no text of the page. Up to their end tag everything is theirs, tags included.
_RAW = "script|style|textarea|title|noscript|template|iframe|svg|math|select|object"
_PIECE = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that end when one of the same list begins beside them.
_CLOSED_BY_NEXT = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
#: Elements inside which another list, table or section may hold open items again.
_SCOPES = frozenset("article aside body blockquote div dl footer form header html main nav ol section table td th ul".split())


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """``("open", name, names)``, ``("close", name, "")`` and ``("text", text, "")`` in page order.

    Every opened block is closed, and no inline element is reported. ``names`` are its class, id and role.
    Character references in texts are decoded; comments, scripts and the like are left out. A line break is a space.
    """
    stack: list[str] = []

    def closed(at: int) -> Iterator[tuple[str, str, str]]:
        while len(stack) > at:
            yield "close", stack.pop(), ""

    position = 0
    for found in _PIECE.finditer(page):
        if found.start() > position:
            yield "text", html.unescape(page[position:found.start()]), ""
        position = found.end()
        name = (found["name"] or "").lower()
        if name in ("br", "td", "th"):
            yield "text", " ", ""
        if name not in BLOCKS:
            continue
        if found["end"]:
            if name in stack:
                yield from closed(len(stack) - 1 - stack[::-1].index(name))
            continue
        if "p" in stack[-1:]:
            yield from closed(len(stack) - 1)
        ended = _CLOSED_BY_NEXT.get(name, ())
        for at in range(len(stack) - 1, -1, -1):
            if stack[at] in ended:
                yield from closed(at)
            if at >= len(stack) or stack[at] in _SCOPES:
                break
        yield "open", name, " ".join("".join(m) for m in _NAMES.findall(found["attributes"])).lower()
        if name in _VOID:
            yield "close", name, ""
        else:
            stack.append(name)
    if position < len(page):
        yield "text", html.unescape(page[position:]), ""
    yield from closed(0)
