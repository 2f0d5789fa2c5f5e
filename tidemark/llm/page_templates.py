"""Main text of web pages, found through the template that the pages of a host share.

A token is an element in its place: its name and class under those of the elements around it. Tokens that occur
equally often on every page of a host have equal occurrence vectors and form an equivalence class; they come from
one template. A class is valid as a frame when its tokens occur once on each of its pages. Frames nest as their
elements do, and what lies in an element of a frame, and in none further in, is a slot. The main slot is the
innermost one that holds most of the running text of its pages; a page's text is read from there.

Vectors are never built. Each is the sum of a hash of every page's address and count, so tasks add up their parts
and a host with most of the pages costs no more memory than any other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .markup import pieces
from .store import stored

#: Elements whose text is never part of an article. A header is left out only outside of one.
_ASIDE = frozenset("nav aside footer form menu dialog fieldset".split())
#: Words in a class, id or role that mark an element as something beside the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice notices pager pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that can be a slot of a frame; all others are part of the text in one.
_SLOTS = frozenset("article body center div html main section table tbody td tr".split())
_LETTERS, _DIGITS = re.compile(r"[^a-z]+"), re.compile(r"\d+")
_MAIN_SHARE, _FRAME_SHARE = 0.6, 0.01
_SUM_BITS = 0x7FFFFFFF


class _Element:
    """An element with its token, whether it stands beside the article, and the length of the running text in it."""

    __slots__ = ("token", "name", "parent", "in_article", "aside", "prose", "has_slot", "main")

    def __init__(self, name: str = "", names: str = "", parent: _Element | None = None):
        self.name, self.parent, self.prose, self.has_slot, self.main = name, parent, 0, False, False
        self.in_article = name == "article" or parent is not None and parent.in_article
        self.token = parent and xxhash.xxh64_intdigest(f"{parent.token:x}/{name}.{_DIGITS.sub('9', names)}") >> 1 or 0
        self.aside = parent is not None and (parent.aside or self._beside(names))

    def _beside(self, names: str) -> bool:
        if self.name in ("html", "body", "main"):
            return False
        return (self.name in _ASIDE or self.name == "header" and not self.in_article
                or any(not _ASIDE_WORDS.isdisjoint(_LETTERS.split(part)) for part in names.split()))


def _read(page: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """All elements of a page, outer ones first, and its blocks of text with the elements they stand in."""
    at = _Element()
    elements, blocks, current = [at], [], []

    def finish():
        if text := " ".join("".join(current).split()):
            blocks.append((at, text))
            at.prose += 0 if at.aside else len(text)
        current.clear()

    for kind, value, names in pieces(page):
        if kind == "text":
            current.append(value)
            continue
        finish()
        if kind == "close":
            at.parent.prose += at.prose
            at = at.parent
        else:
            at = _Element(value, names, at)
            elements.append(at)
    finish()
    return elements, blocks


_STATS = pa.schema([("host", pa.string()), ("token", pa.int64()), ("slot", pa.bool_()), ("pages", pa.int64()), ("times", pa.int64()),
                    ("vector_a", pa.int64()), ("vector_b", pa.int64()), ("prose", pa.int64()), ("page_prose", pa.int64())])
_STATS_TYPE = ("host string, token long, slot boolean, pages long, times long, vector_a long, vector_b long, "
               "prose long, page_prose long")


def _token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token, summed over each batch: pages, occurrences, occurrence vector, and running text inside."""
    for batch in batches:
        sums = defaultdict(lambda: [0] * 6)
        for host, url, page in zip(*(batch.column(c).to_pylist() for c in ("host", "url", "html"))):
            elements, _ = _read(page)
            seen = defaultdict(lambda: [0, 0, False])
            for element in elements:
                entry = seen[element.token]
                entry[0] += 1
                entry[1] += element.prose
                entry[2] = not element.aside and (element.name in _SLOTS or not element.name)
            for token, (times, prose, slot) in seen.items():
                vector = xxhash.xxh64_intdigest(f"{url}\n{times}")
                entry = sums[host, token, slot]
                for i, x in enumerate((1, times, vector & _SUM_BITS, vector >> 33, prose, elements[0].prose)):
                    entry[i] += x
        rows = [(*key, *entry) for key, entry in sums.items()]
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _STATS)], schema=_STATS)


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host, ``slots``: the tokens that can hold the main text of its pages.

    They belong to valid frames and hold most of the running text of the pages they occur on. Frames on less than
    a hundredth of a host's pages don't count, which bounds the list whatever names the pages use.
    """
    sums = ("pages", "times", "vector_a", "vector_b", "prose", "page_prose")
    tokens = stored(pages.select("host", "url", "html").mapInArrow(_token_stats, _STATS_TYPE)
                    .groupBy("host", "token", "slot").agg(*[F.sum(c).alias(c) for c in sums]))
    hosts = tokens.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    main = F.col("slot") & (F.col("prose") >= _MAIN_SHARE * F.col("page_prose"))
    frames = (tokens.where("times = pages").join(hosts, "host").where(F.col("pages") >= _FRAME_SHARE * F.col("host_pages"))
              .groupBy("host", "vector_a", "vector_b").agg(F.collect_list(F.when(main, F.col("token"))).alias("slots")))
    return frames.groupBy("host").agg(F.flatten(F.collect_list("slots")).alias("slots"))


def _main_text(page: str, slots: frozenset[int]) -> str:
    """The text of a page's innermost main slots and its headline, without what stands beside the article."""
    elements, blocks = _read(page)
    for element in reversed(elements):
        element.main = element.token in slots and not element.has_slot
        if element.parent is not None and (element.token in slots or element.has_slot) and not element.parent.in_article:
            element.parent.has_slot = True
    for element in elements:
        element.main = element.main or element.parent is not None and element.parent.main
    return "\n".join(text for at, text in blocks if not at.aside and (at.main or at.name == "h1"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (host, url, html and others) with ``text``, the main text of each, in place of host and html.

    White space inside a block becomes one space, and blocks are joined by line breaks in page order. A null or
    empty page has an empty text, as has one that only holds menus and the like. Plain text without markup is kept.
    Repeated pages count each time and get equal texts. Templates are small beside the pages, so Spark sends them to
    the pages while they fit its broadcast limit, and joins by host beyond it.
    """
    kept = [c for c in pages.columns if c not in ("host", "html", "text")]
    rows = pages.withColumns({"host": F.coalesce("host", F.lit("")), "html": F.coalesce("html", F.lit(""))})
    templates = stored(host_templates(rows))

    def extracted(batches):
        for batch in batches:
            texts = [_main_text(page, frozenset(slots or ())) for page, slots in zip(
                batch.column("html").to_pylist(), batch.column("slots").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.column("given").flatten(), pa.array(texts, pa.string())], [*kept, "text"])

    schema = rows.select(*kept).schema.add("text", "string")
    given = rows.select(F.struct(*kept).alias("given"), "host", "html")
    return given.join(templates, "host", "left").select("given", "html", "slots").mapInArrow(extracted, schema)
