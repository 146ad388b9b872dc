"""Extract the main text of web pages with wrappers inferred from all pages of a host.

A page is read as a stream of sections (``div``, ``article``, ``td``, ...) and text slots. The wrapper
of a host is an expression that all its pages match. It starts as the first page; each further page is
aligned with it, and where they differ, the wrapper is widened: a section that one of them lacks
becomes optional, a section or a run of sections that one of them has more often becomes a repeated
group, and differing texts become one slot. There are no alternatives in it.

A wrapper knows how much text each slot holds, how much of it is links, and whether it is the same on
all pages. With the meaning of tags and common class names this shows which slots hold the article.
Every page is then aligned with its host's wrapper, and the text of those slots is taken.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import read_table
from lectern.operators.joins import split_hot_join
from lectern.session import new_snapshot_path

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SECTIONS = set("div section article main nav header footer aside form ul ol dl table td th fieldset details dialog menu center".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the page; without an end tag, the first four reach to the page's end.
HIDDEN = "script style title textarea noscript template iframe svg button select object canvas".split()
CLUTTER_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Words in class names and ids that mark menus, headers, sidebars, notices, adverts, forms and reader comments.
CLUTTER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer header masthead topbar toolbar cookie cookies consent gdpr notice notification alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended comment comments disqus "
    "respond pagination pager search".split())
COMMENT_WORDS = {"comment", "comments", "disqus", "respond"}
#: More equal sections than this in a row are a repeated group even on a single page.
COLUMNS = 4
#: Sections nested deeper count as part of the one above them; their text is kept.
DEEPEST = 60
#: Hosts whose wrappers a task holds before it hands them on.
HELD_HOSTS = 2000
SALTS = 64


@dataclass(slots=True, eq=False)
class Part:
    """A section, a group of sections (tag ``()``) or a text slot (tag ``#``) of a page or wrapper."""
    tag: str
    role: str = ""  # "clutter", "header", "main", "article" or none
    names: frozenset[str] = frozenset()
    times: str = ""  # "?" for optional, "+" for repeated, "*" for both
    chars: int = 0
    links: int = 0
    same: int | None = None  # hash of the text, if it is the same on all pages
    parts: list[Part] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    into: Part | None = None  # the part that this one was merged into
    chosen: bool = False


@lru_cache(1 << 14)
def section_kind(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Role and names of a section. Names with digits are left out, as they often differ by page."""
    found = {key.lower(): value.strip("\"'") for key, value in NAMES.findall(attributes)}
    names = frozenset(n.lower() for value in found.values() for n in value.split() if not re.search(r"\d", n))
    words = {w.lower() for n in " ".join(found.values()).split() if not re.match("(no|has|with|without)[-_]", n, re.I)
             for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", n)}
    if tag in CLUTTER_TAGS or words & (COMMENT_WORDS if tag in ("article", "main") else CLUTTER_WORDS - {"header"}):
        return "clutter", names
    if tag == "article" or "articlebody" in names:
        return "article", names
    if tag == "main" or found.get("role", "").lower() == "main":
        return "main", names
    return "header" if tag == "header" or "header" in words else "", names


def read_page(text: str | None) -> tuple[Part, list[Part]]:
    """The page as nested sections, and its text slots in order, each with its blocks of text."""
    text = text or ""
    root, slots, pieces, at = Part("body"), [], [], 0
    branch, in_link, links = [root], False, 0

    def end_block() -> None:
        nonlocal links
        block = " ".join("".join(pieces).split())
        if block:
            parts = branch[-1].parts
            if not parts or parts[-1].tag != "#":
                parts.append(Part("#"))
                slots.append(parts[-1])
            slot = parts[-1]
            slot.blocks.append(block)
            slot.chars += len(block)
            slot.links += min(links, len(block))
        pieces.clear()
        links = 0

    def close(*tags: str) -> None:
        """Close the nearest open section of these tags, and all within it; cells only up to their table."""
        for depth in range(len(branch) - 1, 0, -1):
            if branch[depth].tag in tags:
                del branch[depth:]
                return
            if branch[depth].tag == "table" and "td" in tags:
                return

    while at < len(text):
        tag = TAG.search(text, at)
        piece = html.unescape(text[at:tag.start() if tag else len(text)])
        pieces.append(piece)
        links += len(piece.strip()) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        ends, name = bool(tag[1]), tag[2].lower()
        if name in HIDDEN:
            end = None if ends else re.compile(f"</{name}[^>]*>", re.I).search(text, at)
            at = end.end() if end else len(text) if not ends and name in HIDDEN[:4] else at
        elif name in INLINE:
            in_link = not ends if name == "a" else in_link
        elif name == "br":
            pieces.append(" ")
        else:
            end_block()
            if name in ("td", "th", "tr"):
                close("td", "th")
            elif ends and name in SECTIONS:
                close(name)
            if name in SECTIONS and not ends and len(branch) < DEEPEST:
                section = Part(name, *section_kind(name, tag[3]))
                branch[-1].parts.append(section)
                branch.append(section)
            in_link = in_link and name not in SECTIONS
    end_block()
    for slot in slots:
        slot.same = crc32("\n".join(slot.blocks).encode("utf-8", "replace"))
    gather(root)
    return root, slots


def gather(part: Part) -> None:
    """Make long rows of equal sections of a page one repeated section."""
    for inner in part.parts:
        gather(inner)
    runs = [list(run) for _, run in groupby(part.parts, exact)]
    part.parts = [p for run in runs for p in ([repeated(reduce(merge, run))] if len(run) > COLUMNS else run)]


def exact(part: Part) -> tuple:
    return part.tag, part.role, part.names, tuple(map(exact, part.parts)) if part.tag == "()" else ()


def loose(part: Part) -> tuple:
    return part.tag, part.role, tuple(map(loose, part.parts)) if part.tag == "()" else ()


def optional(part: Part) -> Part:
    part.times = "*" if part.times in ("+", "*") else "?"
    return part


def repeated(part: Part) -> Part:
    part.times = "*" if part.times in ("?", "*") else "+"
    return part


def merge(a: Part, b: Part) -> Part:
    """Widen ``a`` so that it matches what ``b`` matches."""
    a.parts = align(a.parts, b.parts)
    a.names &= b.names
    a.same = a.same if a.same == b.same else None
    a.chars, a.links, a.chosen, b.into = a.chars + b.chars, a.links + b.links, a.chosen or b.chosen, a
    for kind, widen in (("?*", optional), ("+*", repeated)):
        if b.times and b.times in kind:
            widen(a)
    return a


def align(ours: list[Part], theirs: list[Part], keys: tuple[Callable[[Part], tuple], ...] = (exact, loose)) -> list[Part]:
    """The parts of both, merged where they correspond: first by tag and names, between those by tag alone."""
    if not ours or not theirs or not keys:
        return [optional(p) for p in ours + theirs]
    a, b = list(map(keys[0], ours)), list(map(keys[0], theirs))
    if a == b:
        return [merge(x, y) for x, y in zip(ours, theirs)]
    out, i, j = [], 0, 0
    for at, to, n in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks():
        out += align(ours[i:at], theirs[j:to], keys[1:])
        out += [merge(x, y) for x, y in zip(ours[at:at + n], theirs[to:to + n])]
        i, j = at + n, to + n
    return fold(out)


def fold(parts: list[Part]) -> list[Part]:
    """Make optional parts that repeat what stands before them a repeated group with it.

    The parts of a group are optional, so any part that follows a group and is like one in it joins it.
    """
    out = []
    for part in parts:
        like = [x for x in out[-1].parts if exact(x) == exact(part)] if out and out[-1].tag == "()" else []
        if like:
            merge(like[0], part)
            continue
        out.append(part)
        for n in range(1, len(out) // 2 + 1):
            before, new = out[-2 * n:-n], out[-n:]
            if list(map(exact, before)) == list(map(exact, new)) and any(p.times in ("?", "*") for p in before + new):
                for again in new:
                    again.times = again.times.replace("?", "").replace("*", "+")
                joined = [merge(x, y) for x, y in zip(before, new)]
                out[-2 * n:] = [repeated(joined[0] if n == 1 else Part("()", parts=list(map(optional, joined))))]
                break
    return out


def text_size(part: Part, constant: bool = False) -> int:
    """Characters outside clutter that are not links; text that is the same on all pages only counts if ``constant``."""
    if part.role in ("clutter", "header"):
        return 0
    own = part.chars - part.links if part.tag == "#" and (constant or part.same is None) else 0
    return own + sum(text_size(inner, constant) for inner in part.parts)


def stands_alone(part: Part, area: Part) -> bool:
    """Whether a part of an area is a section without repeated ones like it beside it, as the parts of an article have."""
    again = [x for p in area.parts for x in (p.parts if p.tag == "()" else [p] if p.times in ("+", "*") else [])]
    return part.tag not in ("#", "()") and exact(part) not in map(exact, again)


def choose(root: Part) -> None:
    """Mark the slots that hold the article.

    These are the slots within ``article`` elements, or else within ``main``. Without either, it is the
    smallest section that holds most of the text, less lists of links and sections that never change.
    """
    def outermost(part: Part, role: str) -> list[Part]:
        if part.role == role:
            return [part] if any(slots_of(part, True)) else []
        return [] if part.role == "clutter" else [x for inner in part.parts for x in outermost(inner, role)]

    def slots_of(part: Part, headers: bool) -> Iterator[Part]:
        for inner in part.parts:
            if inner.tag == "#":
                yield inner
            elif inner.role != "clutter" and (headers or inner.role != "header"):
                yield from slots_of(inner, headers)

    named = outermost(root, "article") or outermost(root, "main")
    if named:
        found = [slot for area in named for slot in slots_of(area, True)]
    else:
        area, constant = root, text_size(root) == 0  # a single page, or copies of one
        while inner := [p for p in area.parts if stands_alone(p, area) and 2 * text_size(p, constant) > text_size(area, constant)]:
            area = inner[0]
        found = [s for s in slots_of(area, False) if 2 * s.links <= s.chars and (constant or s.same is None or s in area.parts)]
    for slot in found:
        slot.chosen = True


def packed(part: Part) -> list:
    return [part.tag, part.role, sorted(part.names), part.times, part.chars, part.links, part.same, list(map(packed, part.parts))]


def unpacked(values: list) -> Part:
    tag, role, names, times, chars, links, same, parts = values
    return Part(tag, role, frozenset(names), times, chars, links, same, list(map(unpacked, parts)))


def expression(wrapper: str) -> str:
    """A stored wrapper as readable text: ``body(nav(ul(#)) div.ad(#)? article(#+))``."""
    def text(part: Part) -> str:
        inner = " ".join(map(text, part.parts))
        name = ("" if part.tag == "()" else part.tag) + "".join(f".{n}" for n in sorted(part.names))
        return name + (f"({inner})" if inner else "") + part.times

    return text(unpacked(json.loads(wrapper)))


def host_of(url: Column) -> Column:
    """Lower-cased host of an address; empty for null and for an address without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _folded(rows: Iterator[tuple[str, Part]]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among the rows, or a few if there are many hosts."""
    def stored() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([json.dumps(packed(p)) for p in held.values()], pa.string())],
                                          ["host", "wrapper"])

    held = {}
    for host, page in rows:
        held[host] = merge(held[host], page) if host in held else page
        if len(held) > HELD_HOSTS:
            yield stored()
            held = {}
    yield stored()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from all pages of ``pages(url, html)``.

    Each task folds its pages; the wrappers of a host are then folded in two steps, so that not even a
    host with most of the pages is left to one task.
    """
    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _folded((host, read_page(text)[0]) for batch in batches
                       for host, text in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()))

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _folded((host, unpacked(json.loads(wrapper))) for batch in batches
                       for host, wrapper in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()))

    found = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(from_pages, "host string, wrapper string")
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))], ["host"]):
        found = found.repartition(*keys).sortWithinPartitions("host", "wrapper").mapInArrow(from_wrappers, "host string, wrapper string")
    return found


def main_text(text: str | None, wrapper: str | None) -> str:
    """Text of the page's article by its host's wrapper; one block to a line."""
    page, slots = read_page(text)
    if wrapper:
        known = unpacked(json.loads(wrapper))
        choose(known)
        merge(known, page)
    if not any(map(is_chosen, slots)):  # the page has nothing where other pages have their article
        page, slots = read_page(text)
        choose(page)
    return "\n".join(block for slot in slots if is_chosen(slot) for block in slot.blocks)


def is_chosen(slot: Part) -> bool:
    while slot.into:
        slot = slot.into
    return slot.chosen


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, by the ``wrappers(host, wrapper)`` of its host.

    A null page and a page without an article have an empty text. Pages without a host share a
    wrapper. A repeated row is returned as often as it occurs.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(main_text, batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    joined = split_hot_join(rows, wrappers, "host").select("page_id", "url", "html", "wrapper")
    kinds = dict(joined.dtypes)
    return joined.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string")


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of all ``pages``; the wrappers are stored as a table first."""
    pages = read_table(spark, data_dir, "pages")
    path = new_snapshot_path(spark, "page_wrappers")
    infer_wrappers(pages).write.parquet(path)
    return extract_text(pages, spark.read.parquet(path)).withColumn("n_chars", F.length("text").cast("long"))
