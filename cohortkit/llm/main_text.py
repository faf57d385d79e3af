"""Main text of web pages by wrapper induction.

Pages of one host share layouts. Each page's tree of text blocks is matched with the tree
of one reference page of its layout, so that blocks in the same place get the same slot.
Slots whose text stays the same from page to page belong to the template; slots whose text
varies hold the content. Parts whose markup says that they are menus, adverts and the like
are left out everywhere, and main and article elements help where templates leave a doubt.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.html_tree import BLOCKS, RAW, Node, read_tree
from cohortkit.llm.store import saved
from cohortkit.llm.text import in_parts
from cohortkit.llm.tree_matching import match_trees, read_outline, read_reference

#: A template block stands on at least so many different pages, and on half of them all.
LEAST_PAGES = 3
#: A block among varying ones of its kind needs more: so many pages, and nine tenths of them.
SURE_PAGES = 5
#: Deeper elements are read as if they stood at this depth.
DEEPEST = 64
#: Counts pages; no block has this mark.
ANY = -1
_ASIDE_TAGS = RAW | set("head nav footer aside button select dialog svg menu label legend".split())
_ASIDE_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related search
share sharing sidebar social sponsored subscribe toolbar widget""".split())
#: Words that say where or how a part stands, not what it holds.
_PLACE_NAMES = set("""area articles bar block body bottom box buttons center column container fixed form frame group
holder icons inner item items left links list main outer page panel post posts right row section signup site slot
sticky text top unit wrap wrapper""".split())
_ASIDE_ARTICLES = set("comment comments promo related sponsored teaser teasers".split())
_FRAME = set("article aside div footer form header main nav section table".split())


def _named_aside(names: str, in_article: bool) -> bool:
    """Whether one of an element's names says that it is set apart, and nothing else.

    So ``top-ad`` is an advert, but ``social-care`` and ``notice-of-appeal`` are topics.
    """
    for name in names.split():
        parts = {x for x in re.split(r"[^a-z]+", name) if x}
        told = parts & _ASIDE_NAMES or (not in_article and parts & {"header"})
        if told and parts <= _ASIDE_NAMES | _PLACE_NAMES | {"header"}:
            return True
    return False


def _beside(node: Node, in_article: bool) -> bool:
    """Whether an element's markup sets it apart from the main text."""
    if node.tag in _ASIDE_TAGS or node.tag == "header" and not in_article:
        return True
    if node.tag == "form":
        return not node.framing
    if node.tag == "article":
        return not _ASIDE_ARTICLES.isdisjoint(re.split(r"[^a-z]+", node.names))
    return bool(node.names) and node.tag not in ("html", "body", "main") and _named_aside(node.names, in_article)


def text_blocks(root: Node) -> list[tuple[Node, str]]:
    """Blocks of text outside set-apart elements, in page order, with their elements."""
    found: list[tuple[Node, str]] = []
    run: list[str] = []

    def close(node: Node) -> None:
        if text := " ".join("".join(run).split()):
            found.append((node, text))
        run.clear()

    waiting: list[tuple[Node, Iterator, bool]] = [(root, iter(root.items), False)]
    while waiting:
        node, items, in_article = waiting[-1]
        item = next(items, None)
        if item is None:
            waiting.pop()
            if node.tag in BLOCKS or not waiting:
                close(node)
        elif isinstance(item, str):
            run.append(item)
        elif _beside(item, in_article):
            if item.tag in BLOCKS:
                close(node)
        elif item.tag == "br":
            run.append(" ")
        else:
            if item.tag in BLOCKS:
                close(node)
            waiting.append((item, iter(item.items), in_article or item.tag in ("article", "main")))
    return found


def _layout(root: Node) -> int:
    """Hash of the outer elements that divide a page, whatever their number and order."""
    level, paths = [root], set()
    for _ in range(4):
        level = [x for node in level for x in node.children if x.tag in _FRAME or x.tag in ("html", "body")]
        paths |= {x.path for x in level}
    return zlib.crc32(repr(sorted(paths)).encode())


def line_of(node: Node | None) -> list[Node]:
    """An element's ancestors from the root down, itself included."""
    out = []
    while node:
        out.append(node)
        node = node.parent
    return out[::-1]


def outline_of(root: Node) -> tuple[bytes, str, bytes]:
    """A page's blocks of text below their elements, for ``read_outline``.

    Also the texts, one per line, and for each 1 if it stands in a main or article element, else 0.
    """
    rows, texts, held, above = [(0, 0, 0)], [], [], []
    for node, text in text_blocks(root):
        line = line_of(node)
        held.append(any(x.tag in ("main", "article") for x in line))
        line = [x for x in line if x.tag in BLOCKS][:DEEPEST]
        same = next((i for i, (x, y) in enumerate(zip(line, above)) if x is not y), min(len(line), len(above)))
        rows += [(i + 1, line[i].path, 0) for i in range(same, len(line))]
        rows.append((len(line) + 1, node.path, 1 + zlib.crc32(text.encode("utf-8", "replace"))))
        texts.append(text)
        above = line
    return np.array(rows, np.int64).T.tobytes(), "\n".join(texts), bytes(held)


def block_slots(outline: bytes, reference: bytes | None) -> list[tuple[int, int, tuple[int, int]]]:
    """Per block of text: its mark in the layout, its mark in the host, and its kind within its parent.

    A mark joins text and place. The place in a layout is the matched element of the
    reference page, or the path of elements for a block that the reference lacks.
    """
    tree = read_outline(outline)
    kind, mark = tree.kind, tree.mark
    slots = match_trees(read_reference(reference), tree) if reference else [-1] * len(kind)
    return [(mark[i] << 30 | (slots[i] & 0x1FFFFFFF if slots[i] >= 0 else 1 << 29 | kind[i] & 0x1FFFFFFF),
             mark[i] << 30 | kind[i] & 0x3FFFFFFF, (tree.parent[tree.parent[i]], kind[i]))
            for i in range(len(kind)) if mark[i]]


def choose_content(text: str, held: bytes, slots: list[tuple[int, int, tuple[int, int]]],
                   template: set[int], sure: set[int], shared: set[int]) -> str:
    """Content blocks of a page, one per line.

    Blocks that are ``sure`` to be template go. Other template blocks stay if they stand among
    varying blocks of their own kind, as a repeated paragraph does between others, or if
    nothing on the page varies. If most of the rest stands in main and article elements,
    what stands outside goes too.
    """
    texts = text.split("\n")
    left = [i for i, (mark, _, _) in enumerate(slots) if mark not in sure]
    varying = {slots[i][2] for i in left if slots[i][0] not in template and slots[i][1] not in shared}
    if varying:
        left = [i for i in left if slots[i][2] in varying]
    inside = [i for i in left if held[i]]
    if 2 * sum(len(texts[i]) for i in inside) > sum(len(texts[i]) for i in left):
        left = inside
    return "\n".join(texts[i] for i in left)


def read_pages(pages: DataFrame) -> DataFrame:
    """Host, layout and outline of every page of ``pages`` (page_id, url, html)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, column=3):
            found = []
            for page in batch.column(3).cast(pa.binary()).to_pylist():
                root = read_tree(page.decode("utf-8", "replace"))
                outline, text, held = outline_of(root)
                kinds = np.frombuffer(outline, np.int64).reshape(3, -1)[1]
                digest = int.from_bytes(blake2b(outline, digest_size=8).digest(), "big", signed=True)
                # The reference of a layout has most kinds of blocks, then fewest blocks.
                rank = (len(np.unique(kinds)) << 32) - len(kinds)
                found.append((_layout(root), digest, rank, outline, text, held))
            columns = zip(*found, strict=True)
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:3] + [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                names=["page_id", "url", "host", "layout", "page", "rank", "outline", "text", "held"])

    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/?#]+)", 1).alias("host"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).mapInArrow(
            read, "page_id long, url string, host string, layout long, page long, rank long, outline binary, "
                  "text string, held binary")


def choose_references(read: DataFrame) -> DataFrame:
    """The outline of one page per host and layout, for the others to be matched with."""
    layout = ["host", "layout"]
    known = read.filter(F.col("host") != "")
    top = known.groupBy(*layout).agg(F.max("rank").alias("rank"))
    page = known.join(top, [*layout, "rank"]).groupBy(*layout).agg(F.min("page").alias("page"))
    return known.join(page, [*layout, "page"]).groupBy(*layout).agg(F.first("outline").alias("reference"))


def learn_templates(read: DataFrame, references: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Marks of template blocks: per host and layout (template, sure), and per host (shared).

    All pages count; pages with the same blocks count once.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, column=3):
            found = []
            for host, layout, page, outline, reference in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                slots = block_slots(outline, reference)
                found += [(host, layout, page, x) for x in {ANY, *(x for x, _, _ in slots)}]
                found += [(host, None, page, x) for x in {ANY, *(x for _, x, _ in slots)}]
            kinds = [pa.string()] + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                names=["host", "layout", "page", "mark"])

    marks = (read.filter(F.col("host") != "").select("host", "layout", "page", "outline")
             .join(references, ["host", "layout"])
             .mapInArrow(mark, "host string, layout long, page long, mark long"))
    often = saved(marks.distinct().groupBy("host", "layout", "mark").agg(F.count("*").alias("n"))
                  .filter(F.col("n") >= LEAST_PAGES), "blocks")
    totals = often.filter(F.col("mark") == ANY).select(
        F.col("host").alias("_host"), F.col("layout").alias("_layout"), F.col("n").alias("total"))
    common = often.filter(F.col("mark") != ANY).join(
        totals, (F.col("host") == F.col("_host")) & F.col("layout").eqNullSafe(F.col("_layout"))).filter(
            2 * F.col("n") >= F.col("total"))
    sure = (F.col("n") >= SURE_PAGES) & (10 * F.col("n") >= 9 * F.col("total"))
    return (common.filter(F.col("layout").isNotNull()).groupBy("host", "layout").agg(
                F.collect_list("mark").alias("template"), F.collect_list(F.when(sure, F.col("mark"))).alias("sure")),
            common.filter(F.col("layout").isNull()).groupBy("host").agg(F.collect_list("mark").alias("shared")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url and text, one row per input row. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by line breaks. Templates are learned from all pages of a host; where fewer than
    LEAST_PAGES different pages share a block, and on pages without a host, it counts as content.
    Null and empty pages and pages without content give an empty text;
    repeated rows repeat their result; an empty table gives an empty result.
    """
    read = saved(read_pages(pages), "pages")
    references = saved(choose_references(read), "references")
    layouts, hosts = learn_templates(read, references)
    learned = saved(references.join(layouts, ["host", "layout"], "left"), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, column=2):
            texts = [choose_content(text, held, block_slots(outline, reference), *(set(x or ()) for x in marks))
                     for text, held, outline, reference, *marks in zip(
                         *(x.to_pylist() for x in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (read.join(learned, ["host", "layout"], "left").join(saved(hosts, "shared"), "host", "left")
            .select("page_id", "url", "text", "held", "outline", "reference", "template", "sure", "shared")
            .mapInArrow(extract, "page_id long, url string, text string"))
