"""A small, forgiving HTML tree."""

from __future__ import annotations

import html
import re
import zlib

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title noscript template iframe".split())
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
FRAMES = set("article footer h1 header main nav".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NO_DIGITS = dict.fromkeys(map(ord, "0123456789"))
_TAG = re.compile(r"""<!--.*?-->|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>""",
                  re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """An element with its names (classes, id, role), children and text runs.

    ``path`` is a hash of the block elements down to it, without numbers in their names
    and without the names of the page as a whole, which differ from page to page.
    ``framing`` says that the element holds parts of a page's frame, not just text.
    """

    __slots__ = ("tag", "names", "parent", "items", "path", "framing")

    def __init__(self, tag: str, names: str, parent: Node | None) -> None:
        self.tag, self.names, self.parent = tag, names, parent
        self.items: list[Node | str] = []
        self.framing = False
        above = parent
        while tag in FRAMES and above and not above.framing:
            above.framing = True
            above = above.parent
        above = parent.path if parent else 0
        kind = "" if tag in ("html", "body") else names.translate(_NO_DIGITS)
        self.path = above if tag not in BLOCKS else zlib.crc32(f"{tag}.{kind}".encode("utf-8", "replace"), above)

    @property
    def children(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]


def read_tree(source: str) -> Node:
    """The tree of a page; unclosed and stray tags are repaired, comments dropped."""
    root = here = Node("", "", None)
    at, last = 0, source.rfind(">")
    while at <= last and (m := _TAG.search(source, at, last + 1)):
        if m.start() > at:
            here.items.append(html.unescape(source[at:m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            here = node.parent if node.parent else here
            continue
        closes = _CLOSES.get(tag, {"p"} if tag in BLOCKS else set())
        node = here
        while node.parent and node.tag not in closes and (node.tag not in BLOCKS or node.tag == "p"):
            node = node.parent
        if node.tag in closes and node.parent:
            here = node.parent
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])).lower() if m[3] else ""
        node = Node(tag, names, here)
        here.items.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            node.items.append(source[at:end.start() if end else len(source)])
            at = end.end() if end else len(source)
        elif tag not in VOID and not m[3].endswith("/"):
            here = node
    if at < len(source):
        here.items.append(html.unescape(source[at:]))
    return root
