"""A small HTML tree and CSS-selector subset for product cards.

Used inside ``mapInPandas`` on one captured page at a time. The standard
``html.parser`` tolerates broken markup and decodes entities; the selector
subset covers what card extraction needs: tag names, ``#id``, ``.class``
(compound), ``[attr]``, ``[attr='v']``, ``[attr^='v']``, ``[attr*='v']``
and descendant combinators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass
class Node:
    tag: str
    attrs: dict[str, str]
    parent: Node | None = None
    children: list = field(default_factory=list)

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def _inside(self):
        """Everything below in document order, without recursion, as pages may nest very deep."""
        ahead = self.children[::-1]
        while ahead:
            yield (part := ahead.pop())
            if isinstance(part, Node):
                ahead += part.children[::-1]

    def text(self) -> str:
        return "".join(part for part in self._inside() if isinstance(part, str))

    def descendants(self):
        return (part for part in self._inside() if isinstance(part, Node))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(text: str) -> Node:
    """Tree of a page; broken or cut-off markup gives a partial tree."""
    b = _TreeBuilder()
    try:
        b.feed(text or "")
        b.close()
    except Exception:
        pass
    return b.root


_SIMPLE = re.compile(
    r"(?P<tag>[a-zA-Z][a-zA-Z0-9]*)|(?P<id>#[\w-]+)|(?P<cls>\.[\w-]+)"
    r"|\[(?P<attr>[\w-]+)(?:(?P<op>[*^$]?=)['\"]?(?P<val>[^'\"\]]*)['\"]?)?\]"
)


def _compound(sel: str) -> list[tuple[str, str, str | None, str | None]]:
    """Parts of one compound selector: (kind, name, op, value)."""
    parts = []
    pos = 0
    while pos < len(sel):
        m = _SIMPLE.match(sel, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {sel!r}")
        if m.group("tag"):
            parts.append(("tag", m.group("tag").lower(), None, None))
        elif m.group("id"):
            parts.append(("attr", "id", "=", m.group("id")[1:]))
        elif m.group("cls"):
            parts.append(("cls", m.group("cls")[1:], None, None))
        else:
            parts.append(("attr", m.group("attr"), m.group("op"), m.group("val")))
        pos = m.end()
    return parts


def _matches(node: Node, parts) -> bool:
    for kind, name, op, val in parts:
        if kind == "tag" and node.tag != name:
            return False
        if kind == "cls" and name not in node.classes():
            return False
        if kind == "attr":
            if name not in node.attrs:
                return False
            have = node.attrs[name]
            if op == "=" and have != val:
                return False
            if op == "^=" and not have.startswith(val):
                return False
            if op == "*=" and val not in have:
                return False
            if op == "$=" and not have.endswith(val):
                return False
    return True


@lru_cache(maxsize=256)
def _chains(selector: str) -> list[list]:
    """Each alternative of a selector list, as its compounds from the outermost in."""
    return [[_compound(p) for p in alt.split()] for alt in selector.split(",") if alt.strip()]


def select(root: Node, selector: str) -> Iterator[Node]:
    """Nodes under ``root`` matching a selector list, in document order."""
    chains = _chains(selector)
    return (n for n in root.descendants() if any(_matches(n, c[-1]) and _ancestors_match(n, c[:-1]) for c in chains))


def _ancestors_match(node: Node, chain) -> bool:
    if not chain:
        return True
    p = node.parent
    while p is not None:
        if _matches(p, chain[-1]) and _ancestors_match(p, chain[:-1]):
            return True
        p = p.parent
    return False
