"""A small element tree for registry pages, built with the standard library's html.parser.

It runs inside page-parsing tasks on executors.  It keeps text nodes as they are
(several extractors read the text *between* elements), skips script and style
text, knows the void tags, decodes entities, and closes the implicitly closed
tags (``td``, ``th``, ``tr``, ``li``, ``p``, ``option``) the way browsers do
for the markup these sites produce.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))
# tag -> tags an opening of it implicitly closes, and the tags that stop the search
IMPLIED_END = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"tbody", "thead", "tr", "td", "th"}, {"table"}),
    "tbody": ({"tbody", "thead", "tr", "td", "th"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "section", "td", "th", "li", "body"}),
    "option": ({"option"}, {"select"}),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    # --- attributes -------------------------------------------------------
    def get(self, name, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_class(self, cls):
        return cls in self.classes

    # --- navigation -------------------------------------------------------
    def elements(self):
        """Element children."""
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self):
        """Descendant elements in document order (pre-order), self excluded."""
        stack = list(reversed(self.elements()))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed(n.elements()))

    def walk(self):
        """Descendant elements and texts in document order."""
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def closest(self, tag):
        """The nearest element of this tag that holds this one."""
        node = self.parent
        while node is not None and node.tag != tag:
            node = node.parent
        return node

    def find_all(self, tag=None, cls=None, id=None, pred=None):
        out = []
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if cls is not None and cls not in n.classes:
                continue
            if id is not None and n.attrs.get("id") != id:
                continue
            if pred is not None and not pred(n):
                continue
            out.append(n)
        return out

    def find(self, tag=None, cls=None, id=None, pred=None):
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if cls is not None and cls not in n.classes:
                continue
            if id is not None and n.attrs.get("id") != id:
                continue
            if pred is not None and not pred(n):
                continue
            return n
        return None

    def index_in_parent(self):
        return self.parent.children.index(self) if self.parent is not None else -1

    def next_siblings(self):
        """Nodes (elements and text) after this one under the same parent."""
        if self.parent is None:
            return []
        sib = self.parent.children
        return sib[sib.index(self) + 1:]

    def next_element_sibling(self, tag=None):
        for s in self.next_siblings():
            if isinstance(s, Node) and (tag is None or s.tag == tag):
                return s
        return None

    def previous_element_siblings(self):
        if self.parent is None:
            return []
        sib = self.parent.children
        return [s for s in sib[: sib.index(self)] if isinstance(s, Node)]

    def following(self, root):
        """Elements after this one in document order (not its descendants)."""
        seen_self = False
        inside = set(id(n) for n in self.iter())
        for n in root.iter():
            if n is self:
                seen_self = True
                continue
            if seen_self and id(n) not in inside:
                yield n

    # --- text -------------------------------------------------------------
    def text_nodes(self):
        out = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return out

    def text(self):
        """All descendant text concatenated."""
        return "".join(self.text_nodes())

    def trimmed(self):
        """Concatenated text, ends trimmed ("trim" mode)."""
        return self.text().strip()

    def tight(self):
        """Each text node trimmed, joined with nothing ("tight" mode)."""
        return "".join(t.strip() for t in self.text_nodes())

    def joined(self, sep):
        """Each text node trimmed, empty ones dropped, joined with ``sep``."""
        return sep.join(t.strip() for t in self.text_nodes() if t.strip())

    def squashed(self):
        """Concatenated text with white-space runs collapsed ("squash" mode)."""
        return " ".join(self.text().split())

    def __repr__(self):
        return f"<{self.tag} {self.attrs}>"


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    @property
    def current(self):
        return self.stack[-1]

    def _close_implied(self, tag):
        rule = IMPLIED_END.get(tag)
        if not rule:
            return
        closes, stops = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in closes:
                del self.stack[i:]
                return
            if t in stops:
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.current.tag in RAW_TEXT:
            return
        ch = self.current.children
        if ch and isinstance(ch[-1], str):
            ch[-1] = ch[-1] + data
        else:
            ch.append(data)


def parse_html(body: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    b = _TreeBuilder()
    b.feed(body or "")
    b.close()
    return b.root


def table_rows(table: Node):
    """The rows of a table (its own, not nested tables'), in order."""
    out = []
    stack = list(reversed(table.elements()))
    while stack:
        n = stack.pop()
        if n.tag == "tr":
            out.append(n)
        elif n.tag in ("thead", "tbody", "tfoot"):
            stack.extend(reversed(n.elements()))
    return out


def row_cells(tr: Node, tags=("td", "th")):
    return [c for c in tr.elements() if c.tag in tags]
