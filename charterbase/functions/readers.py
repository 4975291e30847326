"""Readers of the shapes that registry pages share: tables under a header, labels, and text beside an element."""

from __future__ import annotations

from charterbase.functions.html import Node, row_cells, table_rows


def squash(text: str | None) -> str:
    """White-space runs as one space, ends trimmed; null as ""."""
    return " ".join((text or "").split())


def cell_texts(table: Node | None) -> list[list[str]]:
    """Every row of a table as its cells' tight texts; a missing table has no rows."""
    return [[cell.tight() for cell in row_cells(row)] for row in table_rows(table)] if table else []


def under_header(rows: list[list[str]], skip: int = 0) -> list[dict[str, str]]:
    """Rows after the first as maps from header to cell, without the first ``skip`` columns.

    A row that is not as wide as the header is left out, as its cells cannot be told apart.
    """
    if not rows or not rows[0]:
        return []
    header, *data = rows
    return [dict(zip(header[skip:], row[skip:])) for row in data if len(row) == len(header)]


def lines(node: Node) -> list[str]:
    """Squashed texts between the line breaks of an element, without blank ones."""
    parts = [""]
    for piece in node.walk():
        if isinstance(piece, str):
            parts[-1] += piece.replace("\x00", "")
        elif piece.tag == "br":
            parts.append("")
    return [line for line in map(squash, parts) if line]


def text_right_after(node: Node | None) -> str:
    """The text that starts where an element ends; "" if another element or nothing follows."""
    rest = node.next_siblings() if node else []
    return squash(rest[0]) if rest and isinstance(rest[0], str) else ""


def text_until(node: Node, tag: str) -> tuple[str, Node | None]:
    """The trimmed text between an element and its next sibling of this tag, and that sibling."""
    rest = node.next_siblings()
    end = node.next_element_sibling(tag)
    between = rest[:rest.index(end)] if end else rest
    return "".join(n if isinstance(n, str) else n.text() for n in between).strip(), end


class Labels:
    """Elements whose text names the value beside them, looked up in any case."""

    def __init__(self, elements: list[Node]):
        self.entries = [(squash(element.text()).lower(), element) for element in elements]

    def holding(self, words: str) -> Node | None:
        """The first label whose text contains ``words``."""
        return next((element for text, element in self.entries if words.lower() in text), None)

    def equal_to(self, words: str) -> Node | None:
        """The first label whose text is ``words``."""
        return next((element for text, element in self.entries if text == words.lower()), None)

    def named(self, words: str) -> Node | None:
        """The first label whose text is ``words``, with or without a colon."""
        return next((element for text, element in self.entries if text.rstrip(": ") == words.lower()), None)
