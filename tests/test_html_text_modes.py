"""The four ways registry pages are read as text, and the tree's tolerance of sloppy markup."""

from __future__ import annotations

from charterbase.functions.html import parse_html, row_cells

CELL = "<table><tr><td> a <b>b</b>\t</td></tr></table>"


def _cell():
    return parse_html(CELL).find("td")


def test_trim_concatenates_then_trims():
    assert _cell().trimmed() == "a b"


def test_tight_trims_each_node_and_joins_with_nothing():
    assert _cell().tight() == "ab"


def test_join_drops_empty_nodes():
    cell = parse_html("<td> a <br> <b>b</b> \n </td>").find("td")
    assert cell.joined(", ") == "a, b"


def test_squash_collapses_every_kind_of_space():
    cell = parse_html("<td>\r\n a\xa0\xa0 b\t c </td>").find("td")
    assert cell.squashed() == "a b c"


def test_entities_and_unclosed_cells():
    root = parse_html("<table><tr><td>Smith &amp; Co<td>Café &nbsp;Ltd</tr><tr><th>x</table>")
    rows = root.find_all("tr")
    assert [c.trimmed() for c in row_cells(rows[0])] == ["Smith & Co", "Café \xa0Ltd"]
    assert [c.trimmed() for c in row_cells(rows[1])] == ["x"]


def test_class_and_id_lookup():
    root = parse_html('<div class="a  b"><span id="x">1</span><span class="b">2</span></div>')
    assert root.find(id="x").text() == "1"
    # class matching is by whole class name, on any element that carries it
    assert [(n.tag, n.text()) for n in root.find_all(cls="b")] == [("div", "12"), ("span", "2")]
    assert [n.text() for n in root.find_all("span", cls="b")] == ["2"]
