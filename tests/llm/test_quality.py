"""Quality figures against plain counting, and which documents shared lines reject."""

import re

from charterbase.llm import quality
from charterbase.llm.common import WordHashes


def plain(text):
    """The figures by direct counting."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


TEXTS = ["a b c d e f g h i a b c d e f g h", "x " * 30, "\u00a0 y\x1cz \x85\n\n \t\nq\nq\n q\n#*$%&|<>", "", None, "one",
         "l1 l2 l3 l4 l5 l6 l7 l8\n" * 3 + " ".join(map(str, range(60))), "\U0001f600 ñ " * 12]


def test_figures():
    for text in TEXTS:
        assert quality.figures(text, WordHashes())[:5] == plain(text), text


def word(*numbers):
    """A word without digits, as lines that differ in digits alone count as equal."""
    return "-".join("".join(chr(97 + int(d)) for d in str(n)) for n in numbers)


def test_shared_lines(spark):
    # made-up documents: 40 with their own text under a common menu, 30 that are nothing but menus, 50 copies
    menu = "\n".join(" ".join(f"{w}{c}" for w in ("menu", "entry", "of", "the", "site")) for c in "abcdefgh")
    own = [(i, menu + "\n" + " ".join(word(i, k) for k in range(200)), "a") for i in range(40)]
    bare = [(100 + i, menu + f"\nupdated {word(i)}", "a") for i in range(30)]
    copies = [(200 + i, "\n".join(" ".join(word(7, k, j) for j in range(12)) for k in range(9)), "a") for i in range(50)]
    odd = [(300, None, None), (301, "", "a"), (None, " ".join(word(k) for k in range(30)), None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in own + bare + copies + odd],
                                 "doc_id long, text string, source string, n_words int, line string")
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert len(found) == docs.count()
    assert all(found[r[0]].kept and len(found[r[0]].removed) == 8 for r in own)
    assert not any(found[r[0]].kept for r in bare) and not any(found[r[0]].base_failed for r in bare)
    assert all(found[r[0]].kept and not found[r[0]].removed for r in copies)
    assert [found[i].kept for i in (300, 301, None)] == [False, False, True]
    kept = quality.cleaned(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {r[0] for r in own + copies} | {None}
    assert texts[3] == own[3][1].removeprefix(menu + "\n") and texts[200] == copies[0][1]


def test_pages_that_are_mostly_menu(spark):
    # made-up documents: pages with few words of their own, and near copies of one text with three words changed in each
    menu = "\n".join(" ".join(word(k, j) for j in range(8)) for k in range(5))
    pages = [(i, menu + "\n" + " ".join(word(i, k) for k in range(100, 112)), "a") for i in range(300)]
    text = [[word(k, j, 5) for j in range(40)] for k in range(6)]
    near = []
    for i in range(100):
        lines = [list(line) for line in text]
        for k in range(3):
            lines[(i + k) % 6][(7 * i + 11 * k) % 40] = word(i, k, 3)
        near.append((1000 + i, "\n".join(map(" ".join, lines)), "a"))
    docs = spark.createDataFrame(pages + near, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert not any(found[r[0]].kept for r in pages) and all(len(found[r[0]].removed) == 5 for r in pages)
    assert all(found[r[0]].kept and not found[r[0]].removed for r in near)


def test_empty_table(spark):
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
