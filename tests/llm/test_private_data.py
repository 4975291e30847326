"""Strict finds against plain regular expressions, proposals that are learnt, and redaction."""

import re

from charterbase.llm import private_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = [int(d) for d in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return sorted(found)


def without(text, spans):
    """``text`` with a tag for each span, or for the first of those that overlap."""
    out, last = "", 0
    for start, _, end, kind in spans:
        if start >= last:
            out += text[last:start] + f"[{kind.upper()}]"
        last = max(last, end)
    return text and out + text[last:]


# All addresses and numbers are made up.
TEXTS = [None, "", "mail a@b.com_x@c.org, x@y, @z.com \U0001f600 q.w+e@s-1.co.uk.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 5", "+1 (942) 555-3818, +49 30 1234567890123 + 5 +12",
         "é" * 50 + "\n+1 (942) 555-3818\n4111 1111 1111 1111 1.2.3.4 u@v.de" * 30, "x" * 20000 + "@b.com", "9" * 20000,
         "1 " * 9000, "a.b@c..d 10.0.0.1:80 10.0.0.1.", "+1 (942) 555-3818 4111 1111 1111 1111"]


def test_strict_finds_and_redaction(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r.row.doc_id: r for r in private_data.private_spans(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in found[i].strict] == plain(text), text and text[:60]
        assert set(found[i].strict) <= set(found[i].spans)
    clean = private_data.redacted(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] is None and texts[1] == ""
    assert texts[2] == "mail [EMAIL][EMAIL], x@y, @z.com \U0001f600 [EMAIL]."
    for i, text in enumerate(TEXTS):
        assert texts[i] == without(text, found[i].spans)


def test_learnt_formats(spark):
    # made-up contacts: most with a leading plus, some without; order numbers are no personal data
    rows = [f"please call +1 (555) {200 + i % 700} {1000 + i} today" for i in range(1800)]
    rows += [f"order no {100000000 + 7919 * i} was sent" for i in range(900)]
    rows += [f"please call 1 (555) {200 + i} {1000 + i} today" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.row.doc_id: r for r in private_data.private_spans(docs).collect()}
    assert all(len(found[i].spans) == 1 for i in range(1800))
    assert not any(found[i].spans for i in range(1800, 2700))
    assert all([s.kind for s in found[i].spans] == ["phone"] and not found[i].strict for i in (2700, 2701))


def card(i):
    """A made-up number of 16 digits that passes the Luhn check."""
    number = f"4{i * 7919 % 10 ** 14:014d}"
    return next(number + str(d) for d in range(10) if passes("card", number + str(d)))


def test_looser_formats_as_common_as_strict_ones(spark):
    # made-up contacts, half of them in formats that the strict patterns miss, among numbers that are no personal data
    strict, loose, other = [], [], []
    for i in range(400):
        number = card(i)
        groups = [number[k:k + 4] for k in (0, 4, 8, 12)]
        strict += [f"please call +1 (555) {200 + i} {1000 + i} today", f"write to user{i}@host{i % 9}.com now",
                   f"paid by card {' '.join(groups)} today"]
        loose += [("phone", f"please call 1 (555) {200 + i} {3000 + i} today"),
                  ("email", f"write to person{i} (at) host{i % 9} (dot) com now"),
                  ("card", f"paid by card {'.'.join(groups[:3])}.{groups[3]} today")]
        other += [f"order no {100000000 + 7919 * i} was sent", f"order no {100000000000 + 7919 * i} was sent",
                  f"logged on 2024-01-{10 + i % 20} {10 + i % 14}:30 by the clock",
                  f"part {'.'.join(groups[:3])}.{int(groups[3]) // 10 * 10 + (int(groups[3]) + 1) % 10:04d} in stock"]
    docs = spark.createDataFrame(list(enumerate(strict + [t for _, t in loose] + other)), "doc_id long, text string")
    found = {r.row.doc_id: [s.kind for s in r.spans] for r in private_data.private_spans(docs).collect()}
    assert all(len(found[i]) == 1 for i in range(len(strict)))
    missed = [t for i, (kind, t) in enumerate(loose, len(strict)) if found[i] != [kind]]
    assert not missed, (len(missed), missed[:5])
    wrong = [t for i, t in enumerate(other, len(strict) + len(loose)) if found[i]]
    assert not wrong, (len(wrong), wrong[:5])


def test_trees_learn_from_all_examples(spark, monkeypatch):
    # made-up contacts and numbers, more of each than weigh in full
    rows = [f"write to user{i}@host{i % 9}.com now" for i in range(300)] + [f"host 300.{i}.1.1 is wrong" for i in range(200)]
    seen = []

    class Trees(private_data.GBTClassifier):
        def fit(self, examples):
            seen.append(examples.groupBy("label").agg({"n": "sum", "weight": "sum"}).orderBy("label").collect())
            return super().fit(examples)

    monkeypatch.setattr(private_data, "GBTClassifier", Trees)
    monkeypatch.setattr(private_data, "EVEN", 100)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert private_data.private_spans(docs).count() == 500
    assert [(r.label, r["sum(n)"], round(r["sum(weight)"])) for r in seen[-1]] == [(0.0, 200, 100), (1.0, 300, 100)]
    # each example is judged once by trees that have not seen it
    assert [sum(fit[i]["sum(n)"] for fit in seen[:-1]) for i in (0, 1)] == [200, 300]


def test_proposals_lie_where_their_text_is(spark):
    # made-up addresses, of which the second continues the characters of the first
    text = "a@b.com_x@c.org, then foo (at) bar (dot) com"
    found = private_data._matches(spark.createDataFrame([(text,)], "text string"), private_data.LOOSE, "loose").first()
    assert [text[s.start:s.end] for s in found.loose_email] == [s.value for s in found.loose_email]
    assert "foo (at) bar (dot) com" in [s.value for s in found.loose_email]


def test_very_many_finds_in_one_text(spark):
    # a made-up server log; comparing all finds with each other would take hours
    text = "".join(f"10.{i % 250}.{i // 250 % 250}.7 GET é\n" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, "1.2.3.4")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in private_data.redacted(docs).collect()}
    assert texts == {1: "[IP] GET é\n" * 60_000, 2: "[IP]"}


def test_overlapping_strict_finds_are_known(spark):
    # made-up numbers: strict and looser finds that touch, overlap or lie apart
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for row in private_data._proposed(docs, ["text"]).collect():
        for s in row.loose:
            met = [o.kind for o in row.strict if o.start < s.end and s.start < o.end]
            assert (s.known, s.found) == (bool(met), s.kind in met)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert private_data.private_spans(docs).count() == 0 and private_data.redacted(docs).count() == 0


def test_trees_need_no_sample_to_choose_steps(spark):
    # made-up proposals
    rows = spark.createDataFrame([("phone", "030 123 4567", "call "), ("email", "a (at) b.org", "")], "kind string, value string, before string")
    described = private_data.stored(private_data._described(rows), "described")
    features = described.schema["features"].metadata["ml_attr"]
    assert features["attrs"].keys() == {"binary"} and len(features["attrs"]["binary"]) == features["num_attrs"]
    assert described.select("features").distinct().count() == 2
