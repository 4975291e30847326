"""Notices are recognised, and folders pass their licence on."""

import math
import re
from collections import Counter

import pytest

from charterbase.llm import licenses


def test_notices_and_folders(spark):
    # made-up files
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "Plain words of a file."),
             ("a/b/c/y.txt", "More words\nLicensed under the Apache License, Version 2.0.\nand the rest of it"),
             ("a/b/c/z.txt", None), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/w.txt", ""), ("other/v.txt", "We speak of a license to fish and of nothing else that matters here."),
             (None, "All rights reserved."), ("top", "x"), ("ab/q", "x"), ("a/x.txt", "Plain words of a file."),
             ("n/big", "words " * 50 + "\nLicensed under CC BY-NC 4.0.")]
    table = spark.createDataFrame([(p, t, i) for i, (p, t) in enumerate(files)], "path string, text string, license int")
    found = {r.row.license: (r.license, r.origin) for r in licenses.licensed(table, licenses.template_table(spark)).collect()}
    assert found == {
        0: ("MIT", "notice"), 1: ("MIT", "a"), 2: ("Apache-2.0", "notice"), 3: ("GPL-3.0", "a/b"), 4: ("GPL-3.0", "notice"),
        5: ("GPL-3.0", "a/b"), 6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None), 10: ("MIT", "a"),
        11: ("CC-BY-NC-4.0", "notice")}


def test_whole_licence_texts(spark):
    texts = {r.license: r.wording for r in licenses.text_table(spark).collect()}
    assert len(texts) == 9
    # made-up folders, each with a licence's whole text under a holder's name, and one with prose about licences
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Body\n\n{text}") for name, text in texts.items()]
    rows += [(f"{name}/src/x.txt", "Plain words.") for name in texts]
    rows += [("essay/a.txt", "The choice of a public license is of interest to the authors of the work. " * 30), ("essay/b.txt", "x")]
    found = {r.row.path: r.license for r in licenses.licensed(
        spark.createDataFrame(rows, "path string, text string"), licenses.template_table(spark)).collect()}
    assert all(found[f"{name}/LICENSE"] == found[f"{name}/src/x.txt"] == name for name in texts), found
    assert found["essay/b.txt"] is None


def test_no_files(spark):
    files = spark.createDataFrame([], "path string, text string")
    assert licenses.licensed(files, licenses.template_table(spark)).count() == 0


GNU_HEADER = """/*
 * This {kind} is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {name} as published by
 * the Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


def test_versions_and_variants(spark):
    # made-up files under usual notices, some of them wrapped
    gpl, lesser, affero = "General Public License", "Lesser General Public License", "Affero General Public License"
    creative = "This work is under a Creative Commons {} International License."
    files = [
        (GNU_HEADER.format(kind="program", name=gpl, version=2), "GPL-2.0"),
        (GNU_HEADER.format(kind="program", name=gpl, version=3), "GPL-3.0"),
        (GNU_HEADER.format(kind="library", name=lesser, version=2.1), "LGPL-2.1"),
        (GNU_HEADER.format(kind="library", name=lesser, version=3).replace("\n", "\r\n"), "LGPL-3.0"),
        (GNU_HEADER.format(kind="program", name=affero, version=3), "AGPL-3.0"),
        ("Some prose.\nThis work is licensed under the GNU General Public License.\nMore prose.", "GPL-1.0-or-later"),
        ("Creative Commons Attribution-NonCommercial 4.0 International", "CC-BY-NC-4.0"),
        ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
        (creative.format("Attribution-NoDerivatives 4.0"), "CC-BY-ND-4.0"),
        (creative.format("Attribution-NonCommercial-\nNoDerivatives 4.0").replace("-\n", "-"), "CC-BY-NC-ND-4.0"),
        (creative.format("Attribution 3.0"), "CC-BY-3.0"),
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("Copyright (c) 2001 Some Body. All rights reserved.\n\nRedistribution and use in source and binary forms, with or\n"
         "without modification, are permitted provided that the following\nconditions are met:\n1. Keep this.", "BSD-3-Clause"),
        ("All rights reserved.", "proprietary"),
    ]
    table = spark.createDataFrame([(f"{i}/x", text) for i, (text, _) in enumerate(files)], "path string, text string")
    found = {int(r.row.path[:-2]): r.license for r in licenses.licensed(table, licenses.template_table(spark)).collect()}
    assert found == {i: name for i, (_, name) in enumerate(files)}


def test_scores_equal_a_plain_computation(spark):
    # made-up lines and templates
    templates = [("A", "under the red license"), ("B", "under the blue blue license of old")]
    lines = ["Under the red, red license", "A license of old blue", "license"]
    bags = [Counter(re.findall(r"[a-z]+", text.lower())) for text in [*lines, *[t for _, t in templates]]]
    idf = {term: 1 + math.log(len(bags) / sum(term in b for b in bags)) for bag in bags for term in bag}

    def cosine(a, b):
        def product(x, y):
            return sum(x[t] * y[t] * idf[t] ** 2 for t in x)
        return product(a, b) / math.sqrt(product(a, a) * product(b, b))

    best = [max((cosine(bag, other), name) for other, (name, _) in zip(bags[3:], templates)) for bag in bags[:3]]
    table = spark.createDataFrame([(f"{i}/x", line) for i, line in enumerate(lines)], "path string, text string")
    found = sorted(licenses.licensed(table, licenses.template_table(spark, templates), close=0.01).collect())
    assert [r.license for r in found] == [name for _, name in best]
    assert [r.score for r in found] == pytest.approx([score for score, _ in best])
