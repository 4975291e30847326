"""Licences of files, from notices in their text or from the nearest licence file above them.

Lines that may be notices, also together with the lines after them, are compared with templates by the cosine of sparse
TF-IDF vectors, and files that may be a licence's whole text with the texts in ``license_texts``.  Such a text, or a file that is nothing but a notice, is a licence file: it holds for its folder and everything below, except where a file has a notice of its
own or a nearer folder has a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charterbase.llm.common import stored, word_count

# Licences with several versions or variants: identifier, name and versions.
GNU = (("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
       ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",)))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Usual wordings of licence notices, each with the licence's SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("proprietary", "All rights reserved"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License"),
    ("LGPL-2.0-or-later", "This work is licensed under the GNU Lesser General Public License"),
    *[(f"{short}-{v if '.' in v else v + '.0'}", wording) for short, name, versions in GNU for v in versions for wording in (
        f"This work is licensed under the GNU {name}, version {v}",
        f"Licensed under the {short} version {v}",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version")],
    *[(f"CC-{short}-{v}", wording) for short, name in CREATIVE_COMMONS for v in CC_VERSIONS for wording in (
        f"Licensed under CC {short} {v}", f"This work is licensed under a Creative Commons {name} {v} International License")],
)
# Notices that say less than others: they count where the same file names no licence, or no version of it.
VAGUE = {"proprietary": 0, "GPL-1.0-or-later": 1, "LGPL-2.0-or-later": 1}
FIRM = 2
# Terms that tell a licence from its relatives, which share nearly all other words: a notice and its template agree in them.
VARIANTS = (r"\b(?:lesser|library) general|\blgpl", r"\baffero|\bagpl", r"non-?commercial|\bnc\b", r"share-?alike|\bsa\b",
            r"no-?deriv|\bnd\b")
VERSION = (r"(?:\bversion |\bv\.? ?|gpl[ -]|\bapache[ -]|\bcc[ -]by[a-z-]* |\bcc0 |attribution[a-z -]* )"
           r"([0-9](?:\.[1-9])?)(?:\.0)?(?![0-9])")

MAYBE_NOTICE = r"(?i)licen[cs]e|rights reserved|hereby granted|redistribut|public domain|creative commons|\bcc by|\bl?gpl"
WRAPPED = 120  # characters of a line that may go on in the next one
# a line that may be a notice, with up to five lines after it; each such line is found, also among those after another
NOTICE_LINES = (rf"(?<![^\r\n])(?=([^\r\n]*(?:{MAYBE_NOTICE})[^\r\n]*"
                rf"(?:[\r\n]+[^\r\n]{{1,{WRAPPED}}}(?![^\r\n])){{0,5}}))")
MAYBE_TEXT = r"(?i)warrant|public license"  # every whole licence text speaks of one of them
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
CLOSE = 0.65
TEXT_CLOSE = 0.9    # whole texts share their many common words with any prose
LICENCE_FILE = 0.9  # part of a file's words in notices that makes it a licence file


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def template_table(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """Templates given as (licence, wording) pairs, as a table."""
    return spark.createDataFrame(list(templates), "license string, wording string")


def text_table(spark: SparkSession) -> DataFrame:
    """The whole licence texts that come with this package, in the columns of ``template_table``."""
    files = resources.files("charterbase.llm").joinpath("license_texts").iterdir()
    return template_table(spark, [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files])


def _deciding(text: Column) -> Column:
    """The version and variants that a text names."""
    plain = F.regexp_replace(F.lower(text), r"[^a-z0-9.-]+", " ")
    return F.struct(F.regexp_extract(plain, VERSION, 1).alias("version"),
                    F.array(*[plain.rlike(v) for v in VARIANTS]).alias("variants"))


def _firmness(licence: Column) -> Column:
    return F.coalesce(*[F.when(licence == name, rank) for name, rank in VAGUE.items()], F.lit(FIRM))


def _candidates(files: DataFrame) -> DataFrame:
    """``part, path, n_words, lines, words`` of the files that may hold notices, stored: the one pass over all texts.

    ``lines`` holds each line that may be a notice, with the lines into which it may be wrapped.
    """
    return stored(files.filter(F.col("text").rlike(MAYBE_NOTICE)).select(
        F.monotonically_increasing_id().alias("part"), "path", word_count(F.col("text")).alias("n_words"),
        F.regexp_extract_all("text", F.lit(NOTICE_LINES), F.lit(1)).alias("lines"),
        F.when(F.col("text").rlike(MAYBE_TEXT), _words(F.col("text"))).alias("words")), "notices")


def _closest(terms: DataFrame, templates: DataFrame, held: int, close: float, exact: bool = False) -> DataFrame:
    """``key, best`` (firmness, score and licence) of the texts that a template is close to.

    terms: ``key, term, tf, times``, where ``times`` tells how often the text occurs; ``held`` is the sum over all texts.
    ``exact``: the keys are the texts, and must agree with the template in variants and, if it names one, version.
    """
    # a whole text is long: its hash names it from here on
    known = templates.select("license", F.xxhash64("wording").alias("wording"), F.explode(
        _words(F.col("wording"))).alias("term")).groupBy("license", "wording", "term").agg(F.count(F.lit(1)).alias("tf"))
    # a term is the rarer, the fewer texts and templates hold it
    frequency = terms.select("term", "times").union(known.select("term", F.lit(1))).groupBy("term").agg(
        F.sum("times").alias("df"))
    total = held + templates.count()
    rarity = frequency.select("term", (1 + F.log(F.lit(total) / F.col("df"))).alias("idf"))
    weight = F.col("tf") * F.col("idf")
    terms = terms.join(rarity, "term").withColumn("weight", weight)
    known = known.join(rarity, "term").withColumn("weight", weight)
    norms = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    template_norms = known.groupBy("wording").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    products = (terms.select("key", "term", "weight")
                .join(known.select("license", "wording", "term", F.col("weight").alias("other")), "term")
                .groupBy("key", "license", "wording").agg(F.sum(F.col("weight") * F.col("other")).alias("product")))
    decides = templates.select(F.xxhash64("wording").alias("wording"), _deciding(F.col("wording")).alias("decides")).distinct()
    scores = products.join(norms, "key").join(template_norms, "wording").join(decides, "wording").select(
        "key", "license", "decides", (F.col("product") / F.col("norm") / F.col("template_norm")).alias("score"))
    scores = scores.filter(F.col("score") >= close)
    if exact:
        own = _deciding(F.col("key"))
        scores = scores.filter((own["variants"] == F.col("decides.variants")) & (
            (F.col("decides.version") == "") | (own["version"] == F.col("decides.version"))))
    return scores.groupBy("key").agg(
        F.max(F.struct(_firmness(F.col("license")).alias("firm"), "score", "license")).alias("best"))


def _texts(candidates: DataFrame, close: float = TEXT_CLOSE) -> DataFrame:
    """``path, best`` of each file that is a licence's whole text."""
    files = candidates.filter("words is not null and path is not null")
    terms = files.select(F.col("path").alias("key"), F.explode("words").alias("term")).groupBy("key", "term").agg(
        F.count(F.lit(1)).alias("tf")).withColumn("times", F.lit(1))
    best = _closest(terms, text_table(candidates.sparkSession), files.select("path").distinct().count(), close)
    return best.withColumnRenamed("key", "path")


def _notices(candidates: DataFrame, templates: DataFrame, close: float) -> DataFrame:
    """``path, best, in_notices`` of the files with notices; ``in_notices`` counts the words that stand in them."""
    found = candidates.select("part", "path", F.posexplode("lines").alias("at", "line"))
    lines = F.split("line", r"[\r\n]+")
    # a long line is not wrapped, so it ends by itself
    most = F.when(F.length(F.substring_index(F.regexp_replace("line", "\r", "\n"), "\n", 1)) > WRAPPED, 1).otherwise(F.size(lines))
    found = found.select("part", "path", "at", lines.alias("lines"), F.explode(F.sequence(F.lit(1), most)).alias("n"))
    found = found.select("part", "path", "at", F.array_join(F.slice("lines", F.lit(1), F.col("n")), "\n").alias("line"))
    # each distinct text is compared once
    distinct = found.groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    terms = distinct.select("line", "times", F.explode(_words(F.col("line"))).alias("term")).groupBy(
        F.col("line").alias("key"), "term").agg(F.count(F.lit(1)).alias("tf"), F.first("times").alias("times"))
    best = _closest(terms, templates, distinct.agg(F.sum("times")).first()[0] or 0, close, exact=True).select(
        F.col("key").alias("line"), "best", word_count(F.col("key")).alias("n"),
        word_count(F.substring_index("key", "\n", 1)).alias("first"))
    starts = found.join(best, "line").groupBy("part", "path", "at").agg(
        F.max("best").alias("best"), F.max("n").alias("n"), F.max("first").alias("first"))
    # one notice over several lines, or several of one line each
    return starts.groupBy("path").agg(F.max("best").alias("best"), F.greatest(F.max("n"), F.sum("first")).alias("in_notices"))


def licensed(files: DataFrame, templates: DataFrame, close: float = CLOSE, part: float = LICENCE_FILE) -> DataFrame:
    """``row, license, score, origin`` for every row of ``files``.

    files: ``path, text`` and any other columns; all but the text come back in the struct ``row``.  ``origin`` is ``notice`` where the file's own text
    names the licence (of several, the best match; "all rights reserved" only where nothing else is named), or else the folder of the nearest licence file above; licence,
    score and origin are null where there is none.  Null and empty texts have no notice but inherit; a null path
    inherits nothing.  Rows with equal paths count as parts of one file.  An empty table gives no rows.
    """
    candidates = _candidates(files)
    # a file's whole text tells more than any of its lines
    both = _notices(candidates, templates, close).withColumn("whole", F.lit(False)).unionByName(
        _texts(candidates).withColumns({"in_notices": F.lit(0).cast("long"), "whole": F.lit(True)}))
    notices = stored(both.groupBy("path").agg(
        F.max(F.struct("whole", "best")).alias("found"), F.max("in_notices").alias("in_notices")).select(
        "path", "found.best", "found.whole", "in_notices"), "notices")
    words = candidates.groupBy("path").agg(F.sum("n_words").alias("n_words"))
    folder = F.regexp_extract("path", r"^(.*)/", 1)
    whole = (notices.join(words, "path").filter(F.col("whole") | (F.col("in_notices") >= part * F.col("n_words")))
             .groupBy(folder.alias("folder")).agg(F.max("best").alias("above")))
    # each folder meets its ancestors once, however many files it has
    parts = F.split("own", "/")
    folders = files.filter("path is not null").select(folder.alias("own")).distinct()
    ancestors = folders.select("own", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts"))
    ancestors = ancestors.select("own", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("folder"))
    inherited = ancestors.join(whole, "folder").groupBy("own").agg(
        F.max_by(F.struct("folder", "above"), "depth").alias("from"))
    found = files.select(F.struct(*[F.col(f"`{c}`") for c in files.columns if c != "text"]).alias("row"), "path",
                         folder.alias("own")).join(notices.select("path", "best"), "path", "left").join(
        inherited, "own", "left")
    chosen = F.coalesce("best", "from.above")
    return found.select("row", chosen["license"].alias("license"), chosen["score"].alias("score"),
                        F.when(F.col("best").isNotNull(), "notice").otherwise(F.col("from.folder")).alias("origin"))
