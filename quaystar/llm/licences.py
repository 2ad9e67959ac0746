"""Find licence statements by comparing normalised text with licence templates.

Texts are lower-cased and reduced to words, so statements are found inside longer
lines and across line breaks. A template is compared with windows of as many words
by the Dice coefficient of their distinct word bigrams. Sets that are alike enough
can lack only a few of the template's bigrams; so windows are laid only where one of
slightly more of them, its anchors, occurs. All steps are built-in column functions
inside the scan: no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Wordings by which texts declare their licence, with the licence's SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
LEAST_DICE = 0.8
#: Bigrams that tell similar licences and their versions apart; a window must hold those of its template.
TELLING = re.compile(r"gnu [a-z]+|[a-z]+ [0-9]+")


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined by a blank."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


class _Template:
    def __init__(self, licence: str, text: str, least: float):
        words = re.findall(r"[a-z0-9]+", text.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        self.licence, self.length, self.pairs = licence, len(pairs), sorted(set(pairs))
        self.telling = [p for p in self.pairs if TELLING.fullmatch(p)]
        # A window shares at least `least / (2 - least)` of the template's bigrams, so it holds one of these.
        lacking = int(len(self.pairs) * (1 - least / (2 - least)) + 1e-9)
        once = sorted(self.pairs, key=lambda p: (pairs.count(p), -min(map(len, p.split())), -len(p)))
        self.anchors = once[: lacking + 1]
        self.places = [(p, i) for i, p in enumerate(pairs) if p in self.anchors]

    def found(self, pairs: Column, hits: Column, least: float) -> Column:
        """Windows like this template: ``start`` (words before it) and ``dice``, the best of those that overlap."""

        def starts(pair: str, place: int) -> Column:
            return F.transform(F.filter(hits, lambda h: h.pair == pair), lambda h: F.greatest(h.place - place, F.lit(0)))

        def compare(start: Column) -> Column:
            window = F.array_distinct(F.slice(pairs, start + 1, self.length))
            shared = F.array_intersect(window, _strings(self.pairs))
            told = F.size(F.array_except(_strings(self.telling), shared)) == 0
            return F.struct(start.alias("start"), F.when(told, 2 * F.size(shared) / (F.size(window) + len(self.pairs))).alias("dice"))

        alike = F.filter(F.transform(F.array_distinct(F.concat(*(starts(*at) for at in self.places))), compare), lambda m: m.dice >= least)

        def best(found: Column) -> Column:
            better = lambda o, m: (o.dice > m.dice) | ((o.dice == m.dice) & (o.start < m.start))
            return F.filter(found, lambda m: ~F.exists(found, lambda o: (F.abs(o.start - m.start) < self.length) & better(o, m)))

        return F.flatten(F.transform(F.array(alike), best))


def _line(text: Column, start: Column) -> Column:
    """1-based line of the word that ``start`` words come before."""
    sizes = F.transform(F.split(text, "\n"), lambda line: F.size(_words(line)))
    first = F.struct((start + 1).alias("left"), F.lit(0).alias("line"))
    step = lambda at, size: F.when(at.left > 0, F.struct((at.left - size).alias("left"), (at.line + 1).alias("line"))).otherwise(at)
    return F.aggregate(sizes, first, step, lambda at: at.line)


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id`` and ``licences`` of every row: each licence that its text declares.

    ``licences`` holds structs of ``licence``, the 1-based ``line`` where the statement
    begins and ``dice``, at least ``least``; one that matches several templates is listed
    for each. NULL and empty texts have none. Repeated rows are kept and other columns ignored.
    """
    known = [_Template(name, text, least) for name, text in templates]
    anchors = sorted({a for t in known for a in t.anchors})
    paired = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", _words(F.col("text"))).withColumn("pairs", _pairs(F.col("words")))
    places = F.transform("pairs", lambda pair, i: F.when(pair.isin(anchors), F.struct(pair.alias("pair"), i.alias("place"))))
    hits = paired.withColumn("hits", F.filter(places, lambda h: h.isNotNull()))

    def matches(template: _Template) -> Column:
        found = template.found(F.col("pairs"), F.col("hits"), least)
        return F.transform(found, lambda m: F.struct(F.lit(template.licence).alias("licence"), _line(F.col("text"), m.start).alias("line"), m.dice.alias("dice")))

    none = F.array().cast("array<struct<licence:string,line:int,dice:double>>")
    return hits.select("doc_id", F.when(F.size("hits") > 0, F.concat(*map(matches, known))).otherwise(none).alias("licences"))


def document_licences(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Licences that every document declares, sorted by name, and the best likeness found."""
    found = scan_licences(spark.read.parquet(f"{sources_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.sort_array(F.array_distinct(F.transform("licences", lambda m: m.licence))).alias("licence_ids"),
        F.size("licences").cast("long").alias("n_statements"),
        F.array_max(F.transform("licences", lambda m: m.dice)).alias("best_dice"),
    )
