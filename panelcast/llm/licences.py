"""Finding licence texts and notices in documents by Dice similarity of word bigrams.

A document's whole text, each of its lines, and stretches as long as a template are normalised to lower-case words. A
template is a candidate only if the numbers of bigrams allow the wanted similarity. Before that, a text must hold one of a
few words that any text similar enough to some template cannot do without, so most text is never taken apart.

Long licences are looked for where their title stands and where enough of their bigrams are in place, so one without its
title is found too. They are then compared as a whole. Where several licences are similar to
the same passage, the one that agrees with most of it counts: a notice quoted inside a licence text is not another licence.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, settled
from panelcast.llm.spans import once

SIMILARITY = 0.8
# Letters from which on a word is rare enough to tell licences from other text.
LONG_WORD = 6
# First words of a long licence that tell where it may begin.
TITLE = 12
# Words of a text whose licences are compared with each other at once.
CELL = 64

# Short licence texts and the usual notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF "
            "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
            "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
            "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
            "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                         "the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def words_of(text: str) -> list[str]:
    return re.sub("[^a-z0-9]+", " ", text.lower()).split()


def bigrams_of(text: str) -> set[str]:
    words = words_of(text)
    return {f"{one} {two}" for one, two in zip(words, words[1:])}


def size_bounds(size: int, similarity: float) -> tuple[int, int]:
    """The least and most bigrams of a text whose Dice coefficient with ``size`` bigrams can reach ``similarity``."""
    reach = similarity / (2 - similarity)
    return ceil(size * reach - 1e-9), floor(size / reach + 1e-9)


def telling_words(templates=TEMPLATES, similarity: float = SIMILARITY) -> list[str]:
    """Words of which every text similar enough to a template holds at least one.

    Such a text shares at least the lower size bound of a template's bigrams. Words are taken until the
    template's other bigrams are too few for that: first those taken before, then long ones in many bigrams.
    """
    chosen: list[str] = []
    for _, text in templates:
        left = bigrams_of(text)
        least = size_bounds(len(left), similarity)[0]
        held: dict[str, set[str]] = {word: set() for word in words_of(text)}
        for pair in left:
            for word in pair.split():
                held[word].add(pair)
        while len(left) >= least:
            word = max(held, key=lambda word: (word in chosen, len(word) >= LONG_WORD, len(held[word]), word))
            chosen += [word] * (word not in chosen)
            for pair in held.pop(word) & left:
                left.remove(pair)
                for other in held.keys() & pair.split():
                    held[other].discard(pair)
    return sorted(chosen)


def anchors_of(text: str) -> dict[str, int]:
    """The places of the bigrams that a text holds once."""
    words = words_of(text)
    pairs = [f"{one} {two}" for one, two in zip(words, words[1:])]
    counts = Counter(pairs)
    return {pair: place for place, pair in enumerate(pairs) if counts[pair] == 1}


def split_words(text: Column) -> Column:
    """The words of a text, lower-cased, with other characters as gaps."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "), " "), lambda word: word != "")


def word_pairs(words: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda one, two: F.concat_ws(" ", one, two))


def bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words of a text."""
    return F.array_distinct(word_pairs(split_words(text)))


def local_table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table handed over as Arrow columns, which needs no Python workers."""
    return spark.createDataFrame(pa.table(list(map(pa.array, zip(*rows))), names=names))


def long_texts() -> tuple[tuple[str, str], ...]:
    """(licence, text) of the long licences, whose files are named by SPDX identifier."""
    found = [file for file in files("panelcast.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")]
    return tuple((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in sorted(found, key=lambda f: f.name))


def likely_places(docs: DataFrame, passages: list[str], lengths: DataFrame, similarity: float) -> DataFrame:
    """(key, template, line, begin, length) of stretches that may be a template's, wherever they begin and end.

    ``passages`` are what to look for; ``lengths`` (``passage``, ``template``, ``length``) says which templates begin there.
    Each bigram that a passage holds once tells where the passage would begin if it were a copy's. Where enough of
    them agree to within half a length, the stretch from their median on is a place.
    """
    anchors, known = [], []
    for number, text in enumerate(passages):
        wanted, own, length = bigrams_of(text), anchors_of(text), len(words_of(text))
        # A similar text may lack so many bigrams, all of which may be anchors.
        known.append((number, max(1, len(own) - len(wanted) + size_bounds(len(wanted), similarity)[0])))
        anchors += [(pair, number, place, length) for pair, place in own.items()]
    known = local_table(docs.sparkSession, known, ["passage", "least"]).join(lengths, "passage")
    anchors = local_table(docs.sparkSession, anchors, ["pair", "passage", "place", "size"])

    begin = F.col("at") - F.col("place")
    # Two rows of boxes, half a length apart, so that close beginnings share a box of one of them.
    boxes = F.explode(F.array(2 * F.floor(begin / F.col("size")), 2 * F.floor(begin / F.col("size") + 0.5) + 1)).alias("box")
    return (docs.select("key", F.posexplode(word_pairs(split_words(F.col("text")))).alias("at", "pair"))
            .join(F.broadcast(anchors), "pair").select("key", "passage", begin.alias("begin"), boxes)
            .groupBy("key", "passage", "box")
            .agg(F.count("*").alias("held"), F.percentile_approx("begin", 0.5).alias("begin"))
            .join(F.broadcast(known), "passage").where("held >= least")
            .select("key", "template", F.lit(None).cast("int").alias("line"),
                    F.greatest("begin", F.lit(0)).cast("int").alias("begin"), F.col("length").cast("int")))


def compared_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the ``doc_id`` and the distinct bigrams (``pairs``) of each; every text is split only once.

    A place is given by its first word or, where ``begin`` is null, by its line (0: the whole text).
    """
    lines = F.flatten(F.transform(F.split("text", "\n"), lambda part, line: F.array_repeat(line + 1, F.size(split_words(part)))))

    def place(spot: Column, text: Column) -> Column:
        first = F.coalesce(spot["begin"], F.greatest(F.array_position(text["lines"], spot["line"]).cast("int") - 1, F.lit(0)))
        return once(first, lambda begin: F.struct(
            spot["template"].alias("template"), F.coalesce(spot["line"], F.get(text["lines"], begin)).alias("line"),
            begin.alias("begin"), (begin + spot["length"]).alias("end"),
            F.array_distinct(word_pairs(F.slice(text["words"], begin + 1, spot["length"]))).alias("pairs")))

    spots = places.groupBy("key").agg(F.collect_set(F.struct("template", "line", "begin", "length")).alias("spots"))
    text = F.struct(split_words(F.col("text")).alias("words"), lines.alias("lines"))
    found = once(text, lambda text: F.transform("spots", lambda spot: place(spot, text)))
    return docs.join(spots, "key").select("key", "doc_id", F.explode(found).alias("spot")).select("key", "doc_id", "spot.*")


def unrivalled(found: DataFrame, rivals: DataFrame) -> DataFrame:
    """``found`` without rows whose middle word lies in a stretch of ``rivals`` that agrees better (``gain``) with another licence."""
    middle = F.floor((F.col("begin") + F.col("end")) / 2)
    others = rivals.select("key", F.col("licence").alias("other"), F.col("begin").alias("from"), F.col("end").alias("to"),
                          F.col("gain").alias("more"), F.explode(F.sequence(F.floor(F.col("begin") / CELL), F.floor(F.col("end") / CELL)))
                          .alias("cell")).distinct()
    own = found.withColumn("middle", middle).withColumn("cell", F.floor(middle / CELL))
    better = (F.col("other") != F.col("licence")) & F.col("middle").between(F.col("from"), F.col("to")) & (
        F.struct("more", "other") > F.struct("gain", "licence"))
    return own.join(others.withColumnRenamed("key", "k").withColumnRenamed("cell", "c"),
                    (F.col("key") == F.col("k")) & (F.col("cell") == F.col("c")) & better, "left_anti")


def find_licences(docs: DataFrame, templates=TEMPLATES, similarity: float = SIMILARITY, texts=None) -> DataFrame:
    """(doc_id, licence, line, similarity): each licence found, where it is most similar.

    ``templates`` are notices and short texts, ``texts`` long ones (by default those of ``long_texts``).
    ``line`` counts from 1 and is the first one of a licence on several; 0 stands for the whole text. Ties go to the earliest place. A row of
    ``docs`` (``doc_id``, ``text``) without a licence, a null or an empty text gives no row; repeated rows count once.
    """
    spark = docs.sparkSession
    texts = long_texts() if texts is None else texts
    titles = [" ".join(words_of(text)[:TITLE]) for _, text in texts]
    short = [text for _, text in templates] + sorted(set(titles))
    passages = short + [text for _, text in texts]
    every = [*templates, *texts]
    # A long text begins where its title does, or where its own words say.
    starts = [*enumerate(range(len(templates))),
              *((number, start) for number, title in enumerate(titles, len(templates))
                for start in (short.index(title, len(templates)), len(short) + number - len(templates)))]
    lengths = local_table(spark, [(start, number, len(words_of(every[number][1]))) for number, start in starts],
                          ["passage", "template", "length"])
    known = local_table(spark, [(number, *row) for number, row in enumerate(every)], ["template", "licence", "text"])
    known = known.select("template", "licence", bigrams(F.col("text")).alias("wanted"))
    sizes = local_table(spark, [(number, *size_bounds(len(bigrams_of(text)), similarity)) for number, (_, text) in enumerate(templates)],
                        ["template", "low", "high"])
    by_size = known.join(sizes, "template").select("template", "wanted", F.explode(F.sequence("low", "high")).alias("size"))

    def telling(some: list[str]) -> str:
        words = telling_words([("", passage) for passage in some], similarity)
        ends = {letter: "|".join(word[1:] for word in words if word[0] == letter) for letter in sorted({word[0] for word in words})}
        return f"(?<![a-z0-9])(?=[{''.join(ends)}])(?:{'|'.join(f'{letter}(?:{rest})' for letter, rest in ends.items())})"

    parts = F.concat(F.array("text"), F.split("text", "\n"))
    told = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).where(F.lower("text").rlike(telling(passages)))
    held = (told.select("key", F.posexplode(parts).alias("line", "part")).where(F.lower("part").rlike(telling(short)))
            .withColumn("pairs", bigrams(F.col("part"))).withColumn("size", F.size("pairs")))

    def alike() -> Column:
        return 2 * F.size(F.array_intersect("pairs", "wanted")) / (F.size("pairs") + F.size("wanted"))

    lines = (held.join(F.broadcast(by_size), "size").where(alike() >= similarity)
             .select("key", "template", "line", F.lit(None).cast("int").alias("begin"), F.size(split_words(F.col("part"))).alias("length")))
    # Bigrams that agree, less those that only one side holds.
    gain = (F.size("pairs") + F.size("wanted")) * (1.5 * F.col("similarity") - 1)
    found = settled(compared_places(told, lines.unionByName(likely_places(told, passages, lengths, similarity)))
             .join(F.broadcast(known), "template").withColumn("similarity", alike()).where(F.col("similarity") >= similarity)
             .select("key", "doc_id", "licence", "line", "similarity", "begin", "end", gain.alias("gain")))
    best = F.max_by(F.struct("line", "similarity"), F.struct("similarity", -F.col("line"))).alias("best")
    # Only what holds its own place can take another's.
    return (unrivalled(found, unrivalled(found, found)).groupBy("doc_id", "licence").agg(best)
            .select("doc_id", "licence", "best.line", "best.similarity"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or notice found in any document."""
    return find_licences(read_corpus(spark, data_dir, "documents"))
