"""Licences of files, by their own headers or by the directories they lie in.

Each line of a file, each licence file as a whole, and each passage that opens
like a notice is compared with the notices below by the cosine of their TF-IDF
vectors. A passage has as many words as the notice, however its lines are wrapped
and marked as comments. SPDX tags are taken as they stand. A file without a
notice of its own takes the licence of the nearest directory above it that has a
licence file.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscore.llm.scratch import Scratch

GNU_HEADER = """This {kind} is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express
or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness
for a particular purpose are disclaimed."""
GNU = [
    ("GPL-2.0", "program", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "Affero General Public License", "3", "19 November 2007"),
]
# Notices, headers, grants and title lines of common licences, with their SPDX
# identifiers. Copies of the long licences are told by their titles.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in CC_NAMES],
    *[(f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International License") for short, name in CC_NAMES.items()],
    *[(licence, f"This work is licensed under the GNU {name}, version {version}.") for licence, _, name, version, _ in GNU],
    *[(licence, f"GNU {name} Version {version}, {date}") for licence, _, name, version, date in GNU],
    *[(licence, GNU_HEADER.format(kind=kind, name=name, version=version)) for licence, kind, name, version, _ in GNU],
]
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
# Lines are compared with notices of at most so many words; longer ones are wrapped.
LINE_WORDS = 20
# Words that a passage must share with the beginning of a notice.
OPENING_WORDS = 2
GAP = r"[^\p{L}\p{N}]+"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.\w+)?$"
MIN_SIMILARITY = 0.8


def _words(text: Column) -> Column:
    """Words of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), GAP), "")


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def notice_terms(files: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """(term, weights): how much each term of a notice weighs in a file, and in each notice of unit length.

    The rarer a term is among all files, the more it weighs. The table has as
    many rows as the notices have words.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(i, term) for i, (_, text) in enumerate(notices) for term in sorted({*_plain_words(text)})], "notice int, term string")
    words = F.broadcast(known.select("term").distinct())
    seen = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(words, "term").groupBy("term").agg(F.count("*").alias("files"))
    total = files.select(F.count("*").alias("total"))
    rarity = F.log((F.col("total") + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1
    weighed = known.join(seen, "term", "left").join(F.broadcast(total)).withColumn("weight", rarity)
    unit = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    rows = weighed.join(unit, "notice").groupBy("term", "weight", "total")
    return rows.agg(*[F.coalesce(F.max(F.when(F.col("notice") == i, F.col("weight") / F.col("length"))), F.lit(0.0)).alias(f"n{i}") for i in range(len(notices))])


def passages(files: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """(file, part, terms) of every run of words that opens like a notice and is as long."""
    leads = sorted({(" ".join(words[:OPENING_WORDS]), len(words)) for words in (_plain_words(text) for _, text in notices)})
    openings = sorted({opening for opening, _ in leads})
    some = files.where(F.lower("text").rlike("|".join(opening.replace(" ", GAP) for opening in openings)))
    words = some.select("file", _words(F.col("text")).alias("words"))
    pairs = F.zip_with(F.col("words"), F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    places = F.transform(pairs, lambda pair, i: F.when(pair.isin(openings), F.struct(pair.alias("opening"), (i + 1).alias("place"))))
    found = words.select("file", "words", F.array_compact(places).alias("places"))
    lengths = F.create_map(*[x for o in openings for x in (F.lit(o), F.array(*[F.lit(n) for opening, n in leads if opening == o]))])
    runs = F.flatten(F.transform("places", lambda p: F.transform(lengths[p["opening"]], lambda n: F.array_distinct(F.slice("words", p["place"], n)))))
    return found.select("file", F.posexplode(runs).alias("part", "terms"))


def alike(parts: DataFrame, terms: DataFrame, notices: list[tuple[str, str]], longest: float, least: float) -> DataFrame:
    """(file, licence, similarity) of parts of files that are like a notice of at most `longest` words.

    Words that no notice has weigh the most, so a part can only be alike if a
    share least ** 2 of its terms are known. Few parts are left to compare.
    """
    texts = [_plain_words(text) for _, text in notices]
    notices = {i: name for i, (name, _) in enumerate(notices) if len(texts[i]) <= longest}
    vocabulary = sorted({word for i in notices for word in texts[i]})
    known = F.size(F.filter("terms", lambda term: term.isin(vocabulary)))
    parts = parts.where((F.size("terms") > 0) & (known >= (least**2 - 1e-9) * F.size("terms")))
    terms = terms.where(F.greatest(*[F.col(f"n{i}") for i in notices], F.lit(0.0)) > 0)
    found = parts.select("file", "part", F.size("terms").alias("size"), F.explode("terms").alias("term")).join(F.broadcast(terms), "term")
    sums = [F.sum(F.col("weight") * F.col(f"n{i}")).alias(f"n{i}") for i in notices]
    scored = found.groupBy("file", "part", "size").agg(F.count("*").alias("known"), F.sum(F.col("weight") ** 2).alias("square"), F.max("total").alias("total"), *sums)
    # A word that no notice has counts as one that no other file has.
    length = F.sqrt(F.col("square") + (F.col("size") - F.col("known")) * (F.log((F.col("total") + 1) / 2) + 1) ** 2)
    best = F.array_max(F.array(*[F.struct((F.col(f"n{i}") / length).alias("similarity"), F.lit(name).alias("licence")) for i, name in notices.items()]))
    return scored.select("file", best.alias("best")).where(F.col("best.similarity") >= least).select("file", "best.licence", "best.similarity")


def own_licences(files: DataFrame, terms: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """(file, licence, similarity) of files with a tag, or a line or passage like a notice."""
    lines = F.split("text", "\n")
    parts = F.when(F.col("path").rlike(LICENCE_FILE), F.array_union(F.array("text"), lines)).otherwise(lines)
    lines = files.select("file", F.posexplode(parts).alias("part", "text")).select("file", "part", F.array_distinct(_words(F.col("text"))).alias("terms"))
    tags = files.select("file", F.regexp_extract("text", SPDX_TAG, 1).alias("licence"), F.lit(2.0).alias("similarity")).where("licence <> ''")
    rows = alike(lines, terms, notices, LINE_WORDS, least).union(alike(passages(files, notices), terms, notices, math.inf, least)).union(tags)
    best = F.max(F.struct("similarity", "licence")).alias("best")
    return rows.groupBy("file").agg(best).select("file", "best.licence", F.least("best.similarity", F.lit(1.0)).alias("similarity"))


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = MIN_SIMILARITY) -> DataFrame:
    """The licence of every file of (doc_id, path, text).

    Returns doc_id, path, licence, similarity (of its own notice) and
    licensed_by (the path of the directory whose licence file it follows), a row
    for each row of files; all three are null where nothing applies. Whole texts
    are scanned. Null and empty texts have no notice; a null path has no
    directory. Of several licence files in a directory the most similar counts.
    """
    scratch = Scratch(files.sparkSession)
    files = files.select("doc_id", "path", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "path").alias("file"))
    own = scratch.keep(own_licences(files, scratch.keep(notice_terms(files, notices)), notices, least))

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    placed = scratch.keep(files.select("doc_id", "path", "file", directory.alias("directory")))
    marked = placed.join(own.hint("shuffle_hash"), "file", "left").drop("file")
    best = F.max(F.struct("similarity", "licence"))["licence"].alias("given")
    given = own.join(placed.where(F.col("path").rlike(LICENCE_FILE)), "file").groupBy(F.col("directory").alias("above")).agg(best)

    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = placed.where("directory IS NOT NULL").select("directory").distinct()
    near = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(given, "above")
    nearest = near.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest"))
    inherited = marked.join(nearest, "directory", "left").withColumn("follows", F.col("licence").isNull())
    return inherited.select(
        "doc_id",
        "path",
        F.coalesce("licence", "nearest.given").alias("licence"),
        "similarity",
        F.when(F.col("follows"), F.col("nearest.above")).alias("licensed_by"),
    )
