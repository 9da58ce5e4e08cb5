"""Licences of the files in a tree, from their own notices or the nearest licence file above.

Uses DataFrame functions only.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridworks.llm.storage import saved

_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
               "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. ")
#: Notices by SPDX identifier: short statements, the standard headers of source files, and the titles
#: and opening or telling passages of the full licence texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    *[(licence, _GNU_HEADER.format(name=name, version=version)) for licence, name, version in [
        ("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-2.0", "Library General Public License", "2"),
        ("AGPL-3.0", "Affero General Public License", "3")]],
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, "
                 "supplemented by the additional permissions listed below."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
                "contributes to the creation of, or owns Covered Software."),
    ("BSD-2-Clause", _BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"),
    ("BSD-3-Clause", _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                                       "products derived from this software without specific prior written permission."),
    *[(licence, f"you accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License")
      for licence, name in [("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial")]],
]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: Licence files that decide for their directory even if no notice in them is known: not NOTICE files, nor code.
DECISIVE_FILE = r"(?i)(^|/)(licen[cs]es?|copying)([-_.][^/]*)?(?<!\.(py|js|ts|c|h|cc|cpp|java|go|rs|rb|sh|php|json|xml|yml|yaml|css))$"
#: Words that tell a licence from others of nearly the same wording, by the first part of its identifier.
TELLING_WORDS = {"LGPL": {"lesser", "library"}, "AGPL": {"affero"}, "MPL": {"mozilla"}}
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Words of a text searched at once; bounds the memory a long text takes.
BLOCK = 1000
SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_NAME = r"\(*[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?\)*"
SPDX_LINE = rf"{SPDX_TAG}[ \t]*((?!NONE\b|NOASSERTION\b){_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def _declared(rows: DataFrame) -> DataFrame:
    """The first SPDX line of each text; "only" and "or later" are left out, as in the notices' identifiers."""
    licence = F.regexp_replace(F.regexp_extract("text", SPDX_LINE, 1), r"-only\b|-or-later\b|\+", "")
    return rows.filter(F.col("text").contains(SPDX_TAG)).select("path", licence.alias("licence")).filter("licence <> ''")


def _named(licence: str, term: str) -> bool:
    """Whether a notice's term names its licence: part of the identifier, as ``mit`` or the 3 of ``GPL-3.0``, or a telling word."""
    return term in TELLING_WORDS.get(licence.partition("-")[0], ()) or re.search(rf"(^|-){re.escape(term)}(\.0)?(-|$)", licence.lower()) is not None


def scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, path_col: str = "path", text_col: str = "text",
         least: float = 0.8) -> DataFrame:
    """The licence notices in each file: ``path``, ``licence``, ``score``, the best only.

    Every notice is compared with passages of its own length in words, wherever they begin and
    however they are wrapped, by the cosine of their TF-IDF vectors over the notices' terms;
    document frequencies are counted over all files. A passage must also hold those words of the
    notice that name the licence. The best notice is the one that accounts for
    most words (its length times its squared score), then the first listed. An SPDX line comes
    before all notices, with score 1, and may name any licence. Files without an SPDX line or a
    passage scoring ``least`` have no row.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    wordings = [re.findall(TERM, wording.lower()) for _, wording in notices]
    vocabulary = sorted({t for words in wordings for t in words})

    counted = rows.select(F.explode(F.concat(F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, vocabulary))), F.array(F.lit("")))).alias("term"))
    found = {r["term"]: r["count"] for r in counted.groupBy("term").count().collect()}
    total = found.pop("", 0)
    idf = {t: log((1 + total) / (1 + found.get(t, 0))) + 1 for t in vocabulary}

    # A passage that fits holds every naming term, and some of the notice's heaviest terms, without
    # which its cosine stays below ``least``. The rarest such choice tells where to look.
    weights, cues = [], {}
    for notice, ((licence, _), words) in enumerate(zip(notices, wordings)):
        norm = sum((words.count(t) * idf[t]) ** 2 for t in set(words)) ** 0.5
        unit = {t: words.count(t) * idf[t] / norm for t in set(words)}
        names = {t for t in unit if _named(licence, t)}
        weights += [(notice, licence, len(words), len(names), t, w * idf[t], int(t in names)) for t, w in unit.items()]
        heavy, light = [], 1.0
        for t in sorted(unit, key=lambda t: (-unit[t], t)):
            if light < least ** 2 - 1e-9:
                break
            heavy.append(t)
            light -= unit[t] ** 2
        cues.setdefault(len(words), set()).update(min([heavy, *[[t] for t in sorted(names)]], key=lambda c: sum(found.get(t, 0) for t in c)))
    weighted = spark.createDataFrame(weights, "notice int, licence string, width int, names int, term string, weight double, named int")
    scales = F.create_map(*[F.lit(x) for item in sorted(idf.items()) for x in item])

    def passages(width: int) -> Column:
        """Passages of so many words around the cues, each beginning an eighth of its length after the one before."""
        step = max(1, width // 8)
        at = F.filter(F.transform("words", lambda w, i: F.when(w.isin(sorted(cues[width])), i)), lambda i: i.isNotNull())
        begins = F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(
            F.greatest(F.lit(0), F.floor((i - width + step) / step).cast("int")), F.floor(i / step).cast("int")))))
        return F.transform(begins, lambda b: F.struct(F.lit(width).alias("width"), F.sort_array(
            F.filter(F.slice("words", b * step + 1, width), lambda w: w.isin(vocabulary))).alias("terms")))

    every_cue = F.array(*[F.lit(t) for t in sorted(set().union(*cues.values()))])
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / BLOCK).cast("int")),
                         lambda b: F.slice("words", b * BLOCK + 1, BLOCK + max(cues)))
    cued = (rows.select("path", _terms(F.col("text")).alias("words")).filter(F.arrays_overlap("words", every_cue))
            .select("path", F.explode(blocks).alias("words")).filter(F.arrays_overlap("words", every_cue)))
    known = cued.select("path", F.explode(F.concat(*map(passages, sorted(cues)))).alias("passage")).select("path", "passage.*").distinct()
    counts = F.transform(F.array_distinct("terms"), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("terms", lambda x: x == t)).alias("tf")))
    norm = F.sqrt(F.aggregate("counts", F.lit(0.0), lambda s, c: s + F.pow(c["tf"] * scales[c["term"]], F.lit(2))))
    scored = (known.withColumn("counts", counts).select("path", "width", F.xxhash64("terms").alias("passage"), norm.alias("norm"), F.inline("counts"))
              .join(F.broadcast(weighted), ["width", "term"]).groupBy("path", "width", "passage", "norm", "notice", "licence", "names")
              .agg((F.sum(F.col("tf") * F.col("weight")) / F.col("norm")).alias("score"), F.sum("named").alias("named")))
    fitting = scored.filter((F.col("score") >= least) & (F.col("named") == F.col("names"))).select(
        "path", "licence", "score", F.round(F.pow("score", F.lit(2)) * F.col("width"), 6).alias("words"), "notice")
    declared = _declared(rows).select("path", "licence", F.lit(1.0).alias("score"), F.lit(float("inf")).alias("words"), F.lit(0).alias("notice"))
    best = F.max_by(F.struct("licence", "score"), F.struct("words", -F.col("notice"), "licence"))
    return fitting.union(declared).groupBy("path").agg(best.alias("best")).select("path", "best.*")


def resolve(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, path_col: str = "path", text_col: str = "text",
            least: float = 0.8, keep: tuple[str, ...] = ()) -> DataFrame:
    """The licence of every file: its own notice, else that of the nearest directory above with a licence file.

    Returns one row per input row: ``path``, ``licence``, ``score``, ``basis`` (``own``,
    ``inherited`` or ``none``) and ``licence_path``, the file it was read from. A null path has
    no directory; null and empty texts have no notice. Of several licence files in a
    directory the one scoring best counts, then the first by name. If the nearest holds no known
    notice, the licence is unknown, whatever the directories above say: the basis is ``none``
    and ``licence_path`` names that file. The columns named in ``keep`` are returned as well, last.
    """
    own = saved(scan(files, notices, path_col, text_col, least), "notices")
    parent = lambda column: F.regexp_replace(column, r"/?[^/]*$", "")
    holders = files.select(F.col(path_col).alias("path")).filter(F.col("path").rlike(LICENCE_FILE)).distinct().join(own, "path", "left").filter(
        F.col("licence").isNotNull() | F.col("path").rlike(DECISIVE_FILE))
    granted = holders.groupBy(parent(F.col("path")).alias("above")).agg(F.min_by(
        F.struct("licence", "score", F.col("path").alias("licence_path")), F.struct(-F.coalesce("score", F.lit(0.0)), "path")).alias("granted"))

    kept = F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    paths = files.select(F.col(path_col).alias("path"), kept).withColumn("directory", parent(F.col("path")))
    steps = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    inherited = (paths.select("directory").distinct().na.drop().select("directory", F.explode(F.array_distinct(above)).alias("above"))
                 .join(granted, "above").groupBy("directory").agg(F.max_by("granted", F.length("above")).alias("granted")))
    basis = F.when(F.col("own.licence").isNotNull(), "own").when(F.col("granted.licence").isNotNull(), "inherited").otherwise("none")
    return paths.join(own.select("path", F.struct("licence", "score", F.col("path").alias("licence_path")).alias("own")), "path", "left").join(
        inherited, "directory", "left").select("path", F.coalesce("own", "granted").alias("found"), basis.alias("basis"), "kept").select(
        "path", "found.licence", "found.score", "basis", "found.licence_path", *[F.col("kept")[c].alias(c) for c in keep])
