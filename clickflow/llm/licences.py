"""Licences of files, from their own text or from the directory they lie in.

Every line and every sentence of a file, also one wrapped over several lines, is compared
with the notices of known licences by the cosine of their TF-IDF vectors.  Words outside
all notices count as the rarest ones, so a line or sentence must consist of a notice, not
merely mention it, and it must hold all numbers of the notice, so another version of a
licence is not taken for it.  The closest notice at ``THRESHOLD`` or above names the
file's licence.

A file without a notice inherits: the licence files of its directory count, else those
of the directory above, and so on.  Ancestors are looked up for distinct directories only,
and files are then joined by their directory.

Defined results: a null or empty text has no notice and a null path no directory, so both
may end without a licence (null).  Of several licence files in a directory, or equally close
notices, the best score and then the first name counts.  Repeated rows get equal results, and
other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

THRESHOLD = 0.7

#: What notices call a licence, by SPDX identifier.
TITLES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "GPL-1.0-or-later": ["the GNU General Public License", "the GNU GPL", "the GPL"],  # without a version, any may be chosen
    "GPL-2.0-only": ["the GNU General Public License v2.0", "the GNU General Public License, version 2", "the GNU GPL v2", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License v3.0", "the GNU General Public License, version 3", "the GNU GPL v3", "the GPLv3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License v2.1", "the LGPL v2.1", "the LGPLv2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the LGPL v3", "the LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the AGPL v3", "the AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0"],
}
WORDINGS = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "This project is licensed under {}",
            "This software is released under {}", "Distributed under the terms of {}"]

#: Licences of the GNU family by their names in notices, with the versions whose notices may allow later ones.
_GNU = {"GPL": ("GNU General Public License", ["2.0", "3.0"]), "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
        "AGPL": ("GNU Affero General Public License", ["3.0"])}
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} "
               "as published by the Free Software Foundation, {}version {} of the License{}")

#: Other notices, as they stand in licence files.
_OPENINGS = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"],
    "MIT": ["MIT License", "The MIT License (MIT)", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "GPL-2.0-only": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License Version 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}


def _usual_notices() -> dict[str, list[str]]:
    found = {name: [w.format(t) for t in titles for w in WORDINGS] + _OPENINGS.get(name, []) for name, titles in TITLES.items()}
    for short, (title, versions) in _GNU.items():
        for v in versions:
            number = v.removesuffix(".0")
            found[f"{short}-{v}-only"].append(_GNU_HEADER.format(title, "", number, ""))
            found[f"{short}-{v}-or-later"] = [_GNU_HEADER.format(title, "either ", number, ", or (at your option) any later version"),
                                              *(w.format(f"the {title}, version {number} or later") for w in WORDINGS)]
    for name, notices in found.items():
        notices.append(f"SPDX-License-Identifier: {name}")
    return found


#: Short notices by SPDX identifier, as they stand in file headers and licence files.
NOTICES = _usual_notices()

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-_.].*)?$"
_WORD = re.compile(r"[a-z]+|[0-9]+")
#: Words that are common in other texts too ("mit" in German ones); they alone make no notice.
_COMMON = frozenset("""a and any are as at be by can charge either except file forms free general in is it january june later mit not obtaining of only
    option or permitted person program project published public source terms that the this to under use v version with without work you your""".split())
#: Ends of sentences, lines without words, dashes, and commas before a grant.
_BREAK = re.compile(r"[.!?](?=\s)|\n[^a-z0-9\n]*(?=\n)|\s[-\u2013\u2014|]+\s|,(?=\s+(?:licensed|released|distributed)\s)")


class Notices:
    """TF-IDF vectors of the notices, by word."""

    def __init__(self, notices: dict[str, list[str]]):
        bags = [(name, Counter(_WORD.findall(text.lower()))) for name, texts in notices.items() for text in texts]
        seen = Counter(w for _, bag in bags for w in bag)
        self.weight = {w: math.log((1 + len(bags)) / (1 + n)) + 1 for w, n in seen.items()}
        self.rarest = math.log(1 + len(bags)) + 1
        self.names, self.by_word = [name for name, _ in bags], {}
        self.numbers = [{w for w in bag if w.isdigit()} for _, bag in bags]
        for i, (_, bag) in enumerate(bags):
            norm = math.sqrt(sum((n * self.weight[w]) ** 2 for w, n in bag.items()))
            for w, n in bag.items():
                self.by_word.setdefault(w, []).append((i, n * self.weight[w] / norm))
        self.telling = {w for w in seen if w not in _COMMON and not w.isdigit()}
        self.any_telling = re.compile(rf"(?<![a-z])(?:{'|'.join(sorted(self.telling))})(?![a-z])" if self.telling else "(?!)")

    def closest(self, text: str | None) -> tuple[str | None, float]:
        """The licence whose notice is closest to a line or sentence of the text, and the cosine; (None, 0) if none is close."""
        text = (text or "").lower().replace("licence", "license")
        if not self.any_telling.search(text):
            return None, 0.0
        best = (0.0, "")
        for part in dict.fromkeys(text.splitlines() + _BREAK.split(text)):
            if self.any_telling.search(part):
                best = min(best, self._score(part), key=lambda x: (-round(x[0], 9), x[1]))
        return (best[1], best[0]) if best[0] >= THRESHOLD else (None, 0.0)

    def _score(self, part: str) -> tuple[float, str]:
        bag = Counter(_WORD.findall(part))
        known = [w for w in bag if w in self.weight]
        if 2 * len(known) < len(bag):
            return 0.0, ""  # fewer than half of the words known: the cosine is below any useful threshold
        norm = math.sqrt(sum((n * self.weight.get(w, self.rarest)) ** 2 for w, n in bag.items()))
        scores, told = Counter(), set()
        for w in known:
            for i, share in self.by_word[w]:
                scores[i] += bag[w] * self.weight[w] / norm * share
                if w in self.telling:
                    told.add(i)
        return min(((s, self.names[i]) for i, s in scores.items() if i in told and self.numbers[i] <= bag.keys()),
                   key=lambda x: (-round(x[0], 9), x[1]), default=(0.0, ""))


def own_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """(path, licence, score) from each file's own text."""
    def run(batches):
        known = Notices(notices)
        for batch in batches:
            found = [known.closest(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["path", "licence", "score"])

    return files.select(F.col("path").cast("string"), F.col("text").cast("string")).mapInArrow(run, "path string, licence string, score double")


def file_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Per row of ``files`` (path, text): path, licence, and source: ``own``, ``inherited`` or null."""
    slash = F.length("path") - F.coalesce(F.length(F.substring_index("path", "/", -1)), F.lit(0))
    directory = F.when(slash > 0, F.substring("path", F.lit(1), slash - 1)).when(F.col("path").isNotNull(), "")
    own = stored(own_licences(files, notices).withColumn("directory", directory), "licences")  # read three times below
    granted = (own.where(F.col("licence").isNotNull() & F.substring_index("path", "/", -1).rlike(LICENCE_FILE))
               .groupBy("directory").agg(F.min(F.struct(-F.col("score"), "licence"))["licence"].alias("granted"))
               .withColumnRenamed("directory", "ancestor"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("ancestor")))
    inherited = (own.select("directory").where("directory is not null").distinct().select("directory", F.inline(above))
                 .join(granted, "ancestor").groupBy("directory").agg(F.max_by("granted", "depth").alias("inherited")))
    return own.join(inherited, "directory", "left").select(
        "path", F.coalesce("licence", "inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("source"))
