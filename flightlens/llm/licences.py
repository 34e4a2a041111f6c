"""Licences of files: recognised from headers and licence files, and inherited down the folders.

A file's leading comment, a licence file as a whole, and paragraphs and lines that speak of licences are
compared with the wordings of known licences by the cosine of their TF-IDF vectors. They are read without
comment marks and line breaks, so a wrapped notice counts as one. An SPDX identifier is taken at
its word, with all of its expression. A file without a licence of its own takes that of the nearest folder
above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored

_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    "Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: "
)
#: Licences with the texts, notices and short mentions that they are known by.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", _TWO_CLAUSES + _DISCLAIMER),
    ("BSD-2-Clause", _TWO_CLAUSES),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", _TWO_CLAUSES + _THIRD_CLAUSE + _DISCLAIMER),
    ("BSD-3-Clause", _TWO_CLAUSES + _THIRD_CLAUSE),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "Released under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-2.0", "Eclipse Public License Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License"),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: The GNU licences' names, versions and dates.
_GNU = [
    ("GPL", "General", "2", "June 1991"), ("GPL", "General", "3", "29 June 2007"), ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"), ("AGPL", "Affero General", "3", "19 November 2007"),
]
for _short, _kind, _n, _date in _GNU:
    WORDINGS += [
        (f"{_short}-{float(_n)}", wording.format(name=f"GNU {_kind} Public License", n=_n, date=_date))
        for wording in (
            "This work is licensed under the {name}, version {n}",
            "{name} Version {n}",
            "{name} Version {n}, {date}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            "Software Foundation, either version {n} of the License, or (at your option) any later version.",
        )
    ]
#: The Creative Commons licences by what they ask for.
_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _kind in _CREATIVE.items():
    for _n in ("3.0", "4.0"):
        WORDINGS += [
            (f"CC-{_short}-{_n}", f"Licensed under CC {_short} {_n}"),
            (f"CC-{_short}-{_n}", f"Licensed under a Creative Commons {_kind} {_n} International License"),
            (f"CC-{_short}-{_n}", f"Creative Commons {_kind} {_n} International Public License"),
        ]
WORDINGS += [(licence, f"License: {licence}") for licence in dict(WORDINGS)]

ALIKE = 0.75
_SPEAKS = r"(?i)licen[sc]e|copyright|redistribution|permission|public domain|spdx"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
#: Comment marks around a line, and lines that only name the owner.
_COMMENTED = re.compile(r"[ \t]*(?:/\*|\*|//|#|;|%|--|<!--|\"\"\")")
_MARKS = re.compile(r"(?m)^[ \t\r/*#;%<>!-]+|[ \t\r*/>-]+$")
_OWNER = re.compile(r"(?mi)^(copyright|\(c\)|©)(?!.*licen[sc]e).*$")
_WORD = re.compile(r"[^\W_]+(?:[.-]+[^\W_]+)*")
_SPEAKING = re.compile(_SPEAKS)
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() -]*[\w.+)])")
_GNU_SUFFIX = re.compile(r"(?<=\d)(-only|-or-later|\+)")


def words_of(passage: str) -> Counter[str]:
    """The words of a passage, with the v of version numbers left out."""
    return Counter(re.sub(r"^v(?=\d)", "", word) for word in _WORD.findall(passage.lower()))


def passages(text: str, whole: bool) -> set[str]:
    """What may state a licence in a text: its leading comment, paragraphs and lines that speak of licences, and with ``whole`` all of it."""
    lines = text.split("\n")
    leading = next((i for i, line in enumerate(lines) if not _COMMENTED.match(line)), len(lines))
    bare = lambda part: _OWNER.sub("", _MARKS.sub("", part))
    found = {bare("\n".join(lines[:leading]))} | ({bare(text)} if whole else set())
    paragraphs = re.split(r"\n{2,}", bare(text))
    found.update(part for part in paragraphs + lines if _SPEAKING.search(part))
    return {" ".join(part.split()) for part in found} - {""}


class Recogniser:
    """Compares passages with the known wordings; words outside these weigh as much as the rarest inside."""

    def __init__(self, held: Mapping[str, int], n_passages: int) -> None:
        """``held`` says how many of the corpus' passages have each word of a wording."""
        templates = [(licence, words_of(wording)) for licence, wording in WORDINGS]
        among = Counter(word for _, words in templates for word in words)
        total = n_passages + len(templates) + 1
        self._weights = {word: math.log(total / (n + held.get(word, 0))) + 0.1 for word, n in among.items()}
        self._rare = math.log(total) + 0.1
        self._found: dict[str, tuple[float, str]] = {}
        self._templates: dict[str, list[tuple[int, float]]] = {}
        self._licences = [licence for licence, _ in templates]
        for number, (_, words) in enumerate(templates):
            for word, weight in self._unit(words).items():
                self._templates.setdefault(word, []).append((number, weight))

    def _unit(self, words: Counter[str]) -> dict[str, float]:
        weighed = {word: n * self._weights.get(word, self._rare) for word, n in words.items()}
        norm = math.sqrt(sum(weight * weight for weight in weighed.values()))
        return {word: weight / norm for word, weight in weighed.items()}

    def best(self, passage: str) -> tuple[float, str]:
        """The cosine to the wording most alike, and its licence."""
        if passage not in self._found:
            if len(self._found) > 1 << 14:
                self._found.clear()
            scores: Counter[int] = Counter()
            for word, weight in self._unit(words_of(passage)).items():
                for number, other in self._templates.get(word, ()):
                    scores[number] += weight * other
            self._found[passage] = max(((round(score, 6), self._licences[number]) for number, score in scores.items()), default=(0.0, ""))
        return self._found[passage]

    def licence(self, text: str, whole: bool) -> tuple[str | None, float | None]:
        if declared := _IDENTIFIER.search(text):
            return _GNU_SUFFIX.sub("", declared[1]).strip(), 1.0
        score, licence = max(map(self.best, passages(text, whole)), default=(0.0, ""))
        return (licence, score) if score >= ALIKE else (None, None)


def _own_licences(files: DataFrame) -> DataFrame:
    """``own_key``, ``own`` and ``score`` of the files (key, text, whole) that state a licence."""
    vocabulary = frozenset(word for _, wording in WORDINGS for word in words_of(wording))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text, whole in zip(batch.column("text").to_pylist(), batch.column("whole").to_pylist()):
                for passage in passages(text, whole):
                    held.update(vocabulary.intersection(words_of(passage)))
                    held[""] += 1  # the number of passages
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    counts = files.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    held = dict(counts.collect())  # at most one row per word of the wordings
    n_passages = held.pop("", 0)

    def recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recogniser = Recogniser(held, n_passages)
        for batch in batches:
            found = [recogniser.licence(text, whole) for text, whole in zip(batch.column("text").to_pylist(), batch.column("whole").to_pylist())]
            own, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), own, scores], ["own_key", "own", "score"]).filter(own.is_valid())

    kind = files.schema["key"].dataType.simpleString()
    return stored(files.mapInArrow(recognise, f"own_key {kind}, own string, score double"), "licences")


def scan_licences(files: DataFrame, key: str, path: str = "path", text: str = "text") -> DataFrame:
    """``key``, ``path``, ``licence``, ``score`` and ``inherited_from`` of every file.

    ``licence`` is the file's SPDX expression or the known licence that a part of it is most like, else that of
    the nearest folder at or above it with a recognised licence file; ``inherited_from`` names that folder (empty for the top).
    Of several licence files in a folder the first by path counts. Files without either, and null
    texts outside a licensed folder, have a null licence. Keys are meant to be unique, rows that repeat one are
    repeated for each other's licence; null keys and null paths inherit at most.
    """
    rows = files.select(files[key].alias("key"), files[path].alias("path"), files[text].alias("text"))
    whole = F.coalesce(F.rlike("path", F.lit(_LICENCE_FILE)), F.lit(False))
    own = _own_licences(rows.where("text IS NOT NULL").where(whole | F.rlike("text", F.lit(_SPEAKS))).select("key", "text", whole.alias("whole")))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licensed = rows.select("key", "path").join(own, F.col("key") == F.col("own_key"), "left").withColumn("folder", folder)
    folders = (
        licensed.where(F.rlike("path", F.lit(_LICENCE_FILE)) & F.col("own").isNotNull())
        .groupBy("folder")
        .agg(F.min(F.struct("path", "own")).alias("first"))
        .select(F.col("folder").alias("above"), F.col("first.own").alias("inherited"))
    )
    # Every folder with files meets the folders above it once, however many files it holds.
    parts = F.split("folder", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (
        licensed.where("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(folders, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
    )
    return licensed.join(nearest, "folder", "left").select(
        F.col("key").alias(key),
        F.col("path").alias(path),
        F.coalesce("own", "nearest.inherited").alias("licence"),
        "score",
        F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
