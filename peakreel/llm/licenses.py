"""Find license notices in documents by conditional compression.

Each candidate block is compressed plainly and with every notice that may stand there as a raw dictionary: a
text that repeats a notice compresses to almost nothing once the compressor has seen it. Notices are ranked by the
bytes they save, and the first one whose exact wording the block holds, but for a few words, is the one found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import read


class Notice(NamedTuple):
    license: str
    text: str
    names: str  # the words that tell this license from its relatives and must all be there; the first one finds it


GNU_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "version {} as published by the Free Software Foundation.")
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
CREATIVE_COMMONS_3 = "This work is licensed under a Creative Commons {} 3.0 Unported License."

# Customary notices of public licenses, by SPDX identifier, and the reservation of all rights, which has none.
NOTICES = (
    Notice("All-Rights-Reserved", "All rights reserved.", "reserved all rights"),
    Notice("MIT", "Released under the MIT License.", "mit"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction", "restriction free charge"),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.", "fee granted"),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    # Dual licenses name the second one without repeating how it is granted.
    Notice("MIT", "or the MIT License", "mit or license"),
    Notice("MIT", "or MIT license", "mit or license"),
    Notice("Apache-2.0", "or the Apache License, Version 2.0", "apache or 2.0"),
    Notice("Apache-2.0", "Licensed under either of Apache License, Version 2.0", "apache 2.0"),
    Notice("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu general 2"),
    Notice("GPL-2.0", "Licensed under the GNU General Public License, version 2.", "gnu general 2"),
    Notice("GPL-2.0-only", GNU_ONLY.format("2"), "gnu general 2 published"),
    Notice("GPL-3.0-only", GNU_ONLY.format("3"), "gnu general 3 published"),
    Notice("GPL-2.0-or-later", GNU_HEADER.format("program", "General Public License", "2"), "gnu general 2 later"),
    Notice("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general 3"),
    Notice("GPL-3.0", "Licensed under the GNU General Public License, version 3.", "gnu general 3"),
    Notice("GPL-3.0-or-later", GNU_HEADER.format("program", "General Public License", "3"), "gnu general 3 later"),
    Notice("LGPL-2.1-or-later", GNU_HEADER.format("library", "Lesser General Public License", "2.1"), "gnu lesser 2.1 later"),
    Notice("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser 3"),
    Notice("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3.", "gnu lesser 3"),
    Notice("LGPL-3.0-or-later", GNU_HEADER.format("library", "Lesser General Public License", "3"), "gnu lesser 3 later"),
    Notice("AGPL-3.0-or-later", GNU_HEADER.format("program", "Affero General Public License", "3"), "gnu affero 3 later"),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    Notice("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
           "2.0", "eclipse 2.0"),
    Notice("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", "boost 1.0"),
    # All BSD licenses open alike; the third clause tells them apart.
    Notice("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", "redistribution binary"),
    Notice("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
           "products derived from this software without specific prior written permission.", "endorse promote"),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered public domain"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4.0"),
    Notice("CC-BY-4.0", CREATIVE_COMMONS.format("Attribution"), "creative attribution 4.0"),
    Notice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "cc by-sa 4.0"),
    Notice("CC-BY-SA-4.0", CREATIVE_COMMONS.format("Attribution-ShareAlike"), "creative attribution-sharealike 4.0"),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc by-nc 4.0"),
    Notice("CC-BY-NC-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial"), "creative attribution-noncommercial 4.0"),
    Notice("CC-BY-3.0", "Licensed under CC BY 3.0.", "cc by 3.0"),
    Notice("CC-BY-3.0", CREATIVE_COMMONS_3.format("Attribution"), "creative attribution 3.0"),
    Notice("CC-BY-SA-3.0", CREATIVE_COMMONS_3.format("Attribution-ShareAlike"), "creative attribution-sharealike 3.0"),
    *(Notice(spdx, f"SPDX-License-Identifier: {spdx}", spdx.lower()) for spdx in (
        "MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
        "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later",
        "MPL-2.0", "EPL-2.0", "BSL-1.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
        "CC-BY-NC-4.0")),
)
TELLING = frozenset("lesser library affero sa nc nd sharealike noncommercial noderivatives share non".split())  # added, these make another license
MAX_DIFFERENCE = 0.2
MARKS = ".,;:()\"'*/#<>!-+|%=_~`[]{}\\"
COMMENT_WORD = re.compile(r"\s*(?:dnl|rem|c)\s", re.IGNORECASE)  # comment marks of m4, batch files and Fortran
SPDX_TAG = "spdx-license-identifier"


def words(text: str) -> list[str]:
    """The words of a text without case and punctuation; each license of an SPDX expression gets the tag before it.

    What holds no letter or digit, such as the marks of a comment, becomes an empty word.
    """
    have: list[str] = []
    for word in text.split():
        tagged = word in ("OR", "AND") and have[-2:-1] == [SPDX_TAG]
        have.append(SPDX_TAG if tagged else word.strip(MARKS).lower())
    return have


def hints(notices: tuple[Notice, ...]) -> str:
    """A pattern that every text with one of the notices matches: for each notice, a word that can't be missing."""
    needed = set()
    for notice in notices:
        want = words(notice.text)
        certain = notice.names.split() if int(MAX_DIFFERENCE * len(want)) else want
        needed.add(max("-".join(certain).split("-"), key=len))  # a hyphenated word may be broken over two lines
    return rf"(?i)({'|'.join(re.escape(word) for word in sorted(needed))})"


class Found(NamedTuple):
    license: str
    saving: float  # share of the block's compressed size that the notice saves
    missing: int
    added: int
    start: int  # the passage: the words that hold the notice
    end: int
    saved: int  # the same saving in bytes


def align(want: list[str], names: set[str], have: list[str], most: int) -> tuple[int, int, int, int] | None:
    """Where ``have`` holds ``want`` with the fewest words missing and added, all names kept: missing, added, start, end.

    None if over ``most`` words differ.
    """
    if len(set(want).difference(have)) > most:
        return None
    # One row per word of the notice: differences, missing words and start of the best passage up to each word of the text.
    row = [(0, 0, j) for j in range(len(have) + 1)]
    for i, word in enumerate(want, 1):
        price = most + 1 if word in names else 1
        above, row = row, [(row[0][0] + price, row[0][1] + 1, 0)]
        for j, other in enumerate(have):
            cost, missing, start = above[j + 1]
            best = (cost + price, missing + 1, start)
            if i < len(want):
                cost, missing, start = row[j]
                best = min(best, (cost + (most + 1 if other in TELLING else 1), missing, start))
            if word == other:
                best = min(best, above[j])
            row.append(best)
    end = min(range(len(row)), key=row.__getitem__)
    cost, missing, start = row[end]
    return (missing, cost - missing, start, end) if cost <= most else None


class Scanner:
    """Compressors for a set of notices, built once per task.

    A notice can only stand where its first name does. The block to compress is the text around that word, as long as
    the notice and the words that may differ.
    """

    def __init__(self, notices: tuple[Notice, ...]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.places = defaultdict(list)
        for notice in notices:
            want, names = words(notice.text), notice.names.split()
            compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
                " ".join(want).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            self.places[names[0]] += [(notice.license, want, set(names), compressor, i) for i, w in enumerate(want) if w == names[0]]

    def find(self, have: list[str]) -> Iterator[Found]:
        """The winner at every place where a notice may stand; passages may overlap."""
        for at, word in enumerate(have):
            ranked = []
            for license, want, names, compressor, offset in self.places.get(word, ()):
                most = int(MAX_DIFFERENCE * len(want))
                a = max(0, at - offset - most)
                block = have[a:at - offset + len(want) + most]
                body = " ".join(block).encode()
                alone = len(self.plain.compress(body))
                ranked.append((alone - len(compressor.compress(body)), alone, license, want, names, most, a, block))
            for saved, alone, license, want, names, most, a, block in sorted(ranked, key=lambda r: -r[0]):
                if place := align(want, names, block, most):
                    missing, added, start, end = place
                    yield Found(license, saved / alone, missing, added, a + start, a + end, saved)
                    break

    def notices(self, have: list[str]) -> list[Found]:
        """All notices in the words of a text, in order; where passages overlap, the one with the largest saving."""
        taken, best = bytearray(len(have)), []
        for found in sorted(self.find(have), key=lambda f: (-f.saved, f.missing + f.added, f.start)):
            if not any(taken[found.start:found.end]):
                taken[found.start:found.end] = b"\1" * (found.end - found.start)
                best.append(found)
        best.sort(key=lambda f: f.start)
        for i, found in enumerate(best[1:], 1):  # a third clause makes the opening before it that of its license
            if found.license == "BSD-3-Clause" and best[i - 1].license == "BSD-2-Clause":
                best[i - 1] = best[i - 1]._replace(license=found.license)
        return best


def passages(scanner: Scanner, text: str) -> Iterator[tuple[int, str, float, int, int, str]]:
    """First line, license, saving, words missing and added, and passage of each notice in a text.

    Notices may be wrapped over lines, also inside comments and after a hyphen: lines are read on, without comment marks.
    """
    have, found, lines = [], [], []
    for number, line in enumerate(text.split("\n")):
        if mark := COMMENT_WORD.match(line):
            line = line[mark.end():]
        for word, written in zip(words(line), line.split(), strict=True):
            if not word:
                continue
            if lines and lines[-1] < number and found[-1][-2:-1].isalnum() and found[-1][-1] == "-":
                have[-1] += f"-{word}"
                found[-1] += written
            else:
                have.append(word)
                found.append(written)
                lines.append(number)
    for f in scanner.notices(have):
        yield lines[f.start], f.license, f.saving, f.missing, f.added, " ".join(found[f.start:f.end])


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``line``, ``license``, ``saving``, ``words_missing``, ``words_added``, ``block``.

    Null and empty texts find nothing, and repeated documents are reported as often as they occur. The opening that all
    BSD licenses share counts as BSD-2-Clause unless the clause against endorsement follows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            rows = [(i, *found) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for found in passages(scanner, text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], NAMES)

    return docs.select("doc_id", "text").where(F.col("text").rlike(hints(notices))).mapInArrow(
        run, "doc_id long, line int, license string, saving double, words_missing int, words_added int, block string")


NAMES = ["doc_id", "line", "license", "saving", "words_missing", "words_added", "block"]
TYPES = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all of ``documents``."""
    return scan(read(spark, root, "documents"))
