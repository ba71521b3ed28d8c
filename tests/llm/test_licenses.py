"""License notices inside prose; all texts are made up for the test."""

from __future__ import annotations

import textwrap

from peakreel.llm.licenses import NOTICES, Notice, scan

PROSE = "The river bends twice before it meets the old mill and nobody knows why."


def found(spark, texts: list[str]) -> list[set[str]]:
    """The licenses found in each text."""
    got = [set() for _ in texts]
    for r in scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
    return got


def test_notices_are_told_apart(spark):
    texts = [
        f"{PROSE}\nReleased under the MIT License.\n{PROSE}",
        f"{PROSE} This work is licensed under the GNU General Public License, version 2. {PROSE}",
        "This work is licensed under the\tGNU General Public License, version 3",
        "licensed under cc by-nc 4.0", "Licensed under CC BY 4.0.",
        "A fishing license costs ten coins here and the warranty is void.", PROSE, None, "",
        "licensed under the Apache License, Version 2.0. " * 2 + PROSE]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license) for r in scan(docs).collect()}
    assert got == {(0, "MIT"), (1, "GPL-2.0"), (2, "GPL-3.0"), (3, "CC-BY-NC-4.0"), (4, "CC-BY-4.0"), (9, "Apache-2.0")}
    assert scan(docs.limit(0)).count() == 0


def test_each_kind_of_notice_in_its_customary_wording(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "Copyright (c) 2019 Example Mill. All rights reserved.": {"All-Rights-Reserved"},
        gnu.format("program", "General Public License", "2"): {"GPL-2.0-or-later"},
        gnu.format("program", "General Public License", "3"): {"GPL-3.0-or-later"},
        gnu.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1-or-later"},
        gnu.format("program", "Affero General Public License", "3"): {"AGPL-3.0-or-later"},
        "Licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "SPDX-License-Identifier: BSD-2-Clause": {"BSD-2-Clause"},
        "The seats by the window were reserved for all of us.": set()}
    assert found(spark, list(texts)) == list(texts.values())


def test_every_notice_is_found_by_its_own_wording(spark):
    assert found(spark, [n.text for n in NOTICES]) == [{n.license} for n in NOTICES]


def test_related_licenses_are_told_apart(spark):
    opening, third = (n.text for n in NOTICES if n.license.startswith("BSD") and "SPDX" not in n.text)
    conditions = "1. Redistributions of source code must retain the above notice. 2. Redistributions in binary form must reproduce it."
    assert found(spark, [
        f"{opening}: {conditions}", f"{opening}: {conditions} 3. {third}",
        "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation. This program is free software; "
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ]) == [{"BSD-2-Clause"}, {"BSD-3-Clause"}, {"GPL-2.0-only"}, {"CC-BY-3.0"}]


def test_own_notices_need_no_known_hint(spark):
    own = (Notice("Mill", "Grind this text as often as you like, but never on a Sunday.", "grind sunday"),)
    docs = spark.createDataFrame([(1, "Grind this text as often as you like but never on any Sunday."), (2, "A sunday.")], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in scan(docs, own).collect()] == [(1, "Mill")]


def test_long_surroundings_do_not_hide_a_short_notice(spark):
    low = PROSE.lower()
    assert found(spark, [f"{low} {low * 5} the code was released under the MIT License and {low * 5}",
                         f"{low * 8} licensed under cc by 4.0. {low * 8}"]) == [{"MIT"}, {"CC-BY-4.0"}]


def test_dual_licenses_are_both_found(spark):
    both = {"Apache-2.0", "MIT"}
    assert found(spark, [
        "Licensed under the Apache License, Version 2.0, or released under the MIT License",
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.",
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)",
        "This work is licensed under the GNU Lesser General Public License, version 3."]) == [both, both, both, both, {"LGPL-3.0"}]
    twice = spark.createDataFrame([(0, "Released under the MIT License. " * 2)], "doc_id long, text string")
    assert [r.block for r in scan(twice).collect()] == ["Released under the MIT License."] * 2


def test_notices_wrapped_over_lines_and_in_comments(spark):
    texts = []
    for n in NOTICES:
        lines = textwrap.wrap(n.text, 30)
        texts += ["\n".join(lines), "/*\n * " + "\n * ".join(lines) + "\n */", "\n".join(f"//{line}" for line in lines),
                  "\r\n".join(f"REM {line}" for line in lines), "\n\n".join(f"# {line}" for line in lines)]
    assert found(spark, texts) == [{n.license} for n in NOTICES for _ in range(5)]
    wrapped = spark.createDataFrame([(0, f"{PROSE}\n# All rights\n# reserved.")], "doc_id long, text string")
    assert [(r.line, r.block) for r in scan(wrapped).collect()] == [(1, "All rights reserved.")]
    assert found(spark, ["Licensed under CC BY SA 4.0."]) == [set()]
