"""Preference formatting of chat turns that are made up for the test."""

from __future__ import annotations

from peakreel.llm.preference import conversation, format_pairs


def text(segments):
    return "".join(s.text for s in segments)


def test_common_turns_become_the_prompt(spark):
    q, a, b = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", "Go away.")
    rows = [(1, [q, a, q, a], [q, a, q, b]), (2, [q], [q]), (3, None, [b]), (4, [], []), (5, [q, a], [q]), (6, [(None, None), a], [(None, None), b])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in format_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert {k: r.n_common for k, r in got.items()} == {1: 3, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1}
    assert got[1].prompt == "<|user|>\nHi?<|end|>\n<|assistant|>\nHello.<|end|>\n<|user|>\nHi?<|end|>\n"
    assert text(got[1].chosen) == "<|assistant|>\nHello.<|end|>\n" and text(got[1].rejected) == "<|assistant|>\nGo away.<|end|>\n"
    assert [s.train for s in got[1].chosen] == [False, True]
    assert got[5].rejected == [] and text(got[5].chosen) == text(got[1].chosen) and got[2].chosen == []


def test_turns_are_put_in_order(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, None, None)], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in conversation(turns).first().turns] == [("user", "a"), ("assistant", "b"), ("", "")]
