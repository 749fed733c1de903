"""License texts and notices in documents, by templates with optional and replaceable wording.

A template is the mandatory wording of a license with marks for what may vary:

    [some words]      optional wording
    {a | b | c}       one of several wordings; an empty choice is allowed
    <n>               up to n words of any kind, such as names and years

Templates compile into automata over words. A place in a text is accepted only
if every mandatory word stands there, in order and with nothing in between.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short wordings whose exact occurrence names a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

TEMPLATES = {
    "mit": """{
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files [the software] to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
        of the software and to permit persons to whom the software is furnished to do so subject to the
        following conditions the above copyright notice and this permission notice [including the next paragraph]
        shall be included in all copies or substantial portions of the software
        | {released | licensed | distributed | available} under the [terms of the] {mit | expat} license}""",
    "apache-2": """{
        licensed under the apache license version 2 [0] [the license]
        | {released | distributed | available} under the [terms of the] apache [software] license [version] 2 [0]}""",
    "gpl-2": """[this work is] {licensed | released | distributed | available} under [the] [terms of the] {
        gnu general public license [version | v] 2 | [gnu] {gplv2 | gpl {v2 | [version | v] 2}}}""",
    "gpl-3": """[this work is] {licensed | released | distributed | available} under [the] [terms of the] {
        gnu general public license [version | v] 3 | [gnu] {gplv3 | gpl {v3 | [version | v] 3}}}""",
    "gpl": """
        is free software you can redistribute it and or modify it under the terms of the gnu general public license
        as published by the free software foundation either version <1> of the license or [at your option] any
        later version""",
    "lgpl": """{
        is free software you can redistribute it and or modify it under the terms of the gnu {lesser | library}
        general public license as published by the free software foundation either version <2> of the license or
        [at your option] any later version
        | {licensed | released | distributed | available} under [the] [terms of the] {
        gnu {lesser | library} general public license | [gnu] {lgpl | lgplv2 | lgplv3}}}""",
    "agpl": """{
        is free software you can redistribute it and or modify it under the terms of the gnu affero general public
        license as published by the free software foundation either version <1> of the license or [at your option]
        any later version
        | {licensed | released | distributed | available} under [the] [terms of the] {
        gnu affero general public license | [gnu] {agpl | agplv3}}}""",
    "mpl-2": """{
        this source code form is subject to the terms of the mozilla public license v 2 0
        | {licensed | released | distributed | available} under the [terms of the] mozilla public license [version | v] 2 [0]}""",
    "epl-2": """
        {licensed | released | distributed | available} under the [terms of the] eclipse public license [version | v] 2 [0]""",
    "bsd": """{
        redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met [1] redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the
        above copyright notice this list of conditions and the following disclaimer in the documentation and or
        other materials provided with the distribution
        [{3 |} neither the name of <12> may be used to endorse or promote products derived from this software
        without specific prior written permission]
        | {licensed | released | distributed | available} under {the | a} [terms of the] [2 clause | 3 clause | new | simplified] bsd
        [2 clause | 3 clause] [style] license}""",
    "isc": """
        permission to use copy modify and {or |} distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "boost": "distributed under the boost software license version 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0": """
        to the extent possible under law <12> waived all copyright and related or neighboring rights to""",
    "cc-by-nc": "licensed under [a] {cc | creative commons} {by | attribution} {nc | noncommercial | non commercial} [4 0 | 3 0]",
    "cc-by-sa": "licensed under [a] {cc | creative commons} {by | attribution} {sa | sharealike | share alike} [4 0 | 3 0]",
    "cc-by": "licensed under [a] {cc by | creative commons attribution} {4 0 | 3 0 | license}",
}

#: What follows "SPDX-License-Identifier:", alone or in an expression such as "MIT OR Apache-2.0".
IDENTIFIERS = {
    "mit": "mit", "apache-2": "apache 2 0", "gpl-2": "gpl 2 0", "gpl-3": "gpl 3 0", "lgpl": "lgpl {2 0 | 2 1 | 3 0}",
    "agpl": "agpl 3 0", "mpl-2": "mpl 2 0", "epl-2": "epl 2 0", "bsd": "bsd {2 | 3} clause", "isc": "isc", "boost": "bsl 1 0",
    "unlicense": "unlicense", "cc0": "cc0 1 0", "cc-by-nc": "cc by nc {3 0 | 4 0}", "cc-by-sa": "cc by sa {3 0 | 4 0}",
    "cc-by": "cc by {3 0 | 4 0}",
}

#: Bytes between words, and A-Z, mapped to blanks and a-z.
_PLAIN = bytes(ord(c.lower()) if (c := chr(b)).isascii() and c.isalnum() else b if b > 0x7F else 0x20 for b in range(256))
_MARK = re.compile(r"[\[\]{}|]|<\d+>|[^\s\[\]{}|<>]+")


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all bytes beyond ASCII, A-Z lower-cased."""
    return text.translate(_PLAIN).split()


@dataclass
class Automaton:
    """States with word edges, edges for any word, and free edges; state 0 starts, 1 accepts."""

    words: list[dict[bytes, set[int]]] = field(default_factory=lambda: [{}, {}])
    any_word: list[set[int]] = field(default_factory=lambda: [set(), set()])
    free: list[set[int]] = field(default_factory=lambda: [set(), set()])

    def state(self) -> int:
        self.words.append({})
        self.any_word.append(set())
        self.free.append(set())
        return len(self.words) - 1

    def close(self, states: set[int]) -> frozenset[int]:
        """The states and all that free edges reach from them."""
        waiting, found = list(states), set(states)
        while waiting:
            for after in self.free[waiting.pop()] - found:
                found.add(after)
                waiting.append(after)
        return frozenset(found)

    def step(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        after: set[int] = set()
        for state in states:
            after |= self.words[state].get(word, set()) | self.any_word[state]
        return self.close(after)

    def first_words(self) -> set[bytes]:
        return {word for state in self.close({0}) for word in self.words[state]}

    def accept(self, words: list[bytes], start: int) -> int:
        """The end of the longest accepted wording that begins at ``start``; -1 if there is none."""
        states, end = self.close({0}), -1
        for at in range(start, len(words)):
            states = self.step(states, words[at])
            if not states:
                break
            if 1 in states:
                end = at + 1
        return end


def compile_template(template: str) -> Automaton:
    """The automaton of one template."""
    made, marks = Automaton(), _MARK.findall(template.lower())
    at = 0

    def choices(state: int, closing: str) -> int:
        """Compile the alternatives up to ``closing`` between ``state`` and a new state."""
        nonlocal at
        after = made.state()
        if closing == "]":
            made.free[state].add(after)
        while True:
            end = sequence(state)
            made.free[end].add(after)
            at += 1
            if marks[at - 1] == closing:
                return after

    def sequence(state: int) -> int:
        nonlocal at
        begin = made.state()
        made.free[state].add(begin)
        state = begin
        while at < len(marks) and marks[at] not in ("|", "]", "}"):
            mark = marks[at]
            at += 1
            if mark in "[{":
                state = choices(state, "]" if mark == "[" else "}")
            elif mark[0] == "<":
                ends = made.state()
                made.free[state].add(ends)
                for _ in range(int(mark[1:-1])):
                    after = made.state()
                    made.any_word[state].add(after)
                    made.free[after].add(ends)
                    state = after
                state = ends
            else:
                after = made.state()
                made.words[state].setdefault(mark.encode(), set()).add(after)
                state = after
        return state

    made.free[sequence(0)].add(1)
    return made


class LicenseScanner:
    """Finds phrases and accepted templates in whole texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], identifiers: dict[str, str] | None = None):
        self.phrases = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
        lines = {label: f"spdx license identifier [<12> {{or | and}}] {name}" for label, name in (identifiers or {}).items()}
        self.automata = [(compile_template(text), label) for label, text in [*templates.items(), *lines.items()]]
        self.starts: dict[bytes, list[tuple[Automaton, str]]] = {}
        for automaton, label in self.automata:
            for word in automaton.first_words():
                self.starts.setdefault(word, []).append((automaton, label))

    def scan(self, text: bytes) -> tuple:
        """Number of words; places, first and last start and labels of phrases; all labels; share of words covered."""
        words = words_of(text)
        places, base, labels, spans = [], set(), set(), []
        present = set(words)
        for phrase, label in self.phrases:
            if present.issuperset(phrase):
                for at in [i for i, word in enumerate(words) if word == phrase[0]]:
                    if words[at:at + len(phrase)] == phrase:
                        places.append(at)
                        base.add(label)
                        spans.append((at, at + len(phrase)))
        if not present.isdisjoint(self.starts):
            for at, word in enumerate(words):
                for automaton, label in self.starts.get(word, ()):
                    end = automaton.accept(words, at)
                    if end > 0:
                        labels.add(label)
                        spans.append((at, end))
        covered, to = 0, 0
        for start, end in sorted(spans):
            covered += max(0, end - max(start, to))
            to = max(to, end)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), covered / max(1, len(words)))


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  identifiers: dict[str, str] = IDENTIFIERS) -> DataFrame:
    """``doc_id`` of every document with what license wording it holds.

    ``n_base``, ``first_word`` and ``last_word`` tell the places of the phrases (words from 0; NULL
    without any), ``labels`` adds the templates and SPDX identifiers that match, and ``score`` is the share of the words
    that license wording covers. NULL and empty texts have no words, no labels and score 0.
    """
    made: list[LicenseScanner] = []

    def scan(batches):
        if not made:
            made.append(LicenseScanner(phrases, templates, identifiers))
        for batch in batches:
            found = [made[0].scan(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(zip(*found), kinds))],
                names=["doc_id", *(part.split()[0] for part in FOUND.split(", "))])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(scan, f"doc_id {id_type}, {FOUND}")
