"""Find licence texts and notices in documents by compressing passages with known wordings.

Passages near words such as "license" are candidates. Each is compressed on its own and with every
known wording as a raw zstandard dictionary: the more of a wording a passage repeats, the smaller
it gets. Wordings are tried in the order of that reduction, and one counts as found when the
passage differs from it in few enough words. The differing words are reported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame

from ridepulse.llm.batches import add_columns

# The parts of Creative Commons names, as written now and in older versions.
CC_PARTS = {"BY": ("Attribution", "Attribution"), "NC": ("NonCommercial", "NonCommercial"),
            "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs")}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
GNU_LICENSES = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
TAGGED = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", *[name for name, _, _ in GNU_LICENSES])

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met"""
BSD_TWO_CLAUSES = BSD_CONDITIONS + """: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""


def _gnu_header(work: str, license: str) -> str:
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the
        GNU {license} Public License as published by the Free Software Foundation"""


def _creative_commons() -> Iterator[tuple[str, str]]:
    for kind in CC_KINDS:
        spelled = {"-".join(CC_PARTS[part][i] for part in kind.split("-")) for i in (0, 1)}
        for version in CC_VERSIONS:
            for title in (f"CC {kind}", *[f"Creative Commons {name}" for name in sorted(spelled)]):
                yield f"CC-{kind}-{version}", f"{title} {version}"


# Licences and their usual wordings: titles, which also head the full texts, tags, file headers and
# permission texts. Years and holders are left out, since they differ from text to text.
WORDINGS = (
    ("MIT", "MIT License"),
    ("MIT", "MIT licensed"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", BSD_TWO_CLAUSES),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + """ 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission."""),
    ("BSD", BSD_CONDITIONS),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("GPL", _gnu_header("program", "General")),
    ("LGPL", _gnu_header("library", "Lesser General")),
    ("AGPL", _gnu_header("program", "Affero General")),
    *[(name, f"GNU {kind} Public License{before}{version}")
      for name, kind, version in GNU_LICENSES for before in (", version ", " v")],
    *[(name, f"SPDX-License-Identifier: {name}") for name in TAGGED],
    ("CC0-1.0", "CC0 1.0"),
    *_creative_commons(),
    ("All rights reserved", "All rights reserved"),
)
CUES = ("license", "licence", "licensed", "copyright", "redistribution", "redistribute", "reserved",
        "permission", "permitted", "sublicense", "software", "cc", "cc0", "commons")
DIFFERENT_SHARE = 0.1  # of a wording's words, rounded down: notices of a few words must be exact

WORD = re.compile(r"\w+")

Word = tuple[str, int, int]  # in lower case, with its start and end in the text


def plain_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass(frozen=True)
class Found:
    """A licence at [start, end) in code points; ``differences`` lists -missing and +added words."""

    license: str
    start: int
    end: int
    differences: list[str]


class Wording:
    """One known wording: how much it helps to compress a passage, and where a passage has it."""

    def __init__(self, name: str, text: str):
        self.name = name
        self.words = plain_words(text)
        self.distinct = frozenset(self.words)
        self.allowed = int(DIFFERENT_SHARE * len(self.words))
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_dict_id=False)

    def compressed_size(self, passage: bytes) -> int:
        return len(self.compressor.compress(passage))

    def find(self, words: list[str]) -> tuple[int, int, list[str]] | None:
        """Where the wording is among ``words``, and the differences, if these are few enough.

        The longest run of equal words places the wording. With d differing words some run holds a
        (d + 1)th of the equal ones, so passages with shorter runs only are out at once.
        """
        size, slack = len(self.words), self.allowed
        run = SequenceMatcher(None, self.words, words, False).find_longest_match()
        if run.size * (slack + 1) < size - slack:
            return None
        first = max(0, run.b - run.a - slack)
        near = words[first:run.b - run.a + size + slack]
        equal = [m for m in SequenceMatcher(None, self.words, near, False).get_matching_blocks() if m.size]
        start, end = equal[0].b, equal[-1].b + equal[-1].size
        differences, a, b = [], 0, start
        for next_a, next_b, length in [*equal, (size, end, 0)]:
            differences += [f"-{word}" for word in self.words[a:next_a]] + [f"+{word}" for word in near[b:next_b]]
            a, b = next_a + length, next_b + length
        return (first + start, first + end, differences) if len(differences) <= slack else None


class LicenseScanner:
    """The licences in one text.

    Any wording has a cue within its first ``reach`` words, and again within ``reach`` words of each
    cue until it ends; passages are cut so that they hold every wording near their cues whole, also
    where a differing word replaces one cue.
    """

    def __init__(self, wordings: Sequence[tuple[str, str]] = WORDINGS, cues: Sequence[str] = CUES):
        self.wordings = [Wording(name, text) for name, text in wordings]
        self.plain = zstandard.ZstdCompressor()
        self.cues = frozenset(cues)
        self.any_cue = re.compile("|".join(sorted(cues)), re.IGNORECASE)
        self.longest = max(len(w.words) + w.allowed for w in self.wordings)
        self.reach = 2 * max(self._widest_gap(w) for w in self.wordings)

    def _widest_gap(self, wording: Wording) -> int:
        at = [i for i, word in enumerate(wording.words) if word in self.cues]
        if not at:
            raise ValueError(f"no cue in the wording of {wording.name}: {' '.join(wording.words)}")
        return max(b - a for a, b in zip([-1, *at], [*at, len(wording.words)]))

    def passages(self, text: str) -> Iterator[tuple[list[Word], int]]:
        """Passages around cues, and the place in the text before which their finds must start.

        A long passage comes in overlapping parts of twice the longest wording, so that its cost
        grows with its length only. Wordings that start in a part's second half belong to the next.
        """
        before: deque[Word] = deque(maxlen=self.reach)
        passage: list[Word] = []
        since_cue = 0
        for m in WORD.finditer(text):
            word = (m[0].lower(), m.start(), m.end())
            is_cue = word[0] in self.cues
            if is_cue:
                passage = passage or list(before)
                since_cue = 0
            if passage or is_cue:
                passage.append(word)
                since_cue += 1
                if since_cue > self.reach:
                    yield passage, len(text)
                    passage = []
                elif len(passage) > 2 * self.longest:
                    yield passage, passage[self.longest][1]
                    passage = passage[self.longest:]
            before.append(word)
        if passage:
            yield passage, len(text)

    def ranked(self, words: list[str]) -> list[Wording]:
        """The wordings by how much smaller they make the passage, largest reduction first.

        Those of which the passage lacks more words than may differ are left out."""
        present = frozenset(words)
        possible = [w for w in self.wordings if len(w.distinct - present) <= w.allowed]
        if len(possible) < 2:
            return possible
        passage = " ".join(words).encode()
        alone = len(self.plain.compress(passage))
        return sorted(possible, key=lambda w: w.compressed_size(passage) - alone)

    def in_passage(self, passage: list[Word]) -> Iterator[Found]:
        """The best wording found, then those in what is left on both sides of it."""
        parts = [passage]
        while parts:
            part = parts.pop()
            words = [word for word, _, _ in part]
            if self.cues.isdisjoint(words):
                continue
            for wording in self.ranked(words):
                if place := wording.find(words):
                    first, last, differences = place
                    yield Found(wording.name, part[first][1], part[last - 1][2], differences)
                    parts += [part[:first], part[last:]]
                    break

    def __call__(self, text: str | None) -> list[Found]:
        if not text or not self.any_cue.search(text):
            return []
        found: list[Found] = []
        for passage, limit in self.passages(text):
            after = found[-1].end if found else 0
            found += sorted((f for f in self.in_passage(passage) if after <= f.start < limit),
                            key=lambda f: f.start)
        return found


def find_licenses(docs: DataFrame, wordings: Sequence[tuple[str, str]] = WORDINGS,
                  cues: Sequence[str] = CUES, text_column: str = "text") -> DataFrame:
    """Each document with ``licenses``, an array of (license, start, end, differences) by start.

    ``wordings`` are pairs of a licence's name and a text; each needs one of the ``cues``. Spans do
    not overlap. Null and empty texts have an empty array. Rows are handled one by one, so repeated
    rows stay; a column already named ``licenses`` is replaced.
    """
    def start():
        scan = LicenseScanner(wordings, cues)
        return lambda text: ([vars(found) for found in scan(text)],)

    return add_columns(
        docs, "licenses array<struct<license: string, start: int, end: int, differences: array<string>>>",
        start, text_column)
