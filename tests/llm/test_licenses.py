"""Licence scans against plain phrase search, and texts with known changes to a wording."""

import random

import pytest

from ridepulse.llm.license_scan import WORDINGS, LicenseScanner, find_licenses, plain_words

PROSE = "the of and river stone under which relation work walks home software permission".split()


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner()


def prose(source, words):
    return " ".join(source.choices(PROSE, k=words))


def test_every_wording_is_found_at_its_place(scan):
    source = random.Random(5)
    for name, wording in WORDINGS:
        for around in (0, 3, 40, 700):
            before = prose(source, around) + ".\n"
            text = before + wording + ".\n" + prose(source, around)
            found = scan(text)
            assert [f.license for f in found] == [name], (wording, around, found)
            assert plain_words(text[found[0].start:found[0].end]) == plain_words(wording)
            assert not found[0].differences


def test_changed_words_are_listed(scan):
    wording = next(text for name, text in WORDINGS if name == "ISC")
    changed = wording.replace("software", "library").replace("hereby ", "")
    (found,) = scan("Notice. " + changed)
    assert found.license == "ISC"
    assert sorted(found.differences) == ["+library", "-hereby", "-software"]
    assert not scan("Notice. " + " ".join(plain_words(wording)[::2]))


def test_notices_of_other_versions_do_not_count(scan):
    assert not scan("Licensed under the GNU General Public License, version 9, or CC BY 9.0.")
    assert not scan("A license to fish is reserved for members; copyright is explained below.")


@pytest.mark.parametrize("text, name", [
    ("MIT License\n\nCopyright (c) 2020", "MIT"),
    ("Released under MIT license.", "MIT"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache-2.0"),
    ("Text is available under CC BY 3.0.", "CC-BY-3.0"),
    ("Photo: CC BY-SA 3.0", "CC-BY-SA-3.0"),
    ("Creative Commons Attribution 4.0 International", "CC-BY-4.0"),
    ("Creative Commons Attribution-Share Alike 3.0 Unported", "CC-BY-SA-3.0"),
    ("""This library is free software; you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
     License, or (at your option) any later version.""", "LGPL"),
    ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     Affero General Public License as published by the Free Software Foundation, either version 3 of the
     License, or (at your option) any later version.""", "AGPL"),
])
def test_common_notices(scan, text, name):
    assert [f.license for f in scan(text)] == [name]


def test_many_notices_in_one_long_text(scan):
    source = random.Random(6)
    names, parts = [], []
    for _ in range(800):
        name, wording = source.choice(WORDINGS)
        names.append(name)
        parts.append(wording + ". " + prose(source, source.choice((1, 5, 90))))
    assert [f.license for f in scan("\n".join(parts))] == names


def test_a_wording_needs_a_cue():
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner([("Mine", "do what you want")])
    assert LicenseScanner([("Mine", "do what you want")], ["want"])("So do what you WANT!")[0].start == 3
