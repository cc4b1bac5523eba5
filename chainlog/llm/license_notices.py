"""License notices in documents, found even where their words are slightly changed.

A text is read as its words in lower case with one space between them. Notices are short passages that licenses ask to be
kept. If at most k characters of one were changed, then of k + 1 parts of it at least one
is whole, so one automaton looks for the parts of all notices. Around each part it finds, a regular expression that
allows k errors decides whether the notice stands there. Short license names are looked for as they are written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.session import ship_package

# (name in words, label): found only as written.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# (notice, label): found with errors.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("The above copyright notice and this permission notice shall be included in all copies", "mit"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the MIT License", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose", "isc"),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("You may obtain a copy of the License at http://www.apache.org/licenses", "apache"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors", "bsd"),
    ("licensed under the GNU General Public License", "gpl"),
    ("under the terms of the GNU General Public License as published by", "gpl"),
    ("under the terms of the GNU Lesser General Public License as published by", "lgpl"),
    ("under the terms of the GNU Affero General Public License as published by", "agpl"),
    ("subject to the terms of the Mozilla Public License", "mpl"),
    ("made available under the terms of the Eclipse Public License", "epl"),
    ("Distributed under the Boost Software License", "boost"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("dedicated the work to the public domain", "cc0"),
    ("licensed under a Creative Commons Attribution", "cc-by"),
    ("licensed under a Creative Commons Attribution ShareAlike", "cc-by-sa"),
    ("licensed under a Creative Commons Attribution NonCommercial", "cc-by-nc"),
    ("Licensed under CC BY-SA", "cc-by-sa"),
    ("Licensed under CC BY-NC", "cc-by-nc"),
    ("Licensed under CC BY-ND", "cc-by-nd"),
    ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License", "gfdl"),
    ("This software is provided 'as-is', without any express or implied warranty", "zlib"),
    ("No part of this publication may be reproduced", "all-rights-reserved"),
    ("All rights reserved", "all-rights-reserved"),
)
# One error for so many characters of a notice, and never more than the second number.
CHARACTERS_PER_ERROR = 12
MOST_ERRORS = 4

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def word_line(text: str) -> str:
    """The words of a text, A-Z in lower case, with a space before and after each."""
    return b" ".join([b"", *text.encode().translate(_TO_WORDS).split(), b""]).decode()


@dataclass(frozen=True)
class _Notice:
    label: str
    words: str
    errors: int
    pattern: regex.Pattern


@lru_cache(maxsize=1)
def _automaton(phrases: tuple, notices: tuple) -> ahocorasick.Automaton:
    """From each phrase and part of a notice to what it belongs to: (label or notice, characters from its start to the part's end)."""
    found: dict[str, list[tuple[str | _Notice, int]]] = {}
    for phrase, label in phrases:
        line = word_line(phrase)
        found.setdefault(line, []).append((label, len(line)))
    for text, label in notices:
        words = word_line(text).strip(" ")
        errors = min(MOST_ERRORS, len(words) // CHARACTERS_PER_ERROR)
        pattern = regex.compile(f"(?b)(?<![^ ])(?:{words}){{e<={errors}}}(?![^ ])")
        ends = np.linspace(0, len(words), errors + 2).astype(int).tolist()
        for a, b in zip(ends, ends[1:]):
            found.setdefault(words[a:b], []).append((_Notice(label, words, errors, pattern), b))
    automaton = ahocorasick.Automaton()
    for part, owners in found.items():
        automaton.add_word(part, owners)
    automaton.make_automaton()
    return automaton


def _likeliest(places: list[tuple]) -> list[tuple]:
    """Places without those that another with fewer errors covers, as notices can differ by a letter."""
    places = sorted(places)
    longest = max((x[1] - x[0] for x in places), default=0)
    kept, first = [], 0
    for k, (a, b, *_, errors, _) in enumerate(places):
        while places[first][0] < a - longest:
            first += 1
        until = k
        while until < len(places) and places[until][0] == a:
            until += 1
        if not any(x[1] >= b and x[4] < errors for x in places[first:until]):
            kept.append(places[k])
    return kept


def scan(text: str, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> tuple[int, list[tuple]]:
    """(number of words, [(label, is a phrase, first word, start, end, errors, likeness)]) with places as code points of ``text``."""
    line = word_line(text)
    exact: list[tuple[int, int, str]] = []
    windows: dict[_Notice, list[list[int]]] = {}
    for last, owners in _automaton(phrases, notices).iter(line):
        for owner, length in owners:
            start = last + 1 - length
            if isinstance(owner, str):
                exact.append((start + 1, last, owner))
                continue
            # Parts that put the notice at nearly the same place are one candidate.
            own = windows.setdefault(owner, [])
            near = next((w for w in own[: -owner.errors - 3 : -1] if abs(w[0] - start) <= owner.errors), None)
            if near is None:
                own.append([start, start])
            else:
                near[1] = max(near[1], start)
    places = []
    for notice, own in windows.items():
        past = 0
        for low, high in sorted(own):
            # Whole words around the candidate, so that the pattern sees where words begin and end.
            at = line.rfind(" ", 0, max(low - notice.errors, past) + 1) + 1
            to = line.find(" ", high + len(notice.words) + notice.errors)
            if match := notice.pattern.search(line[at : to if to >= 0 else len(line)]):
                errors = sum(match.fuzzy_counts)
                a, b = at + match.start(), at + match.end()
                if a >= past:
                    places.append((a, b, notice.label, False, errors, 1 - errors / len(notice.words)))
                    past = b
    places = _likeliest(places)
    places += [(a, b, label, True, 0, 1.0) for a, b, label in exact]
    n_words = line.count(" ") - 1
    if not places:
        return n_words, []
    starts = np.cumsum([1, *(len(w) + 1 for w in line.split(" ")[1:-1])])
    spans = [m.span() for m in _WORD.finditer(text)]
    found = []
    for a, b, label, phrase, errors, likeness in sorted(places):
        first, after = (int(x) for x in np.searchsorted(starts, (a, b)))
        found.append((label, phrase, first, spans[first][0], spans[after - 1][1], errors, likeness))
    return n_words, found


_FIELDS = ("label string", "is_phrase boolean", "first_word bigint", "start bigint", "end bigint", "errors int", "likeness double")
_KINDS = (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())


def find_licenses(documents: DataFrame, text: str = "text", phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """``documents`` with ``n_words`` and ``licenses``: every phrase and notice in order of place.

    Each has its label, whether it is a phrase, its first word (from 0), its start and end in the text (code points, end exclusive), its
    number of errors and its likeness from 0 to 1. A notice that another one covers with fewer errors is left out. Words are runs of letters, digits and characters beyond ASCII. A null or empty text has no words and an empty list. Columns of the two names are replaced.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(f"struct<n_words: bigint, licenses: array<struct<{', '.join(f.replace(' ', ': ') for f in _FIELDS)}>>>")
    def scanned(texts: pa.Array) -> pa.Array:
        numbers, found, ends = [], [], [0]
        for value in texts:
            n, own = scan(value.as_py() or "", phrases, notices)
            numbers.append(n)
            found += own
            ends.append(len(found))
        names = [f.split(" ")[0] for f in _FIELDS]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * len(names), _KINDS)]
        places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=names))
        return pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), places], names=["n_words", "licenses"])

    kept = [c for c in documents.columns if c not in ("n_words", "licenses")]
    rows = documents.select(F.struct(*kept).alias("row"), scanned.asNondeterministic()(text).alias("found"))
    return rows.select(*(F.col("row").getField(c).alias(c) for c in kept), "found.n_words", "found.licenses")
