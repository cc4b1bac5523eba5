"""License names and notices; all texts are made up."""

from __future__ import annotations

import random

import pytest

from brute_force import LOWER
from chainlog.llm.license_notices import MOST_ERRORS, NOTICES, PHRASES, find_licenses, scan, word_line


def words(text):
    import re

    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))


def names(text):
    """(label, first word) of every phrase, by comparing words one after the other."""
    own = words(text)
    return sorted((label, k) for phrase, label in PHRASES for n in [len(phrase.split())] for k in range(len(own)) if own[k : k + n] == phrase.split())


@pytest.mark.parametrize("notice, label", NOTICES)
def test_each_notice_is_found_whole_and_with_errors(notice, label):
    rng = random.Random(notice)
    for n_errors in range(min(MOST_ERRORS, len(word_line(notice)) // 13) + 1):
        changed = list(notice)
        letters = [k for k, c in enumerate(notice) if c.isalpha()]
        for k in rng.sample(letters, n_errors):
            changed[k] = rng.choice(["", "ß", changed[k] * 2]) if 0 < k < len(notice) - 1 else "ß"
        text = f"Öne, two\n{''.join(changed)}. three"
        _, found = scan(text)
        best = [x for x in found if x[0] == label and not x[1]]
        assert best, text
        assert any(abs(a - 9) <= MOST_ERRORS and x <= n_errors for _, _, _, a, _, x, _ in best)


def test_other_text_is_left_alone():
    for text in ("She was granted permission to copy the key, free of charge.", "All rights were reserved for later.", "emit licenses; under the limit", "x" * 10_000):
        assert scan(text)[1] == []


def test_of_notices_that_differ_by_a_letter_the_right_one_is_reported():
    assert [x[0] for x in scan("Licensed under CC BY-NC 4.0.")[1]] == ["cc-by-nc", "cc-by"]


def test_tables(documents, no_documents, spark, rows):
    found = find_licenses(documents)
    assert found.columns == documents.columns + ["n_words", "licenses"]
    assert sorted(map(tuple, found.select("doc_id", "n_words").collect())) == sorted((d, len(words(t or ""))) for d, t in [*rows, rows[30]])
    assert find_licenses(no_documents).count() == 0
    texts = ["MIT License cc by CC-BY mit  license", "the Apache\nLicense", "permit license", None, "gnu general public license " * 3000, "MIT License"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in find_licenses(table).collect():
        assert sorted((x["label"], x["first_word"]) for x in r["licenses"] if x["is_phrase"]) == names(r["text"] or "")
        for x in r["licenses"]:
            if x["is_phrase"]:
                assert word_line(r["text"][x["start"] : x["end"]]).strip(" ") in dict(PHRASES)
