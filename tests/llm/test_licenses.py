"""Test template matching against regexes, and built-in licenses with fictional copyright holders."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlake.llm.license_templates import PHRASE, TEMPLATES
from reviewlake.llm.licenses import scan_licenses
from reviewlake.llm.token_automata import TokenAutomaton
from reviewlake.llm.words import ALPHANUMERIC, split_words
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    block,
    documents,
    many_examples,
    plain_words,
    with_conflicting_columns,
)

ISC = """Copyright (c) 2031 Ada Invented and friends

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND INVENTED LTD DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

BUILTIN_AUTOMATON = TokenAutomaton([template.markup for template in TEMPLATES])


def detect_license_labels(text: str) -> set[str]:
    *_, template_ids = BUILTIN_AUTOMATON.find(split_words(block([text]), ALPHANUMERIC))
    return {
        TEMPLATES[template_id].label
        for template_id in template_ids
        if TEMPLATES[template_id].kind != PHRASE
    }


@many_examples
@given(st.text("abcx", max_size=25))
def test_automaton_finds_outermost_regex_matches(letters):
    regex_by_template = {
        'a <<var;max="2">> b': "a.{0,2}b",
        "<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c c": "(ab?)?cc",
        'b <<var;name="x";match="a|c a">> <<beginOptional>>b<<endOptional>>': "b(a|ca)b?",
        "a a": "aa",
    }
    spans = [(start, end) for end in range(len(letters) + 1) for start in range(end)]
    regex_matches = {
        (start, end, template_id)
        for template_id, pattern in enumerate(regex_by_template.values())
        for start, end in spans
        if re.fullmatch(pattern, letters[start:end])
    }
    outermost_matches = {
        (start, end, template_id)
        for start, end, template_id in regex_matches
        if sum(
            t == template_id and s <= start and end <= e for s, e, t in regex_matches
        )
        == 1
    }
    words = split_words(block([" ".join(letters)]), ALPHANUMERIC)
    assert sorted(zip(*TokenAutomaton(list(regex_by_template)).find(words))) == sorted(
        outermost_matches
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        (ISC, {"isc"}),
        (ISC.replace("and/or", "and").partition("\n")[2], {"isc"}),
        (ISC.replace("any purpose", "any peaceful purpose"), set()),
        (ISC.replace("with or without", "without"), set()),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("Released under the MIT License.", {"mit"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        (
            "It is licensed under the GNU General Public License, version 3.",
            {"gpl-3.0"},
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("They studied at MIT. License plates were their hobby.", set()),
    ],
)
def test_detects_license_only_when_wording_matches_template(text, labels):
    assert detect_license_labels(text) == labels


@pytest.mark.parametrize(
    "markup", ["<<beginOptional>>a", "a<<endOptional>>", "a <<what>>", "<<var>>", ""]
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_scans_edge_case_rows_fully_without_matching_across_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "cc"),
        (21, "by"),
        (22, "x CC-BY, cc by"),
        (23, LONG_TEXT + " cc by"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "license_matches"
    ).coalesce(1)
    scanned_df = scan_licenses(docs)
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "text", "n_words", "license_matches", "license_share"
    )
    assert len(actual) == len(rows) and all(
        row[2] == len(plain_words(row[1])) for row in actual
    )
    num_words = len(plain_words(LONG_TEXT))
    assert [(row[0], *row[3:]) for row in actual if row[3] or row[4]] == [
        (22, [("cc-by", PHRASE, 1, 3), ("cc-by", PHRASE, 3, 5)], 0.8),
        (23, [("cc-by", PHRASE, num_words, num_words + 2)], 2 / (num_words + 2)),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
