"""Test patience alignment and license detection."""

from collections import Counter
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from paxlake.llm import queries
from paxlake.llm.corpus import Corpus
from paxlake.llm.license_scan import find_licenses
from paxlake.llm.license_templates import TEMPLATES
from paxlake.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import collect_by_id, documents, random_text

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def detect_licenses(spark, texts):
    rows_by_id = collect_by_id(find_licenses(documents(spark, texts)))
    return [
        {
            match.license: round(match.coverage, 2)
            for match in rows_by_id[doc_id].licenses
        }
        for doc_id in range(len(texts))
    ]


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_align_matches_words_unique_only_within_a_gap():
    assert align("X-a-Y-a-Z", "XaYaZ") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"the {random_text(0, 40)} of the {template.text.upper()} and the {random_text(1, 40)}"
        for template in TEMPLATES
    ]
    assert detect_licenses(spark, texts) == [
        {template.license: 1.0} for template in TEMPLATES
    ]


def test_handles_edited_repeated_and_adjacent_notices(spark):
    words = TEMPLATES[0].text.split()
    texts = [
        " ".join(words[:20] + ["by Some Made-Up Holder"] + words[28:]),
        " ".join(words[:40]),
        f" {random_text(0, 20)} ".join(words),
        "Released under the MIT License. " * 2000,
        " ".join(NOTICES),
        "Released under the Other License. All the rights are reserved.",
        f"{random_text(0, 100_000)} all rights reserved",
    ]
    assert detect_licenses(spark, texts) == [
        {"MIT": 0.91},
        {},
        {},
        {"MIT": 1.0},
        dict.fromkeys(NOTICES.values(), 1.0),
        {},
        {"All-Rights-Reserved": 1.0},
    ]


def test_detects_spdx_license_identifiers(spark):
    texts = [
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main(void);",
        "# SPDX-License-Identifier: CC-BY-NC-SA-4.0",
        "# SPDX-License-Identifier: LicenseRef-Unknown, written at MIT",
    ]
    assert detect_licenses(spark, texts) == [
        {"GPL-2.0": 1.0},
        {"CC-BY-NC-SA-4.0": 1.0},
        {},
    ]


def test_null_and_empty_inputs_have_no_licenses(spark):
    actual = find_licenses(
        documents(spark, [None, "", "", "..."], [None, 1, 1, 2])
    ).collect()
    assert Counter((row.doc_id, len(row.licenses)) for row in actual) == Counter(
        [(None, 0), (1, 0), (1, 0), (2, 0)]
    )
    assert find_licenses(documents(spark, [])).collect() == []


def test_query_finds_all_exact_substring_matches(spark, large_data):
    actual = {
        (row.doc_id, name)
        for row in queries.license_scan(spark, large_data).collect()
        for name in row.licenses.split(",")
        if name
    }
    docs = Corpus(spark, large_data).documents.collect()
    exact_matches = {
        (doc.doc_id, name)
        for doc in docs
        for notice, name in NOTICES.items()
        if notice in doc.text
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.05 * len(exact_matches)
    )
