"""Tests for banded alignment against a full DP matrix, and for license detection on synthetic documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import license_texts
from shelfcast.llm.alignment import GAP, MATCH, MISMATCH, banded_align
from shelfcast.llm.license_texts import LicenseTemplate, default_templates
from shelfcast.llm.licenses import TemplateIndex, scan_licenses
from shelfcast.llm.queries import document_licenses
from shelfcast.llm.strings import StringBuffer
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

SYMBOL_LIST_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def collect_license_matches(spark, texts, **kwargs):
    rows = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), **kwargs
    ).collect()
    return [row.matches for row in sorted(rows)]


@settings(max_examples=300, deadline=None)
@given(
    SYMBOL_LIST_STRATEGY, SYMBOL_LIST_STRATEGY, st.integers(-15, 10), st.integers(0, 30)
)
def test_banded_score_matches_full_matrix_restricted_to_band(
    template, text, min_diagonal, band_width
):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        if min_diagonal <= j - i <= min_diagonal + band_width:
            pair_score = MATCH if template[i] == text[j] else MISMATCH
            score_matrix[i + 1, j + 1] = max(
                0,
                score_matrix[i, j] + pair_score,
                score_matrix[i, j + 1] + GAP,
                score_matrix[i + 1, j] + GAP,
            )
    score, pairs = banded_align(
        np.array(template), np.array(text), min_diagonal, min_diagonal + band_width
    )
    assert score == score_matrix.max() <= MATCH * len(pairs)
    assert all(template[i] == text[j] and j >= 0 for i, j in pairs)


def test_every_template_matches_its_license_with_full_coverage(spark):
    templates = default_templates()
    prefix = generate_text(0, 40, "fr") + " 🙂\n"
    actual = collect_license_matches(
        spark,
        [
            f"{prefix}{template.text.strip()}\n{generate_text(1, 40)}"
            for template in templates
        ],
    )
    for template, matches in zip(templates, actual):
        end = len(prefix) + len(template.text.strip().rstrip("./"))
        assert list(map(tuple, matches)) == [
            (template.license_id, 1.0, len(prefix), end)
        ]


def test_edited_text_reports_partial_coverage_and_fragment_does_not_match(spark):
    words = license_texts.MIT.split()
    edited_text = "\n# ".join(
        words[:40] + ["some", "new", "words"] + words[40:90] + words[100:]
    ).lower()
    (match,), fragment_matches = collect_license_matches(
        spark, [f"{generate_text(1, 20_000)} {edited_text}", " ".join(words[:60])]
    )
    assert (match.license_id, match.coverage, fragment_matches) == (
        "MIT",
        pytest.approx(153 / 163),
        [],
    )


def test_full_text_match_includes_disclaimer_and_opening_has_separate_id(spark):
    full_texts = [
        license_texts.ISC,
        license_texts.BSD_TWO_CLAUSES + license_texts.BSD_DISCLAIMER,
        license_texts.UNLICENSE,
    ]
    *full_matches, (opening_match,) = collect_license_matches(
        spark, [*full_texts, license_texts.BSD_TWO_CLAUSES]
    )
    assert [match.license_id for (match,) in full_matches] == [
        "ISC",
        "BSD-2-Clause",
        "Unlicense",
    ]
    assert all(
        "LIABLE" in text[match.start : match.end]
        for text, (match,) in zip(full_texts, full_matches)
    )
    assert opening_match.license_id == "LicenseRef-BSD-2-Clause-Opening"


def test_detects_short_notice_and_text_with_long_insertion(spark):
    texts_with_insertion = [
        license_texts.MIT.replace(
            "THE SOFTWARE IS", f"{generate_text(2, n)} THE SOFTWARE IS"
        )
        for n in (40, 120)
    ]
    actual = collect_license_matches(
        spark, ["License: CC BY-NC 4.0", *texts_with_insertion]
    )
    expected = [[("CC-BY-NC-4.0", 5 / 7)], [("MIT", 1.0)], [("MIT", 1.0)]]
    assert [[match[:2] for match in matches] for matches in actual] == expected


def test_handles_near_misses_multiple_licenses_and_repeated_notices(spark):
    texts = [
        "Released under the ACME License. All tables reserved.",
        "Licensed under the GNU General Public License, version 7.",
        "All rights reserved. Distributed under the Apache License, Version 2.0, in part.",
        "All rights reserved. " * 500,
    ]
    reserved_id = "LicenseRef-All-Rights-Reserved"
    actual = [
        [match.license_id for match in matches]
        for matches in collect_license_matches(spark, texts)
    ]
    assert actual == [[], [], ["Apache-2.0", reserved_id], [reserved_id] * 500]


def scan_license_names(index, texts):
    return [
        {match[0] for match in matches}
        for matches in index.scan(StringBuffer.of([text.encode() for text in texts]))
    ]


def test_name_match_requires_full_name_exact_version_and_license_grant():
    cases = {
        "Licensed under CC BY-SA 2.5, photo 3.0": None,
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: MIT-0": None,
        "SPDX-License-Identifier: BSD-3-Clause-Clear": None,
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "SPDX-License-Identifier: MIT": "MIT",
        "-0 We compared the MIT License with others.": None,
        "Our license MIT rejected.": None,
        '"license": "MIT",': "MIT",
        "Distributed under the terms of the MIT license.": "MIT",
        "Licensed under the GNU General Public License, version 2.5": None,
        "Released under the GNU General Public License v3.0": "GPL-3.0",
        "License: CC BY 4.0": "CC-BY-4.0",
    }
    actual = scan_license_names(TemplateIndex(default_templates()), cases)
    assert dict(zip(cases, actual)) == {
        text: {license_id} - {None} for text, license_id in cases.items()
    }


def test_index_without_fingerprints_finds_no_matches():
    index = TemplateIndex(default_templates())
    index.hashes = index.hashes[:0]
    assert not any(
        scan_license_names(index, [template.text for template in index.templates])
    )


def test_recall_against_brute_force_alignment():
    class BruteForceIndex(TemplateIndex):
        def candidates(self, words):
            return (
                (doc_idx, template_idx, None)
                for doc_idx in range(len(words.counts))
                for template_idx in range(len(templates))
            )

        def _alignments(self, text, template_idx, seeds):
            return [
                banded_align(
                    self.spelled[template_idx],
                    text,
                    -len(self.spelled[template_idx]),
                    len(text),
                )
            ]

    def apply_random_edits(text):
        return " ".join(
            rng.choices([word, "", "other", f"{word} more"], [17, 1, 1, 1])[0]
            for word in text.split()
        )

    rng = random.Random(0)
    templates = default_templates()
    injected_templates = (
        3 * [template for template in templates if len(template.text) > 150]
        + templates[::2]
    )
    texts = [
        f"{generate_text(n, 15)} {apply_random_edits(template.text)} {generate_text(-n, 15)}"
        for n, template in enumerate(injected_templates)
    ]
    actual, expected = (
        scan_license_names(index_cls(templates), texts)
        for index_cls in (TemplateIndex, BruteForceIndex)
    )
    n_expected = sum(map(len, expected))
    recall = (
        sum(
            len(actual_ids & expected_ids)
            for actual_ids, expected_ids in zip(actual, expected)
        )
        / n_expected
    )
    print(f"recall {recall:.3f} of {n_expected}")
    assert n_expected > 60 and recall >= 0.95


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        LicenseTemplate(license_id, "free for any purpose whatsoever")
        for license_id in "BA"
    ]
    assert collect_license_matches(
        spark, ["Free for any purpose whatsoever!"], templates=templates
    ) == [[("A", 1.0, 0, 31)]]
    assert collect_license_matches(spark, ["All rights reserved."], templates=[]) == [
        []
    ]
    with pytest.raises(ValueError, match="letters or digits"):
        collect_license_matches(
            spark, [], templates=[LicenseTemplate("short", "too short")]
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert sort_rows(scan_licenses(make_documents_df(spark, rows))) == sort_rows(
        (doc_id, []) for doc_id, _ in rows
    )


def test_document_licenses_query_on_sample_data(spark, sample_dir, sample_rows):
    license_ids_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    rows = document_licenses(spark, sample_dir).collect()
    assert {
        row.doc_id: {match.license_id for match in row.matches} for row in rows
    } == {
        doc_id: {
            license_id
            for phrase, license_id in license_ids_by_phrase.items()
            if phrase in " ".join(text.split())
        }
        for doc_id, text in sample_rows
    }
