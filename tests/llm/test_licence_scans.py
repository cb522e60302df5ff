"""The licence notices in these tests are synthetic."""

from __future__ import annotations

import re

import pytest

from doseflow.llm.licence_expressions import LicenceTerms, evaluate, to_postfix
from doseflow.llm.licence_scans import scan_licences
from doseflow.llm.queries import licence_findings
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import ascii_lower, documents, read_table_rows

LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def compute_expected_result(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for phrase, label in LICENCE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_notices_match_brute_force(spark, corpus_dir):
    actual_df = licence_findings(spark, corpus_dir)
    expected = [
        (row[0], *compute_expected_result(row[1]))
        for row in read_table_rows(corpus_dir)
    ]
    assert_rows_equal(actual_df.drop("labels", "score", "terms"), expected)
    for base_labels, labels, score in collect_tuples(
        actual_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score < 1 if labels else score == 0


def test_phrases_match_whole_words_across_punctuation(spark, folder_of):
    texts = [
        "CC-BY cc\nby, Cc_By",
        "acc by cc bye écc by cc by",
        "© ALL...rights\r\nreserved; general general public license",
    ]
    actual_df = licence_findings(spark, folder_of(documents(spark, texts)))
    expected = [
        (0, 6, 3, 0, 4, "cc-by"),
        (1, 7, 0, None, None, ""),
        (2, 8, 2, 1, 5, "gpl,reserved"),
    ]
    assert_rows_equal(actual_df.drop("labels", "score", "terms"), expected)


def test_spdx_tags_are_parsed_from_raw_text_and_evaluated(spark):
    expected_by_text = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */": (
            "gpl-2.0+,mit,spdx",
            "permissive",
        ),
        "<!-- spdx-license-identifier: MPL-2.0 -->\nMIT License": (
            "mit,mpl-2.0,spdx",
            "weak_copyleft",
        ),
        "SPDX-License-Identifier: MIT OR\nISC": ("spdx", "unknown"),
        "the SPDX license identifier is a tag": ("spdx", None),
        "GNU Lesser General Public License": ("gpl,lgpl", "weak_copyleft"),
        "CC BY-NC 4.0": ("cc-by,cc-by-nc", "restricted"),
    }
    actual_df = scan_licences(documents(spark, expected_by_text)).orderBy("doc_id")
    assert collect_tuples(
        actual_df.selectExpr("array_join(labels, ',')", "terms")
    ) == list(expected_by_text.values())


def test_to_postfix_respects_operator_precedence_and_parentheses():
    assert to_postfix("a OR b AND c WITH d OR e") == "a b c d with and or e or".split()
    assert (
        to_postfix("(" * 5000 + "a OR b" + ")" * 5000 + "AND c")
        == "a b or c and".split()
    )


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only AND BUSL-1.1", LicenceTerms.PERMISSIVE),
        ("(MIT OR GPL-3.0-only) AND BUSL-1.1", LicenceTerms.RESTRICTED),
        (
            "GPL-2.0-only WITH Classpath-exception-2.0 AND CC0-1.0",
            LicenceTerms.WEAK_COPYLEFT,
        ),
        ("GPL-2.0-only WITH Font-exception-2.0", LicenceTerms.COPYLEFT),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-mine", LicenceTerms.RESTRICTED),
        ("MIT AND LicenseRef-mine", LicenceTerms.UNKNOWN),
    ],
)
def test_expression_evaluates_to_most_permissive_alternative(expression, terms):
    assert evaluate(expression).terms == terms


@pytest.mark.parametrize(
    "malformed",
    [
        "",
        "a b",
        "a OR",
        "AND a",
        "(a",
        "a)",
        "()",
        "a (b)",
        "(a OR b) WITH c",
        "a WITH b WITH c",
        "$",
    ],
)
def test_rejects_malformed_expressions(malformed):
    with pytest.raises(ValueError):
        evaluate(malformed)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
