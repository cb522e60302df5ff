"""All credentials in these tests are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doseflow.llm.queries import secret_spans
from doseflow.llm.secret_scans import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    iter_window_entropies,
)
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import documents, build_edge_case_documents, read_table_rows

FAKE_SECRET_KEY = "q7Zk2Pw9Xr4Lm8Vt1Bn6Hc3Jd5Fg0Ys"
TEXTS = [
    '😀é API_KEY" : "0123456789abcdef0" AKIA0123456789ABCD AKIA0123456789ABC',
    "token=short-secret=x password=token =abcdefghijklm",
    "ſecret=abcdefghijklm to\u212aen=abcdefghijklm passwd\t=abcdefghijklm apikey:abcdefghijk",
    f"deadbeefdeadbee deadbeefdeadbeef use {FAKE_SECRET_KEY} here",
]


def compute_expected_result(text: str | None) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in matches)
    digest = hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest()
    return counts[0], counts[1], counts[2], digest


def test_known_pattern_detection_matches_brute_force(spark, corpus_dir):
    expected = [
        (row[0], *compute_expected_result(row[1]))
        for row in read_table_rows(corpus_dir)
    ]
    actual_df = secret_spans(spark, corpus_dir)
    assert_rows_equal(actual_df.drop("spans"), expected)
    assert actual_df.filter("spans LIKE '%entropy%'").isEmpty()


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark, folder_of):
    spans = [
        "assign:3:32,hex:15:32,access:34:52",
        "assign:0:20",
        "",
        "hex:16:32,entropy_base64:37:68",
    ]
    expected = [
        (n, *compute_expected_result(text), spans[n]) for n, text in enumerate(TEXTS)
    ]
    assert_rows_equal(secret_spans(spark, folder_of(documents(spark, TEXTS))), expected)


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, folder_of):
    docs = documents(spark, ["my Token = 'abcdefghijkl'"])
    assert collect_tuples(secret_spans(spark, folder_of(docs)), "spans") == [
        ("assign:3:24",)
    ]
    assert collect_tuples(redact_secrets(docs), "text") == [("my Token = '[SECRET]'",)]


def test_known_pattern_detection_matches_brute_force_on_random_text(spark, folder_of):
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "AKIA",
        "0123456789",
        "abcdef",
        *"=:'\" .😀\0\n\ufeff",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    actual_df = secret_spans(spark, folder_of(documents(spark, texts)))
    assert_rows_equal(
        actual_df.drop("spans"),
        [(n, *compute_expected_result(text)) for n, text in enumerate(texts)],
    )


@given(st.text("abcdef01", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window_size):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    expected = [
        compute_entropy(text[i : i + window_size])
        for i in range(len(text) - window_size + 1)
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_spans_cover_random_keys_for_each_alphabet(alphabet):
    rng, n_covered = random.Random(4), 0
    for _ in range(300):
        spans = SecretScanner().spans(f"see {''.join(rng.choices(alphabet, k=40))} now")
        n_covered += {i for span in spans for i in range(span.start, span.end)} == set(
            range(4, 44)
        )
    assert n_covered >= 294


def test_reports_only_high_entropy_part_of_long_string():
    ((_, start, end),) = SecretScanner().spans(
        "Zz" * 100 + FAKE_SECRET_KEY + "Zz" * 100
    )
    assert 185 <= start <= 200 and 200 + len(FAKE_SECRET_KEY) <= end <= 215 + len(
        FAKE_SECRET_KEY
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "3F2504E0-4f89-41D3-9a0c-0305E82C3301",
        f"sha384-{FAKE_SECRET_KEY}",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/JDK17/lib/Quick-Brown_fox",
        "Donaudampfschifffahrtsgesellschaft",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "xyz" * 50_000 + "Q",
    ],
    ids=lambda text: text[:12],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert SecretScanner().spans(f"see {harmless} now") == []


def test_allow_list_does_not_suppress_known_patterns():
    scanner = SecretScanner(allow_list=[f".*{FAKE_SECRET_KEY}"])
    assert scanner.spans(f"{FAKE_SECRET_KEY} token={FAKE_SECRET_KEY}") == [
        ("assign", 38, 69)
    ]


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark):
    redacted_df = redact_secrets(documents(spark, [TEXTS[0], TEXTS[3]]))
    assert sorted(collect_tuples(redacted_df, "text")) == [
        ("deadbeefdeadbee [SECRET] use [SECRET] here",),
        ('😀é API_KEY" : "[SECRET]" [SECRET] AKIA0123456789ABC',),
    ]
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()
    assert_rows_equal(
        redact_secrets(build_edge_case_documents(spark)),
        build_edge_case_documents(spark),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
