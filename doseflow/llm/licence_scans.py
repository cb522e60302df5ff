"""Detect licence notices and SPDX tags, and determine the terms that apply to a document.

Text is normalized to a sequence of words so that matching ignores case, punctuation and line
breaks. A single Aho-Corasick pass then finds all phrases and tags, regardless of the number of
patterns. The expression that follows a tag is extracted from the original text and evaluated.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from doseflow.llm.licence_expressions import (
    Licence,
    LicenceTerms,
    evaluate,
    get_licence_terms,
)
from doseflow.llm.tasks import distribute_library, text_or_empty


class Notice(NamedTuple):
    """A lowercase phrase, its label, and the confidence that it indicates a licence."""

    phrase: str
    label: str
    confidence: float = 0.8


BASE_NOTICES = (
    Notice("cc by", "cc-by", 0.6),
    Notice("general public license", "gpl"),
    Notice("all rights reserved", "reserved"),
)

# The names and opening words of common licences.
NOTICES = (
    *BASE_NOTICES,
    Notice("affero general public license", "agpl"),
    Notice("apache license", "apache"),
    Notice("boost software license", "bsl"),
    Notice("bsd license", "bsd"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc0 1 0", "cc0"),
    Notice("creative commons attribution", "cc-by"),
    Notice("creative commons attribution noderivatives", "cc-by-nd"),
    Notice("creative commons attribution noncommercial", "cc-by-nc"),
    Notice("creative commons attribution sharealike", "cc-by-sa"),
    Notice("eclipse public license", "epl"),
    Notice("free documentation license", "gfdl"),
    Notice("isc license", "isc"),
    Notice("lesser general public license", "lgpl"),
    Notice("mit license", "mit"),
    Notice("mozilla public license", "mpl"),
    Notice("open database license", "odbl"),
    Notice("permission is hereby granted free of charge", "mit", 0.9),
    Notice("redistribution and use in source and binary forms", "bsd", 0.9),
    Notice("released into the public domain", "public-domain"),
)

_SPDX_TAG = Notice("spdx license identifier", "spdx", 0.99)
_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:((?:(?!spdx-license)[a-z0-9.:+()\t -])*)", re.IGNORECASE
)

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    [("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(_MATCH_TYPE)),
        ("expressions", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("terms", pa.string()),
        ("score", pa.float64()),
    ]
)


@cache
def _build_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for notice in (*notices, _SPDX_TAG):
        automaton.add_word(f" {notice.phrase} ".encode().decode("latin-1"), notice)
    automaton.make_automaton()
    return automaton


def _find_notices(
    words: list[bytes], notices: tuple[Notice, ...]
) -> Iterator[tuple[int, int, Notice]]:
    """Yield (start word, exclusive end word, notice) for every match, including overlaps."""
    normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
    prev_offset = end = 0
    for end_offset, notice in _build_automaton(notices).iter(normalized_text):
        end += normalized_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield end - notice.phrase.count(" ") - 1, end, notice


def _extract_spdx_expressions(text: bytes, tag_end_indices: set[int]) -> Iterator[str]:
    """Yield the expression after each tag's colon, up to the end of the line or comment."""
    if tag_end_indices:
        for index, word in enumerate(_WORD_PATTERN.finditer(text)):
            if index in tag_end_indices and (
                match := _EXPRESSION_PATTERN.match(text, word.end())
            ):
                yield match[1].decode().strip(" \t.-")


def _evaluate_or_unknown(expression: str) -> Licence:
    try:
        return evaluate(expression)
    except ValueError:
        return Licence(LicenceTerms.UNKNOWN, frozenset())


def _scan_text(text: bytes, notices: tuple[Notice, ...]) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    matches = sorted(
        _find_notices(words, notices), key=lambda match: (match[0], -match[1])
    )
    tag_end_indices = {end - 1 for _, end, notice in matches if notice is _SPDX_TAG}
    expressions = list(dict.fromkeys(_extract_spdx_expressions(text, tag_end_indices)))
    licences = [_evaluate_or_unknown(expression) for expression in expressions]

    # A match nested in a longer one, as in "lesser general public license", contributes no terms.
    terms = [licence.terms for licence in licences]
    max_end = 0
    for _, end, notice in matches:
        if end > max_end and notice is not _SPDX_TAG:
            terms.append(get_licence_terms(notice.label))
        max_end = max(max_end, end)

    distinct_notices = sorted({notice for _, _, notice in matches})
    labels = {notice.label for notice in distinct_notices}.union(
        *[licence.identifiers for licence in licences]
    )
    return {
        "n_words": len(words),
        "matches": [
            (notice.phrase, notice.label, start) for start, _, notice in matches
        ],
        "expressions": expressions,
        "labels": sorted(labels),
        "terms": max(terms).name.lower() if terms else None,
        "score": 1.0 - math.prod(1 - notice.confidence for notice in distinct_notices),
    }


def scan_licences(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return the licence findings for each row of `docs` (`doc_id`, `text`).

    `matches` lists each phrase and tag with the zero-based index of its first word. `expressions`
    holds the SPDX expressions, and `labels` the sorted match labels and expression identifiers.
    `terms` is the most restrictive category found, or null if there is none; a malformed expression
    counts as `unknown`. `score` is the probability that at least one distinct match is a true
    licence statement.

    Texts are scanned without truncation; null and empty texts have no words and score 0. Duplicate
    rows and null ids are preserved. Empty input returns no rows.
    """
    hashable_notices = tuple(notices)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text.as_py(), hashable_notices) for text in texts],
            _FINDINGS_TYPE,
        )

    distribute_library(docs.sparkSession)
    findings = docs.select(
        "doc_id", scan_texts(text_or_empty().cast("binary")).alias("found")
    )
    return findings.select("doc_id", "found.*")
