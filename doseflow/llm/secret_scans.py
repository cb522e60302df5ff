"""Detect and redact credentials.

Three regex patterns match secrets with a known format. Other secrets are detected by entropy: a
window slides over each long run of one character class, its Shannon entropy is updated
incrementally from the counts of the characters that enter and leave, and windows above the class's
threshold are reported unless the candidate matches the allow-list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from doseflow.llm.tasks import distribute_library, text_or_empty


class Span(NamedTuple):
    """The location of a secret as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. Its `secret` group must be at least `min_length` long."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    SecretPattern("access", "(?P<secret>AKIA[A-Z0-9]{14,})", 18),
    SecretPattern("hex", "(?P<secret>[0-9a-f]{16,})", 16),
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for one key alphabet.

    `min_bits` is about three standard deviations below the entropy of a random `window`. A run must
    also contain a character from each of the `mixed` sets, which excludes plain words and numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixed: tuple[str, ...]


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 24, 2.9, ("[0-9]", "[A-Fa-f]")),
    CharacterClass("entropy_base32", "[0-9A-Z]", 20, 3.3, ("[0-9]", "[A-Z]")),
    CharacterClass("entropy_base36", "[0-9a-z]", 24, 3.5, ("[0-9]", "[a-z]")),
    CharacterClass("entropy_base64", "[0-9A-Za-z+/_-]", 20, 3.6, ("[A-Z]", "[a-z]")),
)

# Candidates that fully match one of these patterns are false positives, regardless of entropy.
ALLOW_LIST = (
    r"(?:\w+=)?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # a UUID
    r"sha(?:1|256|384|512)-.*",  # the integrity hash of a public file
    r".*(?i:example|placeholder|abcdefghij|0123456789).*",  # a sample value or an alphabet
    r"[0-9]*(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*",  # a single word with optional surrounding digits
    # Words and numbers in camel case or in a path, with at most one number between two letters.
    r"(?!(?:.*?[A-Za-z][0-9]+(?=[A-Za-z])){2})"
    r"(?:[A-Z]?[a-z]{3,}(?![a-z])|[0-9]+(?![0-9])|[+/_=-]"
    r"|(?<![A-Za-z0-9])(?:[A-Z]+|[A-Z]?[a-z]{1,2})(?=[0-9]*(?![A-Za-z0-9])))+",
)

_CANDIDATE_CHARACTERS = "[A-Za-z0-9+/_=-]"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def iter_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window over `text`, in O(1) time per step."""
    weights = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0

    def update_count(char: str, delta: int) -> float:
        counts[char] += delta
        return weights[counts[char]] - weights[counts[char] - delta]

    for i, char in enumerate(text):
        if i >= window:
            total += update_count(text[i - window], -1)
        total += update_count(char, 1)
        if i >= window - 1:
            yield math.log2(window) - total / window


def _find_high_entropy_spans(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Return merged high-entropy windows, extended over any remainder shorter than a window."""
    spans: list[list[int]] = []
    if all(re.search(pattern, run) for pattern in char_class.mixed):
        window = char_class.window
        for start, entropy in enumerate(iter_window_entropies(run, window)):
            if entropy < char_class.min_bits:
                continue
            if not spans or start >= spans[-1][1] + window:
                spans.append([start if start >= window else 0, 0])
            spans[-1][1] = (
                start + window if start + 2 * window <= len(run) else len(run)
            )
    return spans


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and by entropy.

    The regexes in `allow_list` suppress entropy findings, but never pattern matches. A pattern
    match's span covers only the secret. With `whole_matches` it covers the full match, so an
    assignment's span starts at its name.
    """

    allow_list: Sequence[str] = ALLOW_LIST
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    whole_matches: bool = False

    @property
    def _candidates(self) -> str:
        return f"{_CANDIDATE_CHARACTERS}{{{min(char_class.window for char_class in self.classes)},}}"

    def spans(self, text: str) -> list[Span]:
        """Return all secret spans, sorted by start and then by kind in declaration order.

        An entropy span is reported only if it includes characters that are not already covered.
        """
        matches = [
            (rule.kind, match)
            for rule in SECRET_PATTERNS
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match["secret"]) >= rule.min_length
        ]
        match_group = 0 if self.whole_matches else "secret"
        findings = [Span(kind, *match.span(match_group)) for kind, match in matches]
        covered = np.zeros(len(text), bool)
        for _, match in matches:
            covered[slice(*match.span("secret"))] = True
        for span in self._random_spans(text):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                findings.append(span)
        return sorted(findings, key=lambda span: span.start)

    def _random_spans(self, text: str) -> Iterator[Span]:
        for candidate in re.finditer(self._candidates, text):
            if any(re.fullmatch(pattern, candidate[0]) for pattern in self.allow_list):
                continue
            for char_class in self.classes:
                run_pattern = re.compile(
                    f"{char_class.alphabet}{{{char_class.window},}}"
                )
                for run in run_pattern.finditer(text, *candidate.span()):
                    for start, end in _find_high_entropy_spans(run[0], char_class):
                        yield Span(
                            char_class.kind, run.start() + start, run.start() + end
                        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the `spans` of each text. A single regex prefilter skips texts with no candidate."""
        patterns = [
            self._candidates,
            *(rule.pattern.replace("?P<secret>", "") for rule in SECRET_PATTERNS),
        ]
        has_candidate = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()
        return [
            self.spans(texts[i].as_py()) if matched else []
            for i, matched in enumerate(has_candidate)
        ]


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` (kind, start, end) found in its `text`.

    An assignment's span covers only its value, unless the scanner sets `whole_matches`. Texts are
    scanned in full regardless of length; null and empty texts have no spans. There is one output
    row per input row, including duplicates and null ids, so empty input gives an empty result.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _SPANS_TYPE)

    distribute_library(docs.sparkSession)
    return docs.select("doc_id", find_spans(text_or_empty()).alias("spans"))


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start > last_end or not parts:
            parts += [text[last_end : span.start], marker]
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in `text` with `marker`, preserving all rows and columns of `docs`.

    Overlapping or adjacent spans share one marker. Nulls and texts without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        indexed_spans = enumerate(scanner.scan(texts))
        redacted = [
            _redact_spans(texts[i].as_py(), spans, marker) if spans else None
            for i, spans in indexed_spans
        ]
        return pa.array(redacted, pa.string())

    distribute_library(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact_or_null(text_or_empty()), "text"))
