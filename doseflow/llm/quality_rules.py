"""Quality rules with thresholds fitted per language and source. No Python runs on the executors.

Baselines vary: German words are long, and a code forum is full of symbols. Each signal is therefore
summarised per (lang, source) group in a KLL quantile sketch, and a document is rejected when a
signal lies far outside its group's quartiles. Unlike a percentile cutoff, these Tukey fences reject
nothing from a clean source. Sketches are mergeable, so a hot key costs one sketch per task, and a
small group falls back to the merged sketch of its language, then the corpus, without another pass.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from doseflow.llm.tasks import materialize_and_clean_shuffle, text_or_empty
from doseflow.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics, with flags for whether low or high values count as outliers.

    `least_spread` is a lower bound on the interquartile range. Without it, a group in which most
    documents have no symbols would reject every document that has one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal(
        "letters", "n_letters", "word_chars", 0.07, too_low=True, too_high=False
    ),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all `items` with a non-unique `key`. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return _bind_once(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is first packed into a long (hash in the high bits, position in the low bits), since
    longs sort much faster than strings. Only trigrams that share a hash are then compared as strings,
    which keeps the count exact.
    """

    def trigram_at(index: Column) -> list[Column]:
        return [words[index], words[index + 1], words[index + 2]]

    def pack_trigram(_: Column, index: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(index)).cast("long"), 32).bitwiseOR(index)

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(index)).alias("text"), index.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _find_duplicates_by_key(
        transform(start_words, pack_trigram), lambda packed: shiftright(packed, 32)
    )
    starts = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )["start"]
    positions = flatten(
        transform(starts, lambda index: array(index, index + 1, index + 2))
    )
    return size(array_distinct(positions))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letters": length(text) - regexp_count(text, lit(r"[^\p{L}\p{M}]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _bind_once(
        words,
        lambda words: _bind_once(lines, lambda lines: build_metrics(words, lines)),
    )


def _group_columns() -> list[Column]:
    return [col(name).cast("string") for name in ("lang", "source")]


def compute_quality_metrics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols`, `lang`, `source`, the counts used by signals, and `base_failed`.

    A text fails the base rule if it has fewer than 50 words or over half of its words are in
    repeated trigrams. Words are split on ASCII whitespace; null text has no words.
    """
    # A generator stops the optimizer from inlining this expensive expression into later filters.
    counts = inline_outer(transform(array(text_or_empty()), _compute_text_metrics))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return docs.select(*passthrough_cols, *_group_columns(), counts).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Count the `documents` passing the base rule and sketch their signals per `lang` and `source`.

    Sketches from multiple corpora can be unioned and passed to `fit_thresholds` together.
    """
    sketches = [
        kll_sketch_agg_double(s.value(), _SKETCH_SIZE).alias(s.name) for s in signals
    ]
    valid_df = metrics_df.filter(~col("base_failed"))
    return valid_df.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *sketches
    )


def _scope_join_key(depth: Column | int = 2) -> Column:
    """Build a null-safe join key at the group (2), language (1) or corpus (0) level."""
    return to_json(F.slice(array("lang", "source"), 1, depth)).alias("scope")


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Compute each group's `fences`, `iqr_multiplier` IQRs beyond each signal's quartiles.

    Uses the most specific scope with at least `min_documents`: group, then language, else corpus.
    """

    def compute_fences(signal: QualitySignal) -> Column:
        sketch = kll_merge_agg_double(signal.name, _SKETCH_SIZE)
        q1, q3 = (kll_sketch_get_quantile_double(sketch, lit(q)) for q in (0.25, 0.75))
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        return struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))

    levels_df = materialize_and_clean_shuffle(sketches, "sketches").withColumn(
        "depth", explode(lit([0, 1, 2]))
    )
    scoped_df = levels_df.select(
        "*", _scope_join_key(col("depth")), _scope_join_key().alias("group")
    )
    merged_df = scoped_df.groupBy("scope", "depth").agg(
        F.sum("documents").alias("documents"),
        struct(
            *[compute_fences(signal).alias(signal.name) for signal in signals]
        ).alias("fences"),
    )
    eligible_df = merged_df.filter(
        (col("documents") >= min_documents) | (col("depth") == 0)
    )
    fences_df = materialize_and_clean_shuffle(eligible_df.drop("documents"), "fences")
    candidates_df = lookup_join(
        scoped_df.select("group", "scope"), fences_df, "scope", spread_by="group"
    )
    thresholds = candidates_df.groupBy("group").agg(
        max_by("fences", "depth").alias("fences")
    )
    return materialize_and_clean_shuffle(
        thresholds.withColumnRenamed("group", "scope"), "thresholds"
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add a `kept` flag and `outliers`, a comma-separated list of signals outside their fences."""

    def label_outlier(signal: QualitySignal) -> Column:
        value = signal.value()
        fence = col("fences")[signal.name]
        conditions = [value < fence["low"]] * signal.too_low + [
            value > fence["high"]
        ] * signal.too_high
        return when(reduce(operator.or_, conditions), signal.name)

    joined_df = lookup_join(
        metrics_df.select("*", _scope_join_key()),
        thresholds,
        "scope",
        spread_by="doc_id",
    )
    outliers = concat_ws(",", *map(label_outlier, signals))
    is_valid = ~col("base_failed") & (outliers == "")
    return joined_df.select(
        *metrics_df.columns, is_valid.alias("kept"), outliers.alias("outliers")
    )


def evaluate_quality(
    docs: DataFrame, signals: Sequence[QualitySignal] = SIGNALS, **fit_kwargs
) -> DataFrame:
    """Return metrics and a pass/fail result per row of `docs` (`doc_id`, `text`, `lang`, `source`).

    Null and empty texts fail the base rule, and long texts are not truncated. A null language or
    source is a valid group key. Duplicate rows and null ids are evaluated individually, fences are
    inclusive, and empty input returns no rows. Quartiles are approximate for groups of more than
    2,048 documents, so their fences can vary slightly between runs.
    """
    metrics_df = materialize_and_clean_shuffle(
        compute_quality_metrics(docs, "doc_id"), "measures"
    )
    thresholds = fit_thresholds(
        sketch_signals(metrics_df, signals), signals, **fit_kwargs
    )
    return apply_thresholds(metrics_df, thresholds, signals)


def filter_by_quality(
    docs: DataFrame, signals: Sequence[QualitySignal] = SIGNALS, **fit_kwargs
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns.

    Each row is materialized with its metrics, so they are computed once and only the thresholds are
    joined. Regardless of the rejection rate, text is only shuffled when there are too many groups
    to broadcast their thresholds. Rows with duplicate ids are evaluated individually.
    """
    metrics_df = materialize_and_clean_shuffle(
        compute_quality_metrics(docs, "doc_id", struct("*").alias("row")), "measures"
    )
    thresholds = fit_thresholds(
        sketch_signals(metrics_df, signals), signals, **fit_kwargs
    )
    return (
        apply_thresholds(metrics_df, thresholds, signals).filter("kept").select("row.*")
    )
