"""Strict parsing of JSON text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

_VALUE_END_PATTERN = r"(?=\s*+[,}\]])"
_NUMBER_PATTERN = (
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_VALUE_END_PATTERN}"
)
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_OTHER_TOKEN_PATTERN = (
    rf'[^"0-9-]++|"{_STRING_CONTENT_PATTERN}"|(?!{_NUMBER_PATTERN})[0-9-][0-9.eE+-]*+'
)

# Common formats for codes and ages, such as 7 and 34.0. Spark preserves their original text.
_PLAIN_NUMBER_PATTERN = rf"(?:[0-9]++|[0-9]{{1,7}}\.[0-9]){_VALUE_END_PATTERN}"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: Column, schema: DataType
) -> DataFrame:
    """Parse `json_col` into `output_col`; null unless it is one complete value matching `schema`.

    On its own, `from_json` returns partial results for malformed JSON, ignores trailing content,
    and coerces a single object to a one-element array. To detect these cases, the input is parsed
    inside an envelope, between two random sentinel keys. Input that is truncated or escapes the
    envelope does not produce the expected keys.
    """
    sentinel_keys = [uuid.uuid4().hex, uuid.uuid4().hex]
    envelope_schema = (
        StructType()
        .add("content", MapType(StringType(), ArrayType(schema)))
        .add("rejected", "string")
    )
    wrapped = concat(
        lit(f'{{"content":{{"{sentinel_keys[0]}":['),
        json_col,
        lit(f'],"{sentinel_keys[1]}":[]}}}}'),
    )
    parsed = col(output_col)
    values = parsed["content"][sentinel_keys[0]]
    is_valid = parsed["rejected"].isNull() & (
        map_keys(parsed["content"]) == lit(sentinel_keys)
    )
    return df.withColumn(
        output_col, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(output_col, when(is_valid & (size(values) == 1), get(values, 0)))


def quote_numbers(json_col: Column, prefix: str = "") -> Column:
    """Quote the numbers in `json_col`, prepending `prefix`, to preserve their original text.

    Spark would read 1.50 as '1.5' and 30130010.0 as '3.013001E7'. The rewrite costs as much as
    parsing, so it is skipped for documents that contain only plain numbers.
    """
    quoted = regexp_replace(
        json_col,
        rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_NUMBER_PATTERN})",
        f'$1"{prefix}$2"',
    )
    needs_quoting = json_col.rlike(
        rf"[:,\[]\s*+(?={_NUMBER_PATTERN})(?!{_PLAIN_NUMBER_PATTERN})"
    )
    return when(needs_quoting, quoted).otherwise(json_col)


def unquote_numbers(json_col: Column, prefix: str) -> Column:
    """Undo `quote_numbers`. No string in the original JSON may start with `prefix`."""
    unquoted = regexp_replace(json_col, f'"{prefix}([^"]*)"', "$1")
    return when(json_col.contains(prefix), unquoted).otherwise(json_col)


def blank_strings(json_col: Column) -> Column:
    """Empty every JSON string value so that a value's type can be inferred from its text."""
    return regexp_replace(
        json_col,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )


def has_no_nulls(array_col: Column) -> Column:
    """Return whether every element of `array_col` is non-null, or null for a null array."""
    return forall(array_col, lambda element: element.isNotNull())
