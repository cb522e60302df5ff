"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key key node root score kept spans found labels ids length offset piece start n_words "
    "scope fences block shard seed in_target digest page first _lane _rank"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh sh ing tion".split(),
    "fi": "ka ssa lla mi nen ää kö ui tta yy jo ku vä pu".split(),
    "el": "κα λο μη τι πο ρα σε νυ δι θε".split(),
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


# Nulls in every column, empty and very long texts, special characters, duplicate rows and ids.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", None, None),
    (4, "one", "en", None),
    (
        5,
        "Ünï cödé İ ǅ ß é 😀 漢字 ▁ \x00\x1c\x85 it's  3.14\n\n<|endoftext|>",
        None,
        "a",
    ),
    (6, generate_text(6, 60_000), "en", "a"),
    (7, "x" * 3000 + " 1234567890", "en", "b"),
    (8, generate_text(8, 80), "en", "b"),
    (8, generate_text(8, 80), "en", "b"),
    (8, generate_text(9, 80), "en", "b"),
    (None, generate_text(10, 70), "en", "b"),
    (None, generate_text(8, 80), "en", "b"),
    (None, None, None, None),
    (-(2**63), "12 34 !?", "en", "b"),
]


def documents(spark: SparkSession, rows: Iterable, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of leading columns, or texts with ids 0, 1, 2..."""
    row_tuples = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return create_dataframe(spark, row_tuples, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def build_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def read_table_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def find_component_min_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
