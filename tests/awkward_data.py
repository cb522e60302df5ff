"""Generate a small edge-case dataset that still satisfies the tables' constraints.

All data is synthetic, including the deliberately malformed JSON. Nullable columns are often null,
each is skewed so that one value covers about a third of the rows, and numbers hit boundary values.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doseflow.model import (
    CODE_TABLES,
    CODES_SCHEMA,
    FEED_FIELDS,
    MAIN_TABLES,
    PAGE_RECORDS_KEY,
    UNRECORDED_SITE,
)
from doseflow.sources.feed import FEED_SCHEMA
from tests.builders import build_arrow_table

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'q"\\\t\r\n',
    "%s",
    "～",
    "\U0001f489",
]
_EDGE_CASE_DATES = [
    "2025-01-05T23:30:00-03:00",
    "2025-03-01T00:15+05:30",
    "2025-12-31 23:59:59.999999999Z",
    "2025-06-30 10:00",
    "2026-01-01",
    "2024-02-29",
    "1582-10-10",
    "0001-01-01",
    "9999-12-31",
    "2025-02-29",
    "2025-13-01",
    "2025-01-05T24:00",
    "2025-01-05 00:00:00-03",
    "2025-01-05Z",
    "2025-01-05\n",
    " 2025-01-05",
    "2025-1-5",
    "05/01/2025",
    "",
]
_AGES = [
    "0",
    "1",
    "11",
    "12",
    "17",
    "18",
    "59",
    "60",
    "34.0",
    " 34 ",
    "+7",
    "-1",
    "007",
    "999",
]
_EDGE_CASE_AGES = [
    "2147483647",
    "2147483648",
    "-2147483648",
    "30.5",
    "34.",
    "1e1",
    "\t3",
    "3\n",
    "",
    "x",
]
_CITIES = ["BELO HORIZONTE", "BELO HORIZONTE ", "Belo Horizonte", "BOM JESUS", ""]
_START = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)


def _field_values(field: str) -> list[str]:
    """Return the candidate values for a feed field. Sampling is skewed toward the first."""
    cardinalities = {
        "codigo_documento": 900,
        "codigo_paciente": 120,
        "codigo_cnes_estabelecimento": 40,
    }
    if field in cardinalities:
        return [f"{i:03d}" for i in range(cardinalities[field])] + _EDGE_CASE_STRINGS
    if field == "data_vacina":
        return [
            str(date(2025, 1, 1) + timedelta(days)) for days in range(0, 365, 5)
        ] + _EDGE_CASE_DATES
    if field == "numero_idade_paciente":
        return _AGES + _EDGE_CASE_AGES
    if field == "codigo_lote_vacina":
        return ["ab1", " AB1 ", "\tab1", "ß", "x" * 3000, *_EDGE_CASE_STRINGS]
    if field.startswith("codigo_municipio"):
        return [str(i) for i in range(40)] + [""]
    if field.startswith("nome_municipio"):
        return _CITIES + _EDGE_CASE_STRINGS
    if field == "descricao_local_aplicacao":
        return ["Coxa", UNRECORDED_SITE, UNRECORDED_SITE.upper(), ""]
    if field.startswith(("codigo_", "sigla_uf")):
        return ["1", "2", "01", "3", "4", "", "～", "\U0001f489"]
    return ["usual", *_EDGE_CASE_STRINGS]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.choices = {field: _field_values(field) for field in FEED_FIELDS}

    def value(self, field: str) -> str | None:
        draw = self.random.random()
        if draw < 0.08:
            return None
        return (
            self.choices[field][0]
            if draw < 0.4
            else self.random.choice(self.choices[field])
        )

    def record(self) -> dict:
        return {field: self.value(field) for field in FEED_FIELDS}

    def ids(self, count: int) -> list[int]:
        """Return `count` distinct 64-bit integers, including the minimum and maximum values."""
        return [
            2**63 - 1,
            -(2**63),
            *self.random.sample(range(-(10**6), 10**6), count - 2),
        ]

    def feed(self) -> pa.Table:
        rows: list[dict] = []
        for ordinal in self.ids(900):
            is_duplicate = rows and self.random.random() < 0.25
            arrival_time = _START + timedelta(minutes=30 * self.random.randrange(400))
            delayed_time = arrival_time + timedelta(microseconds=1)
            values = self.random.choice(rows) if is_duplicate else self.record()
            received_at = self.random.choice(
                [arrival_time, arrival_time, arrival_time, delayed_time, None]
            )
            rows.append({**values, "ord": ordinal, "received_at": received_at})
        return build_arrow_table(rows, FEED_SCHEMA)

    def array(self) -> str:
        """Return a JSON array of records in the API's response format."""
        overrides = [
            {},
            {"codigo_documento": 7, "numero_idade_paciente": 34.0, "codigo_vacina": -1},
            {"codigo_documento": 30130010.0, "codigo_lote_vacina": 'x\\":12345678.0,'},
            {
                "envio": {"codigo_documento": "interno"},
                "CODIGO_DOCUMENTO": True,
                "": [1, None],
            },
            {"pos": 1.5, "record": "x", "rejected": None, "a.b": 10**15},
        ]
        records = [
            {
                **{
                    key: value
                    for key, value in self.record().items()
                    if self.random.random() < 0.9
                },
                **self.random.choice(overrides),
            }
            for _ in range(self.random.randint(1, 6))
        ]
        ensure_ascii = self.random.random() < 0.5
        indent = self.random.choice([None, 2])
        return json.dumps(
            records + [{}] * ensure_ascii, ensure_ascii=ensure_ascii, indent=indent
        )

    def broken_array(self) -> str:
        valid = self.array()
        malformed = [
            valid[:-1],
            valid[:-9],
            f"{valid}]",
            f"{valid} x",
            f"{valid},{valid}",
        ]
        mixed_types = [
            f"{valid[:-1]}, {element}]" for element in ("null", "3", '"{}"', "[]")
        ]
        other_cases = ["[]", "null", "{}", '"x"', "[{'a': 1}]", "", " "]
        return self.random.choice([*malformed, *mixed_types, *other_cases])

    def answer(self) -> tuple[int | None, str | None]:
        valid = f'{{"total": [1], "{PAGE_RECORDS_KEY}": {self.array()}}}'
        draw = self.random.random()
        if draw < 0.7:
            return 200, valid
        if draw < 0.85:
            return 200, f'{{"{PAGE_RECORDS_KEY}": {self.broken_array()}}}'
        invalid_bodies = [
            None,
            "",
            "{}",
            "<html>",
            f"[{valid}]",
            valid + valid,
            valid[:-1],
            f"{valid}}}",
        ]
        failed_responses = [(None, None), (None, valid), (206, valid), (500, "")]
        return self.random.choice(
            [(200, body) for body in invalid_bodies] + failed_responses
        )

    def pages(self) -> pa.Table:
        rows = []
        for run_id in self.ids(40):
            for page in [-1, 0, 1, 2, 3, 4, 100, 2**31 - 1]:
                is_typical = 0 <= page < 5
                num_copies = self.random.choice(
                    [0, 1, 1, 1, 1, 1, 1, 2, 3] if is_typical else [0, 0, 0, 1]
                )
                rows += [(run_id, page, *self.answer(), _START)] * num_copies
        self.random.shuffle(rows)
        types = [
            pa.int64(),
            pa.int32(),
            pa.int32(),
            pa.string(),
            pa.timestamp("us", "UTC"),
        ]
        columns = [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)]
        return pa.table(columns, ["run_id", "page", "status", "body", "fetched_at"])

    def files(self) -> pa.Table:
        texts = [self.array() for _ in range(20)] + [
            self.broken_array() for _ in range(49)
        ]
        return pa.table(
            {
                "file_id": self.ids(70),
                "saved_at": [_START] * 70,
                "file_text": [*texts, None],
            }
        )

    def stored_rows(self, table) -> list[dict]:
        fields = {
            column.name: column.field.format(role="paciente")
            for column in table.columns
        }
        hot_key, *other_keys = self.choices[fields[table.key.name]]
        keys = [hot_key, *(key for key in other_keys if self.random.random() < 0.85)]
        rows = [
            {
                **{name: self.value(field) for name, field in fields.items()},
                table.key.name: key,
            }
            for key in keys
        ]
        ages = [None, -1, 0, 11, 12, 17, 18, 59, 60, 2**31 - 1]
        if "idade" in fields:
            return [{**row, "idade": self.random.choice(ages)} for row in rows]
        return rows


def write_edge_case_data(data_dir: Path, seed: int = 1, empty: bool = False) -> None:
    """Write all ten tables to `data_dir` as Parquet. If `empty`, write only their schemas."""
    generator = _DataGenerator(seed)
    code_rows = [
        {"tabela": t.name, **row}
        for t in CODE_TABLES
        for row in generator.stored_rows(t)
    ]
    tables = {
        "dose_feed": generator.feed(),
        "api_pages": generator.pages(),
        "snapshot_files": generator.files(),
        "wh_codigo": build_arrow_table(
            [*code_rows, ("Outra", "1"), ("UF", "1")], CODES_SCHEMA
        ),
    }
    for spec in MAIN_TABLES:
        tables[f"wh_{spec.name.lower()}"] = build_arrow_table(
            generator.stored_rows(spec), spec.schema
        )
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
