"""Column expressions for parsing ages and assigning age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, when

# Age band labels used in reports.
CHILDREN = "Crianças (0-11)"
ADOLESCENTS = "Adolescentes (12-17)"
ADULTS = "Adultos (18-59)"
ELDERLY = "Idosos (60+)"
UNKNOWN_AGE = "Não Informado"
AGE_BANDS = (CHILDREN, ADOLESCENTS, ADULTS, ELDERLY, UNKNOWN_AGE)

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"


def parse_integer(text_col: str) -> Column:
    """Parse `text_col` as a 32-bit integer ('34', ' 34', '34.0', '-1'), or null if invalid."""
    return regexp_extract(text_col, _INTEGER_PATTERN, 1).try_cast("int")


def age_band_sql(age_col: str) -> str:
    """Return the SQL expression for `age_band`, also used to define the SQL UDF of that name."""
    return f"""
        CASE
            WHEN {age_col} IS NULL THEN '{UNKNOWN_AGE}'
            WHEN {age_col} < 12 THEN '{CHILDREN}'
            WHEN {age_col} < 18 THEN '{ADOLESCENTS}'
            WHEN {age_col} < 60 THEN '{ADULTS}'
            ELSE '{ELDERLY}'
        END"""


def age_band(age_col: str) -> Column:
    """Map an integer age column to its band. There is no range check, so -1 maps to `CHILDREN`."""
    return expr(age_band_sql(age_col))


def life_stage(age_col: str) -> Column:
    """Return the age band, separating infants since their schedule and injection sites differ."""
    return when(col(age_col).between(0, 1), "Bebês (0-1)").otherwise(age_band(age_col))
