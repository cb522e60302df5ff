"""Date and weekday expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, dayofweek, expr, get, lit

# Weekday labels used in reports, starting with Sunday.
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
_SECONDS_PER_DAY = 24 * 60 * 60


def _utc_date_sql(timestamp_expr: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / {_SECONDS_PER_DAY})))"


def dose_day_sql(text_col: str) -> str:
    """Return the SQL expression for `dose_day`, also used to define the SQL UDF of that name.

    A plain cast would accept too many formats and apply the session time zone. Instead, the format
    is validated first, and the date part is used as is unless the value has a UTC offset.
    """
    offset_timestamp = (
        f"concat(substr({text_col}, 1, 16), ':00', substr({text_col}, -6))"
    )
    return f"""
        CASE WHEN {text_col} RLIKE r'{_ISO_DATETIME_PATTERN}' THEN
            CASE
                WHEN octet_length({text_col}) > 10 AND substr({text_col}, -6, 1) IN ('+', '-')
                THEN {_utc_date_sql(f"try_cast({offset_timestamp} AS TIMESTAMP_LTZ)")}
                ELSE try_cast({text_col} AS DATE)
            END
        END"""


def dose_day(text_col: str) -> Column:
    """Parse `text_col` from YYYY-MM-DD[(T| )HH:MM[:SS[.fraction]][Z|(+|-)HH:MM]] to a UTC date.

    Return null for invalid dates and for other formats, such as '2025-1-5' and '05/01/2025'.
    """
    return expr(dose_day_sql(text_col))


def days_until(timestamp_col: str, start_date: Column | str) -> Column:
    """Return the number of days from `start_date` to the UTC date of `timestamp_col`."""
    return datediff(expr(_utc_date_sql(timestamp_col)), start_date)


def weekday_number(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def weekday_name(weekday_col: Column | str) -> Column:
    """Map a `weekday_number` to its name, preserving nulls."""
    return get(lit(list(WEEKDAYS)), weekday_col)
