"""Text renderings: ISO-8601 event times, JSON payloads and report figures.

All renderings assume the session time zone is UTC (see
``eventflow.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_text(ts: Column) -> Column:
    """UTC time as YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00; the six fraction
    digits are left out when the microseconds are zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(full, r"\.000000$", ""), F.lit("+00:00"))


def iso_text_micros(ts: Column) -> Column:
    """UTC time as YYYY-MM-DDTHH:MM:SS.ffffff+00:00, fraction always shown."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def json_number(x: Column) -> Column:
    """A double as JSON number text; NaN and infinities as bare tokens,
    NULL as null."""
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def json_object(fields: list[tuple[str, Column]], numbers: list[tuple[str, Column]]) -> Column:
    """JSON object text; keys are kept when values are NULL.

    ``fields`` are written by ``to_json`` (strings, integers); ``numbers``
    are doubles spliced in with ``json_number`` so that NaN stays a bare
    token. ``fields`` must not be empty.
    """
    base = F.to_json(F.struct(*[c.alias(k) for k, c in fields]), {"ignoreNullFields": "false"})
    parts = [base.substr(F.lit(1), F.length(base) - 1)]
    for key, col in numbers:
        parts.extend([F.lit(', "' + key + '": '), json_number(col.cast("double"))])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def grouped_integer(n: Column) -> Column:
    """12345 -> '12,345'."""
    return F.format_number(n, 0)


def dollars(x: Column) -> Column:
    """1234.5 -> '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(x, 2))


def time_of_day(ts: Column) -> Column:
    """24-hour HH:MM:SS of a UTC time."""
    return F.date_format(ts, "HH:mm:ss")
