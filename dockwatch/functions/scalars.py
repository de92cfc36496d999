"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType

# Exact money arithmetic: unit costs are decimal(18,5); sums of quantity times
# cost stay decimal and become double only in the output.
EXACT_MONEY = DecimalType(38, 5)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, so comparisons never shift with the session zone."""
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def round_half_away(col: Column | str) -> Column:
    """Round a double to the nearest whole number, halves away from zero, as a long."""
    return F.round(F.col(col) if isinstance(col, str) else col, 0).cast(LongType())


def money_text(col: Column | str) -> Column:
    """'$' followed by the amount rounded to cents with comma thousands separators."""
    amount = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(amount.cast(DoubleType()), 2))


def html_escape(col: Column) -> Column:
    """Escape text for an HTML cell; a null becomes the empty string."""
    text = F.coalesce(col.cast(StringType()), F.lit(""))
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col.cast(StringType()), F.lit(""))


def epoch_seconds(col: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp read as UTC.

    The session zone is UTC (see ``dockwatch.session``), so the cast to an
    instant keeps the wall-clock value.
    """
    return F.unix_seconds(col.cast("timestamp"))


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp read as UTC."""
    return F.unix_micros(col.cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return epoch_seconds(later) - epoch_seconds(earlier)


STRICT_JSON = {"allowSingleQuotes": "false"}


def is_one_json_value(text: F.Column) -> F.Column:
    """Whether a text is a JSON value with nothing after it.

    The parser stops at the end of the first value. Set into a list and into an
    object, the text has to fit both, which no text with a tail does.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT_JSON)["v"]
    return F.coalesce((F.size(listed) == 1) & named.isNotNull(), F.lit(False))
