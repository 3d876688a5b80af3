"""Strict text parsing as column expressions (no Python on the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  The literal NaN reads as not-a-number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_LITERAL = "NaN"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` (already trimmed) is a decimal number or ``NaN``."""
    return c.rlike(DECIMAL_PATTERN) | (c == F.lit(NAN_LITERAL))


def decimal_or_null(c: Column) -> Column:
    """Trimmed text as a double when it is a decimal number, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def number_list_pattern(n_fields: int) -> str:
    """Anchored pattern of a whole line of ``n_fields`` comma-separated numbers.

    White space may surround the line and every field.  Validating the line with
    one pattern keeps the expression small when Catalyst copies it into pushed
    filters.
    """
    num = r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*"
    return "^" + num + ("," + num) * (n_fields - 1) + "$"


def number_list_values(line: Column) -> Column:
    """Comma-separated fields of a line already known to be valid, as doubles."""
    # try_cast: Catalyst may evaluate this before the validity filter.
    return F.transform(F.split(line, ",", -1), lambda f: strip_ws(f).try_cast("double"))


def parse_number_list(line: Column, n_fields: int) -> tuple[Column, Column]:
    """Split ``line`` into exactly ``n_fields`` comma-separated decimal numbers.

    Returns ``(values, reason)``: ``values`` is an ``array<double>`` when the line
    is valid and null otherwise; ``reason`` names the first rule a line fails
    (``empty``, ``comment``, ``field_count``, ``not_numeric``) or is null.
    """
    trimmed = strip_ws(line)
    fields = F.split(trimmed, ",", -1)
    fields_ok = F.forall(fields, lambda f: is_decimal_text(strip_ws(f)))
    reason = (
        F.when(line.isNull() | (trimmed == ""), F.lit("empty"))
        .when(trimmed.startswith("#"), F.lit("comment"))
        .when(F.size(fields) != n_fields, F.lit("field_count"))
        .when(~fields_ok, F.lit("not_numeric"))
    )
    values = F.when(
        reason.isNull(), F.transform(fields, lambda f: strip_ws(f).try_cast("double"))
    )
    return values, reason


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite (NaN sorts above infinity in Spark)."""
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))
