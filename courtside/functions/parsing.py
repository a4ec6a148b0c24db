"""Reading provider text as numbers.

Delivered stats are text with padding, ``NA`` markers and stray junk.  A field
reads as a number only when, trimmed of spaces, it is a plain decimal number
(sign, decimal point and exponent allowed); anything else reads as 0.0.

Expressions are written as Spark SQL text and parsed once in the JVM: wide
projections (25 typed columns) are then cheap to build on the driver, and the
result is the same built-in, code-generated expression tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
# An optionally signed whole number.
SIGNED_WHOLE = r"[+-]?[0-9]+"
# An unsigned whole number.
UNSIGNED_WHOLE = r"[0-9]+"


def quoted(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def full_match_sql(text_sql: str, pattern: str) -> str:
    """SQL text: whether the whole of ``text_sql`` matches ``pattern``.

    Anchored at the very end of the text (Java's ``\\z``): Java's ``$`` would
    also accept a trailing line break.
    """
    return f"({text_sql} RLIKE '^(?:{pattern})\\\\z')"


def number_or_zero_sql(name: str) -> str:
    """SQL text: the field as a double, or 0.0 when missing or not a plain number."""
    c = quoted(name)
    return f"CASE WHEN {full_match_sql(f'trim({c})', DECIMAL_NUMBER)} THEN try_cast(trim({c}) AS DOUBLE) ELSE 0.0D END"


def season_number_sql(name: str) -> str:
    """SQL text: the season year from its trimmed text; null when not a whole number."""
    c = quoted(name)
    return f"CASE WHEN {full_match_sql(f'trim({c})', SIGNED_WHOLE)} THEN try_cast(trim({c}) AS INT) END"


def whole_number_sql(name: str) -> str:
    """SQL text: the field as a double when, trimmed, it is an unsigned whole number; else null."""
    c = quoted(name)
    return f"(CASE WHEN {full_match_sql(f'trim({c})', UNSIGNED_WHOLE)} THEN try_cast(trim({c}) AS DOUBLE) END)"


def number_or_zero(name: str) -> Column:
    """The field as a double, or 0.0 when it is missing or not a plain number."""
    return F.expr(number_or_zero_sql(name))


def season_number(name: str) -> Column:
    """The season year from its text, trimmed; null when not a whole number."""
    return F.expr(season_number_sql(name))


def whole_number(name: str) -> Column:
    """The field as a double when, trimmed, it is an unsigned whole number; else null."""
    return F.expr(whole_number_sql(name))
