"""Text cleaning expressions for raw source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the source files use for a missing value (as pandas' CSV reader
# treats them), compared after stripping white space.
MISSING_TOKENS = ["", "NULL", "NA", "N/A", "NaN", "None"]

# A plain decimal number is an optional sign, digits with an optional fraction
# (or a bare fraction) and an optional exponent; words, `NaN`, `Infinity` and
# Java's `12d` suffix are not numbers. Casting to this decimal type accepts
# exactly such text (after trimming white space), more cheaply than a regex.
DECIMAL_TYPE = "decimal(38,6)"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (Python's str.strip).

    Spark's `trim` removes only spaces, so tabs and newlines need a regex.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def missing_as_null(c: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL for null or a missing-value token, else the text unchanged."""
    return F.when(c.isNull() | strip(c).isin(tokens), F.lit(None).cast("string")).otherwise(c)


def is_decimal(c: Column) -> Column:
    """True when the text, white space trimmed, is a plain decimal number."""
    return c.try_cast(DECIMAL_TYPE).isNotNull()


def to_double(c: Column) -> Column:
    """The text as a double when it is a decimal number (white space trimmed), else NULL."""
    return F.when(is_decimal(c), c.try_cast("double"))


def to_integral(c: Column, target: str = "int") -> Column:
    """A decimal number that is a whole value (12 or 12.0) as an integer, else NULL."""
    d = to_double(c)
    return F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 2.0 ** 31), d.cast(target))


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after stripping."""
    return c.isNull() | (strip(c) == "")
