"""Numeric coercion and finiteness tests.

Spark treats NaN as a value (``NaN >= 0`` is true) while the billing and telemetry rules
treat it as missing, so every rule that says "finite" goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import col

# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite (null stays false)."""
    x = col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def finite(c: Column | str) -> Column:
    """The value when finite, else null."""
    x = col(c)
    return F.when(is_finite(x), x)


def non_negative_finite(c: Column | str) -> Column:
    """True when the value is finite and >= 0."""
    x = col(c)
    return is_finite(x) & (x >= 0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; everything else (infinities included) passes."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def decimal_text(c: Column | str) -> Column:
    """Read decimal text (outer white space removed) as a double; other text gives null."""
    t = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))
