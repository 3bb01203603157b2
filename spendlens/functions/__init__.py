"""Scalar column helpers shared by the operators.  All are built from Spark built-ins, so
they stay inside whole-stage code generation and never call back into Python."""

from spendlens.functions.numeric import decimal_text, finite, is_finite, nan_to_null, non_negative_finite
from spendlens.functions.timeparse import (
    epoch_seconds_instant,
    floor_to_seconds,
    iso_utc,
    utc_date,
    utc_hour,
)
from spendlens.functions.calendar import calendar_columns

__all__ = [
    "calendar_columns",
    "decimal_text",
    "epoch_seconds_instant",
    "finite",
    "floor_to_seconds",
    "is_finite",
    "iso_utc",
    "nan_to_null",
    "non_negative_finite",
    "utc_date",
    "utc_hour",
]
