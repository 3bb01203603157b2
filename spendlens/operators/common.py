"""Helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Fail naming every required column the frame lacks."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"{what} is missing required columns: {', '.join(absent)}")


def global_stats(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """Whole-table aggregates as scalar-subquery columns.

    The aggregate runs once as a partial + final aggregation and its single row is
    handed to every task as a constant, so no window without keys and no join is needed
    to put a grand total next to each row.
    """
    packed = df.agg(F.struct(*[c.alias(n) for n, c in aggs.items()]).alias("s")).scalar()
    return {n: packed.getField(n) for n in aggs}


def stack(df: DataFrame, keep: Sequence[str], label: str, items: Sequence[tuple[str, Sequence[Column]]],
          names: Sequence[str]) -> DataFrame:
    """Unpivot: one output row per item, each item giving a label and a list of values."""
    rows = F.array(*[F.struct(F.lit(lbl).alias(label), *[v.alias(n) for v, n in zip(vals, names)])
                     for lbl, vals in items])
    return df.select(*keep, F.inline(rows))


def sum_or_zero(c: Column) -> Column:
    """A sum that gives 0 instead of null when nothing qualifies."""
    return F.coalesce(F.sum(c), F.lit(0.0))
