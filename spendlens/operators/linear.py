"""Linear forecasters fitted for every series at once, kept as a table of coefficients.

One aggregation gives each series' means and covariances, which merge across tasks; solving the small system of a
series then needs one row, however long its history is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import utc_date
from spendlens.operators.series import TARGET, TIME


def fit_linear(rows: DataFrame, inputs: Sequence[str], keys: Sequence[str] = ("series_id",), target: str = TARGET) -> DataFrame:
    """Ordinary least squares with intercept per series: the keys, ``row_count``, ``intercept`` and ``coefficients`` (in input order).

    Inputs that are constant or depend on each other get the smallest coefficients of all equally good fits.
    Rows with a null input or target are left out; a series without other rows has no fit.
    """
    moments = _moments(inputs, target)
    sums = rows.dropna(subset=[*inputs, target]).groupBy(*keys).agg(*[m.alias(n) for n, m in moments.items()])
    return _solved(sums, len(inputs), keys)


def fit_nightly(rows: DataFrame, inputs: Sequence[str], keys: Sequence[str] = ("series_id",), target: str = TARGET,
                time_col: str = TIME, min_rows: int = 200) -> DataFrame:
    """The fit that a refit at the start of each UTC day would give: as ``fit_linear``, with the ``day`` it serves.

    ``rows`` are hourly without gaps or nulls.  A day's fit sees the rows whose target hour lies before that day; days with
    fewer than ``min_rows`` of them have none.  Means and covariances run along the history, so each row is read once
    and not once for every later day.
    """
    before = Window.partitionBy(*keys).orderBy("_known").rangeBetween(Window.unboundedPreceding, -1)
    day = F.floor(F.unix_seconds(time_col) / 86_400)
    sums = (rows.withColumns({"day": utc_date(time_col), "_known": F.floor((F.unix_seconds(time_col) + 3_600) / 86_400)})
            .withColumns({n: m.over(before) for n, m in _moments(inputs, target).items()})
            # The first row of a day stands for the day; its own target hour lies within it.
            .where((F.unix_seconds(time_col) % 86_400 < 3_600) & (day == F.col("_known")) & (F.col("row_count") >= min_rows)))
    return _solved(sums, len(inputs), [*keys, "day"])


def _moments(inputs: Sequence[str], target: str) -> dict[str, Column]:
    """Row count, means and covariances, from which a fit follows, as aggregates."""
    pairs = combinations_with_replacement(inputs, 2)
    return {"row_count": F.count(F.lit(1)), "_y": F.avg(target), **{f"_x{i}": F.avg(x) for i, x in enumerate(inputs)},
            **{f"_xx{i}": F.covar_pop(a, b) for i, (a, b) in enumerate(pairs)},
            **{f"_xy{i}": F.covar_pop(x, target) for i, x in enumerate(inputs)}}


def _solved(sums: DataFrame, inputs: int, keys: Sequence[str]) -> DataFrame:
    """Intercept and coefficients of every row of moments."""
    import numpy as np
    import pandas as pd
    ks, pairs = list(keys), list(combinations_with_replacement(range(inputs), 2))
    packed = sums.select(*ks, "row_count", "_y", F.array(*[f"_x{i}" for i in range(inputs)]).alias("_x"),
                         F.array(*[f"_xx{i}" for i in range(len(pairs))]).alias("_xx"), F.array(*[f"_xy{i}" for i in range(inputs)]).alias("_xy"))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for y, x, xx, xy in zip(f["_y"], f["_x"], f["_xx"], f["_xy"]):
                both = np.zeros((inputs, inputs))
                for (i, j), v in zip(pairs, xx):
                    both[i, j] = both[j, i] = v
                size = np.sqrt(np.diag(both))
                size[size == 0] = 1
                slope = np.linalg.pinv(both / np.outer(size, size), rcond=1e-12, hermitian=True) @ (xy / size) / size
                found.append((y - slope @ x, slope.tolist()))
            yield f[[*ks, "row_count"]].assign(intercept=[i for i, _ in found], coefficients=[c for _, c in found])

    types = ", ".join(f"`{k}` {sums.schema[k].dataType.simpleString()}" for k in ks)
    return packed.mapInPandas(solve, f"{types}, row_count long, intercept double, coefficients array<double>")
