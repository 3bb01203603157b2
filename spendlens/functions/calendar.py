"""Calendar features of an hourly time stamp, in UTC."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import col
from spendlens.functions.timeparse import utc_date, utc_hour

CALENDAR_FEATURES = ["hour", "day_of_week", "day_of_month", "is_weekend",
                     "hour_sin", "hour_cos", "dow_sin", "dow_cos"]


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """hour, day_of_week (Monday 0 .. Sunday 6), day_of_month, is_weekend and the
    sine/cosine encodings of hour/24 and day_of_week/7."""
    t = col(ts)
    hour = utc_hour(t)
    day = utc_date(t)
    dow = F.weekday(day)
    two_pi = 2.0 * math.pi
    return {
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(day),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        "hour_sin": F.sin(F.lit(two_pi) * hour / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(two_pi) * hour / F.lit(24.0)),
        "dow_sin": F.sin(F.lit(two_pi) * dow / F.lit(7.0)),
        "dow_cos": F.cos(F.lit(two_pi) * dow / F.lit(7.0)),
    }
