"""Hourly alarm volume forecast per alarm type: a recency-weighted profile by hour of the day.

For each alarm type and hour of the day, the forecast for the next UTC day is
the weighted mean of that hour's counts over all days since the first record,
with weight ``decay ** age`` (age 0 = the latest day), and hours without
alarms counted as zero. Because missing hours are zeros, only observed
(type, hour) counts enter the sums: no dense grid of types by hours is built
and nothing is joined crosswise. The 24 output hours per type are generated
from the set of types, also of those long silent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight kept per day of age.
DECAY = 0.7


def profile_weights(days: int, decay: float = DECAY) -> float:
    """Sum of the weights of ``days`` days, the denominator of every forecast."""
    return sum(decay**age for age in range(days))


def seasonal_forecast(hourly: DataFrame, last_day: dt.date, decay: float = DECAY) -> DataFrame:
    """Forecast (alarm, hour, forecast) for the day after ``last_day`` from the days up to it.

    ``hourly`` holds (alarm, t, cnt) with ``t`` the UTC hour start as ``TIMESTAMP_NTZ``.
    """
    day = F.to_date(F.substring(F.col("t").cast("string"), 1, 10))
    past = hourly.where(day <= F.lit(last_day))
    first = past.agg(F.min(day)).first()[0]
    age = F.datediff(F.lit(last_day), day)
    weighted = past.groupBy("alarm", F.hour("t").alias("hod")).agg(
        F.sum(F.col("cnt") * F.pow(F.lit(decay), age)).alias("_w")
    )
    total = profile_weights((last_day - first).days + 1 if first else 1, decay)
    types = past.select("alarm").distinct()
    grid = types.select("alarm", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    target = last_day + dt.timedelta(days=1)
    return grid.join(weighted, ["alarm", "hod"], "left").select(
        "alarm",
        F.concat(F.lit(target.isoformat() + " "), F.lpad(F.col("hod").cast("string"), 2, "0"), F.lit(":00:00")).alias("hour"),
        (F.coalesce(F.col("_w"), F.lit(0.0)) / F.lit(total)).alias("forecast"),
    )
