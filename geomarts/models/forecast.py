"""Forecast daily event counts per city.

Trend and weekly seasonality are fitted on all cities combined, since most have too little data on
their own. Each city then gets a level, its share of that global curve. The full history is used,
with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import has_valid_coordinates
from geomarts.marts.events import deduplicate_records, with_nearest_city
from geomarts.models.learning import HORIZON

# Half-lives of the decay weights, in days, for the global curve and for the per-city level.
_TREND_HALF_LIFE_DAYS = 21
_SLOW_HALF_LIFE, _FAST_HALF_LIFE = 7, 3


def daily_counts(stage: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count the deduplicated, geocoded records per city and date as `events`."""
    records = deduplicate_records(
        stage.filter(has_valid_coordinates()), "lat", "lon", "date"
    )
    geocoded = with_nearest_city(records, gazetteer).dropna(subset="city")
    return geocoded.groupBy("city", "date").agg(F.count("*").alias("events"))


def _fit_seasonal_trend(totals: dict[int, int], days: np.ndarray) -> np.ndarray:
    """Fit a linear trend times a weekday factor up to day 0, and evaluate it on all `days`.

    Weak priors of no trend and no seasonality keep the fit defined however short the history is.
    """
    past_days = days[days <= 0]
    counts = np.array([totals.get(day, 0) for day in past_days]) + 1.0
    weights = 0.5 ** (-past_days / _TREND_HALF_LIFE_DAYS)

    def fit_trend(values: np.ndarray) -> np.ndarray:
        level = np.average(values, weights=weights)
        mean_day = np.average(past_days, weights=weights)
        slope = (
            weights
            @ ((past_days - mean_day) * values)
            / (weights @ (past_days - mean_day) ** 2 + 100)
        )
        return np.maximum(level + slope * (days - mean_day), level / 10)

    fitted = fit_trend(counts)[: len(past_days)]
    observed, expected = (
        np.bincount(past_days % 7, weights * v, minlength=7) for v in (counts, fitted)
    )
    seasonality = (observed + fitted[-1] / 10) / (expected + fitted[-1] / 10)
    return fit_trend(counts / seasonality[past_days % 7]) * seasonality[days % 7]


def forecast_counts(
    counts: DataFrame, as_of_date: date, days_ahead: int = HORIZON.days
) -> DataFrame:
    """Return a `forecast` per city and day after `as_of_date` from materialized `daily_counts`.

    The level is the median of three estimates: two weighted medians, which are robust to spikes,
    and a fast-decaying mean. After a lasting level shift, the two fast ones override the slow one.
    """
    history = counts.withColumn("day", F.datediff("date", F.lit(as_of_date))).filter(
        "day <= 0"
    )
    totals = dict(history.groupBy("day").sum("events").collect())
    first_day = min(totals, default=0)
    curve = _fit_seasonal_trend(totals, np.arange(first_day, days_ahead + 1))
    expected = F.get(F.lit(curve), F.col("day") - first_day)

    def explode_days(start: int, end: int) -> Column:
        return F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")

    def decay_weight(half_life: int) -> Column:
        return F.ceil(1e9 * F.pow(0.5, -F.col("day") / half_life))

    slow_weight = decay_weight(_SLOW_HALF_LIFE)
    fast_weight = decay_weight(_FAST_HALF_LIFE)
    estimates = F.array(
        F.percentile("share", 0.5, slow_weight),
        F.percentile("share", 0.5, fast_weight),
        F.sum(F.col("share") * fast_weight) / F.sum(fast_weight),
    )
    return (
        history.select("city")
        .distinct()
        .select("city", explode_days(first_day, 0))
        .join(history, ["city", "day"], "left")
        .withColumn("share", F.zeroifnull("events") / expected)
        .groupBy("city")
        .agg(F.sort_array(estimates)[1].alias("level"))
        .select("*", explode_days(1, days_ahead))
        .withColumn("date", F.date_add(F.lit(as_of_date), "day"))
        .withColumn("forecast", F.col("level") * expected)
        .select("city", "date", "forecast")
    )
