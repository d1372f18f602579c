"""Churn prediction for recently active users."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.models.learning import (
    HORIZON,
    active_days,
    compute_activity_features,
    fit_probability_model,
)

_BASELINE_ACTIVITY_RATE = "days_active / (days_known - days_idle + 7)"
_FEATURES = (
    "days_idle",
    "log1p(days_idle)",
    "log1p(active_of_7)",
    "log1p(active_of_14)",
    "ln(active_of_28)",
    "ln(days_known)",
    f"ln({_BASELINE_ACTIVITY_RATE})",
    f"log1p(days_idle * {_BASELINE_ACTIVITY_RATE})",
)


def _recent_users(days: DataFrame, cutoff: date) -> DataFrame:
    return compute_activity_features(days, cutoff).filter(F.col("active_of_28") > 0)


def with_churn_label(
    users: DataFrame, days: DataFrame, cutoff: date, output_col: str = "lapsed"
) -> DataFrame:
    """Add a churn label that is true for users with no activity in the horizon after `cutoff`."""
    in_horizon = F.datediff("date", F.lit(cutoff)).between(1, HORIZON.days)
    retained_users = (
        days.filter(in_horizon)
        .select("user_id", F.lit(False).alias(output_col))
        .distinct()
    )
    return users.join(retained_users, "user_id", "left").fillna({output_col: True})


def predict_churn_risk(
    events: DataFrame, cutoff: date, training_cutoffs: int = 3
) -> DataFrame:
    """Predict churn `risk` over the horizon for users active in the 28 days up to `cutoff`.

    Training examples are user snapshots at `training_cutoffs` earlier dates, spaced one horizon
    apart. Activity features use each user's full history up to the snapshot.
    """
    days = active_days(events.filter(F.col("date") <= cutoff))
    snapshot_dates = (cutoff - n * HORIZON for n in range(1, training_cutoffs + 1))
    examples = (
        with_churn_label(_recent_users(days, day), days, day, "outcome")
        for day in snapshot_dates
    )
    risk = fit_probability_model(reduce(DataFrame.union, examples), _FEATURES)
    return _recent_users(days, cutoff).select(
        "user_id", "days_idle", risk.alias("risk")
    )
