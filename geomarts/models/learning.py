"""Shared helpers for supervised models: cutoff dates, activity features and logistic regression."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.events import actor_id
from geomarts.marts.events import date_range
from geomarts.sources.scratch import materialize

# Prediction horizon shared by the models.
HORIZON = timedelta(days=14)

# Ridge penalty strength as an equivalent number of examples, so it weakens as the data grows.
_PRIOR_EXAMPLES = 5


def get_max_date(events: DataFrame) -> date:
    """Return the maximum `date`, or the epoch for empty input, where any cutoff is equivalent."""
    return date_range(events)[1] or date(1970, 1, 1)


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct dates on which each user was active."""
    return materialize(
        events.select(actor_id().alias("user_id"), "date").dropna().distinct()
    )


def compute_activity_features(days: DataFrame, cutoff: date) -> DataFrame:
    """Compute each user's recency, tenure and frequency features as of `cutoff`."""
    days_ago = F.datediff(F.lit(cutoff), "date")
    return (
        days.filter(days_ago >= 0)
        .groupBy("user_id")
        .agg(
            F.min(days_ago).alias("days_idle"),
            (F.max(days_ago) + 1).alias("days_known"),
            F.count("*").alias("days_active"),
            *(
                F.count_if(days_ago < lookback).alias(f"active_of_{lookback}")
                for lookback in (7, 14, 28)
            ),
        )
    )


def fit_probability_model(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression on SQL `features` and return the `outcome` probability as a Column.

    One pseudo-example per class, with weight 0.5, is added at the feature means. Together with the
    ridge penalty, this keeps the fit defined for small, single-class and empty training sets.
    """
    # The fit standardizes features, so round off floating-point noise to keep constants constant.
    values = F.array(
        *(F.round(F.expr(feature).cast("double"), 9) for feature in features)
    )
    training = materialize(
        examples.select(values.alias("values"), F.col("outcome").cast("double"))
    )
    mean_exprs = (
        F.round(F.zeroifnull(F.avg(F.col("values")[n])), 9)
        for n in range(len(features))
    )
    num_examples, *means = training.agg(F.count("*"), *mean_exprs).first()
    prior = training.sparkSession.range(0, 2, 1, 1).select(
        F.lit(means), F.col("id").cast("double")
    )
    weighted = training.withColumn("weight", F.lit(1.0)).union(
        prior.withColumn("weight", F.lit(0.5))
    )

    penalty = _PRIOR_EXAMPLES / (num_examples + 1)
    estimator = LogisticRegression(
        labelCol="outcome", weightCol="weight", regParam=penalty
    )
    model = estimator.fit(weighted.withColumn("features", array_to_vector("values")))
    terms = (
        f"{coef:.7g}D * ({feature})"
        for coef, feature in zip(model.coefficients, features)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.7g}D + {' + '.join(terms)})))")
