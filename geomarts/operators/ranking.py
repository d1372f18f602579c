"""Top-k rows per group.

Spark turns a filter on `row_number` into a limit that every task applies before the shuffle, so
each task shuffles at most `k` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_group(df: DataFrame, keys: Columns, order_by: Columns, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")
