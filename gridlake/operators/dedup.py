"""Keep the latest record per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right).

    ``order`` lists recency columns, most significant first; rows are ranked
    descending on them with nulls lowest.  A null key value forms its own
    group.  Spark plans ``row_number() == 1`` with a partial group limit
    before the shuffle, so at most one row per key and map task crosses the
    network; a hot key costs one small group per map task, never one big one.
    """
    w = Window.partitionBy(*key).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
