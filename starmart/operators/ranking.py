"""Latest row per key, top-k and top-k per group, planned to shrink data before any shuffle.

``rank() == 1`` and ``row_number() <= k`` filters over a window are planned by Spark with a
``WindowGroupLimit`` on the map side, so each task forwards only its local leaders per key. A key
holding a large share of all rows therefore sends at most (tasks x ties) rows across the network,
and the final window sees only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Every row at its key's greatest ``order`` value, ties all kept; NULL keys and orders drop out."""
    keys = [key] if isinstance(key, str) else list(key)
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.where(present).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a single TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
