"""Top-1 per key: the one rule behind till dedup, telemetry dedup and CDC current state.

``row_number() = 1`` over a key window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task already
keeps just its best row per key. A key holding a large share of all rows
therefore ships at most one row per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def top1_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``ordering``; NULL keys match each other."""
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def greatest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order with NULL lowest: the greatest value wins."""
    return [F.col(c).desc_nulls_last() for c in columns]


def smallest_first(columns: Sequence[str]) -> list[Column]:
    """Ascending order with NULL lowest: NULL wins, then the smallest value."""
    return [F.col(c).asc_nulls_first() for c in columns]


def remaining(df: DataFrame, used: Sequence[str]) -> list[str]:
    """Columns of ``df`` not in ``used``, in table order, for full tie-breaks."""
    taken = set(used)
    return [c for c in df.columns if c not in taken]


def drop_tombstones(current: DataFrame, op_col: str = "__op", delete_op: str = "D") -> DataFrame:
    """Keep keys whose newest change is not a delete; a NULL operation is dropped too."""
    return current.where(F.col(op_col) != delete_op)
