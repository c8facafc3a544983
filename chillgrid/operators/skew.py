"""A join for facts of which a few keys hold a large share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 8


def salted_left_join(facts: DataFrame, dimension: DataFrame, on: Column, salts: int = SALTS) -> DataFrame:
    """``facts`` left-joined to ``dimension`` on ``on``, with each key dealt out to ``salts`` tasks.

    Adaptive execution splits a hot key only when both sides are shuffled for
    the join alone. A dimension that a window has already grouped by the key is
    not, so its rows are repeated per salt instead, which is cheap as it is the
    small side. The result is that of the plain join.
    """
    dealt = facts.withColumn("__salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)).cast("int"))
    repeated = dimension.withColumn("__dimension_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, on & (F.col("__salt") == F.col("__dimension_salt")), "left").drop("__salt", "__dimension_salt")
