"""Codes that point to nothing: columns of the clean tables checked against their master tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_counts(table: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per code of each of ``columns``, as one list: table_name, column_name, code, row_count."""
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in columns)))
    return table.select(pairs.alias("p")).where("p.code is not null").groupBy("p.column_name", "p.code").agg(
        F.count("*").alias("row_count")
    ).select(F.lit(name).alias("table_name"), "column_name", "code", "row_count")


def missing_codes(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], masters: Mapping[str, DataFrame]) -> DataFrame:
    """Every code that occurs in a checked column but not in the master table of that column.

    ``tables`` names each table with its checked columns; ``masters`` has the
    master table by column name. Codes are compared exactly. Rows are counted
    per code before the one anti-join, so a code that fills a table is a single
    row there.
    """
    used = reduce(DataFrame.unionByName, (code_counts(df, name, columns) for name, (df, columns) in tables.items()))
    known = reduce(DataFrame.unionByName, (df.select(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c, df in masters.items()))
    return used.join(known, ["column_name", "code"], "left_anti").select("table_name", "column_name", "code", "row_count")
