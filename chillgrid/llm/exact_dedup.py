"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition is one run of ``(digest, id)``. In each round, groups of
``fan`` runs exchange their rows: a group of merged runs is split by digest into
as many parts as it has runs, so every task holds about one run's rows however
many rounds there are, and a text that fills a third of the table is one row per
run from the first merge on. Only digests travel, never texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.common import PLACE_BITS, numbered, without_rows, work_folder, written

RUN_SCHEMA = "run long, digest string, id long, row_no long, copies long"


def _merger(largest: bool):
    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        """Merge runs into one sorted run with the kept row and the number of copies of each digest."""
        runs = runs.sort_values(["digest", "id", "row_no"], ascending=[True, not largest, True], na_position="last")
        copies = runs.groupby("digest", sort=False)["copies"].transform("sum")
        return runs.assign(copies=copies).drop_duplicates("digest")[["run", "digest", "id", "row_no", "copies"]]

    return merge


def merge_runs(runs: DataFrame, n_runs: int, largest: bool = True, fan: int = 16) -> DataFrame:
    """One row per digest of ``runs`` (columns of ``RUN_SCHEMA``; ``run`` below ``n_runs``)."""
    span = 1
    while True:
        span *= fan
        part = F.pmod(F.xxhash64("digest"), F.lit(span))
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan).cast("long"))
            .groupBy("run", part.alias("part"))
            .applyInPandas(_merger(largest), RUN_SCHEMA)
        )
        if span >= n_runs:
            return runs


def exact_groups(rows: DataFrame, largest: bool = True, fan: int = 16) -> DataFrame:
    """Groups of equal texts among ``rows`` with columns ``row_no``, ``id`` and ``text``.

    Texts are equal when identical; a null text counts as empty. The row with
    the largest (or smallest) id of a group stays; a null id loses to any other,
    and of repeated rows with the same id the first stays. Returns one row per
    input row: row_no, id, keep_id, group_size, kept, text_sha256. An empty
    table gives an empty result.
    """
    folder = work_folder(rows, "exact_groups")
    digests = written(
        rows.select("row_no", "id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), f"{folder}/digests"
    )
    run = F.shiftright("row_no", PLACE_BITS)
    last = digests.agg(F.max(run)).first()[0] or 0
    runs = digests.select(run.alias("run"), "digest", "id", "row_no", F.lit(1).cast("long").alias("copies"))
    kept = merge_runs(runs, last + 1, largest, fan).select(
        "digest", F.col("id").alias("keep_id"), F.col("row_no").alias("keep_row"), F.col("copies").alias("group_size")
    )
    return digests.join(kept, "digest").select(
        "row_no", "id", "keep_id", "group_size", (F.col("row_no") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id."""
    rows = numbered(docs, f"{work_folder(docs, 'drop_exact_duplicates')}/rows")
    groups = exact_groups(rows.select("row_no", F.col(f"doc.{id_col}").alias("id"), F.col(f"doc.{text_col}").alias("text")))
    return without_rows(rows, groups.where(~F.col("kept")))
