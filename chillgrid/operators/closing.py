"""How published sales figures changed afterwards, and why they differ from the legacy finance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chillgrid.operators import pos, sales
from chillgrid.operators.dedup import greatest_first, remaining, top1_per_key

#: Days after the business date on which its figure is looked at again.
CLOSE_DAYS = (0, 1, 2, 3)


def line_versions(staged: DataFrame) -> DataFrame:
    """Every version of each till line that was once the newest, and the landing day that ended it.

    A version counts from its ``ingest_date`` until the day before
    ``replaced_on`` (null while it still stands), so the clean lines as known at
    the end of any past day are the versions whose span holds that day. Of
    several copies landed on one day only the one that wins is a version, so a
    line has at most one per landing day.
    """
    key = [*pos.LINE_KEY, "ingest_date"]
    daily = top1_per_key(staged, key, greatest_first(["source_file", *remaining(staged, [*key, "source_file"])]))
    following = F.lead("ingest_date").over(Window.partitionBy(*pos.LINE_KEY).orderBy("ingest_date"))
    return daily.withColumn("replaced_on", following)


def sales_close_completeness(staged: DataFrame, uom_packs: DataFrame) -> DataFrame:
    """Gross per business date and channel as known on the day, one to three days later, and now.

    Each figure is what the daily mart would have shown with only the lines
    landed by then; 0 where it would have had no row. One pass over the lines
    serves all days: a version adds to each figure whose day lies in its span.
    """
    # The pack table only decides how often a line counts, as in the mart.
    lines = sales.valid_lines(line_versions(staged)).join(uom_packs.select("sku_code"), "sku_code", "left")
    lines = lines.select(
        F.to_date("event_ts_local").alias("business_date"), "channel", "ingest_date", "replaced_on",
        (F.col("quantity") * F.col("unit_price")).alias("gross"),
    )

    def known(day):
        return (F.col("ingest_date") <= day) & (F.col("replaced_on").isNull() | (day < F.col("replaced_on")))

    figures = {f"gross_day_{n}": known(F.date_add("business_date", n)) for n in CLOSE_DAYS} | {"gross_final": F.col("replaced_on").isNull()}
    seen = F.lit(False)
    for shown in figures.values():
        seen = seen | shown
    return lines.where(seen).groupBy("business_date", "channel").agg(
        *(F.coalesce(F.sum(F.when(shown, F.col("gross"))), F.lit(0.0)).alias(name) for name, shown in figures.items())
    )


def dropped_lines(staged: DataFrame, clean: DataFrame) -> DataFrame:
    """The staged lines that deduplication drops: superseded versions, and all but one of exact copies."""
    return staged.exceptAll(clean.select(*staged.columns))


def finance_variance_bridge(staged: DataFrame, uom_packs: DataFrame, finance: DataFrame) -> DataFrame:
    """The legacy report's method rebuilt per report row, and its gap to trusted sales by cause.

    The legacy method counts lines by landing day and keeps repeats. So per week
    and channel: legacy_method_gross = trusted_gross - landed_outside_gross +
    sold_outside_gross + repeated_gross; what the report shows beyond that is
    ``unexplained_inr``. Lines are summed per day before they meet the weeks.
    """
    clean = pos.pos_clean(staged)
    gross = F.sum(F.col("quantity") * F.col("unit_price")).alias("gross")
    sold = sales.sales_lines(clean, uom_packs).groupBy("business_date", "ingest_date", "channel").agg(F.sum("gross_sales").alias("gross"))
    landed = lambda lines: sales.valid_lines(lines).groupBy(F.col("ingest_date").alias("day"), "channel").agg(gross)

    days = sales.report_week_days(finance).withColumnRenamed("business_date", "day")
    in_week = lambda c: F.col(c).between(F.date_sub("week_ending", 6), F.col("week_ending"))
    outside = lambda c: F.when(F.coalesce(in_week(c), F.lit(False)), 0.0).otherwise(F.col("gross"))
    amounts = lambda df, **named: df.join(days, ["day", "channel"]).select("week_ending", "channel", *(c.alias(n) for n, c in named.items()))
    parts = [
        amounts(sold.withColumn("day", F.col("business_date")), trusted_gross=F.col("gross"), landed_outside_gross=outside("ingest_date")),
        amounts(sold.withColumn("day", F.col("ingest_date")), sold_outside_gross=outside("business_date")),
        amounts(landed(dropped_lines(staged, clean)), repeated_gross=F.col("gross")),
        amounts(landed(staged), legacy_method_gross=F.col("gross")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    names = ["trusted_gross", "landed_outside_gross", "sold_outside_gross", "repeated_gross", "legacy_method_gross"]
    weeks = every.groupBy("week_ending", "channel").agg(*(F.sum(n).alias(n) for n in names))
    rows = finance.select("week_ending", "channel", F.col("gross_sales_inr").alias("finance_gross")).join(weeks, ["week_ending", "channel"], "left")
    return rows.select(
        "week_ending", "channel", *(F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names), "finance_gross",
        (F.col("finance_gross") - F.coalesce("legacy_method_gross", F.lit(0.0))).alias("unexplained_inr"),
    )
