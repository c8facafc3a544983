"""Laws the operators must keep on any input."""

from pyspark.sql import functions as F

from chillgrid.operators import cdc
from chillgrid.plans import queries as q
from tests.support import assert_same_rows


def test_change_state_ignores_input_order(spark, data_root):
    lay = q.layers(spark, f"{data_root}/odd")
    log = lay.feeds.order_changes
    shuffled = log.repartition(7, F.rand(3)).orderBy(F.rand(5))
    a = cdc.current_state(log, cdc.ORDER_KEY)
    b = cdc.current_state(shuffled, cdc.ORDER_KEY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_gross_equals_line_gross(spark, data_root):
    lay = q.layers(spark, f"{data_root}/odd")
    lines = lay.sales_lines.agg(F.sum("gross_sales")).first()[0]
    daily = lay.sales_daily.agg(F.sum("gross_sales")).first()[0]
    assert abs(lines - daily) <= 1e-6 * abs(lines)


def test_breached_never_exceeds_observed(spark, data_root):
    monthly = q.cold_chain_monthly(spark, f"{data_root}/odd")
    assert monthly.where("breached_trips > observed_trips or breached_trips < 0").count() == 0
    assert monthly.where("excursion_rate_pct < 0 or excursion_rate_pct > 100").count() == 0


def test_versions_never_overlap_and_match_current(spark, data_root):
    lay = q.layers(spark, f"{data_root}/odd")
    v = lay.outlet_history_versions
    a, b = v.alias("a"), v.alias("b")
    overlap = a.join(b, (F.col("a.outlet_code") == F.col("b.outlet_code")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0
    cur = v.where("is_current").select("outlet_code", "__seq")
    live = lay.current_outlets.select("outlet_code", "__seq")
    assert cur.exceptAll(live).count() == 0 and live.exceptAll(cur).count() == 0
