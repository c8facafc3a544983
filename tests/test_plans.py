"""Plan shapes that matter at scale."""

from chillgrid.plans import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top1_uses_window_group_limit(spark, data_root):
    plan = _plan(q.pos_clean(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_lookups_are_broadcast(spark, data_root):
    plan = _plan(q.sales_lines(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    plan = _plan(q.cold_chain_monthly(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, data_root):
    df = q.order_cycles(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<warehouse_code:string,event_type:string,order_number:string,event_ts:string>" in plan or (
        "scan_id" not in plan.split("ReadSchema")[1].split("\n")[0])


def test_weekly_band_is_an_equi_join(spark, data_root):
    plan = _plan(q.trusted_weekly_sales(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
