"""Plan shape: no Python in the hot path, filters reach the scan, no one-task window over users."""

from __future__ import annotations

from churnkit.operators.reports import action_queue
from churnkit.operators.risk import priority_ranks
from churnkit.plans import jobs
from churnkit.plans.warehouse import RetentionWarehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_jobs(spark, sf_small):
    wh = RetentionWarehouse.open(spark, sf_small, pin_layers=False)
    for df in (wh.features, wh.scores, wh.report("revenue_loss_summary"), jobs.query_log_metrics(spark, sf_small)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_status_filter_and_pruning_reach_the_scan(spark, sf_small):
    df = jobs.order_rfm(spark, sf_small)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "status" in line]
    assert pushed and "In(status" in pushed[0]
    assert "ReadSchema: struct<order_id:string,user_id:string,status:string,net_amount:decimal(18,2),created_at" in text


def _windows(df):
    """(input columns, arguments) of every Window operator in the formatted plan."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    out, lines = [], text.splitlines()
    for i, line in enumerate(lines):
        if line.endswith(") Window"):
            out.append((lines[i + 1], lines[i + 2]))
    return out


def test_no_unpartitioned_window_over_users(spark, sf_small):
    wh = RetentionWarehouse.open(spark, sf_small)
    plans = (wh.risk, priority_ranks(wh.scores), wh.report("vip_customers"), action_queue(wh.risk, wh.contacts))
    for df in plans:
        windows = _windows(df)
        assert windows
        for inputs, args in windows:
            if "user_id" in inputs:
                # Arguments: [functions], [partition keys], [ordering] when partitioned.
                assert len(args.split("], [")) == 3, args


def test_reports_without_ranks_sort_no_users(spark, sf_small):
    wh = RetentionWarehouse.open(spark, sf_small)
    wh.report("revenue_loss_summary"), wh.report("reengagement_targets")
    assert "risk" not in vars(wh)
