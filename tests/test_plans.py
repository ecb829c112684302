"""Physical plans: one scan of the log, no shuffle of it where none is needed,
pushed-down filters, pruned columns and no Python in the hot path."""

import re

from countersign.plans import delivery_plans, merge_plans, regeneration_plans
from countersign.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and "monitoring_log" in line]


def test_regenerate_all_scans_the_log_once_without_shuffle_or_python(spark, small):
    plan = _plan(regeneration_plans.regenerate_all(spark, small))
    assert len(_log_scans(plan)) == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not re.search(r"EvalPython|PythonUDF|MapInArrow|MapInPandas", plan)
    # Shuffles happen only inside the broadcast side (the small specs table).
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "monitoring_log" not in line


def test_reconcile_reads_only_needed_columns(spark, small):
    plan = _plan(delivery_plans.reconcile(spark, small))
    (scan,) = _log_scans(plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    cols = {part.split(":")[0] for part in schema.split(",")}
    assert cols == {"ts", "cluster_id", "client_type", "topic", "msg_count"}


def test_daily_batches_push_the_arrival_range_to_the_scan(spark, small):
    log = inputs.log(spark, small)
    day = merge_plans.batch_dates(log)[0]
    plan = _plan(merge_plans.daily_batches(log, [day]))
    (scan,) = _log_scans(plan)
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts")
