"""Live jobs on a processing-time trigger: they run, stop on time and resume."""

import pytest
from pyspark.sql import functions as F

from countersign.plans import delivery_plans, stream_plans
from countersign.session import new_work_folder
from countersign.streaming.runner import RUN_SECONDS_CONF, TRIGGER_CONF
from tests.conftest import spark_rows


@pytest.fixture
def continuous(spark):
    spark.conf.set(TRIGGER_CONF, "1 second")
    spark.conf.set(RUN_SECONDS_CONF, "25")
    yield
    spark.conf.unset(TRIGGER_CONF)
    spark.conf.unset(RUN_SECONDS_CONF)


def test_continuous_reconcile_emits_closed_windows_only(spark, small, continuous):
    work = new_work_folder(spark, "continuous-reconcile")
    live = stream_plans.stream_reconcile(spark, small, work=work)
    got = set(spark_rows(live))
    want = set(spark_rows(delivery_plans.reconcile(spark, small)))
    assert got and got <= want
    # Windows still open when the run stopped are in the checkpointed state, not in the output.
    last = delivery_plans.reconcile(spark, small).agg(F.max("window_start")).first()[0]
    assert all(r[2] < last for r in got)


def test_continuous_discovery_stops_itself(spark, small, continuous):
    work = new_work_folder(spark, "continuous-discovery")
    out = stream_plans.stream_bounded_discovery(spark, small, work=work).collect()
    assert out and len({r.stop_msg_id for r in out}) == 1
