"""The command-line runner writes a job's result as Parquet."""

from countersign.__main__ import main
from countersign.plans import delivery_plans


def test_runner_writes_the_job_result(spark, small, tmp_path):
    out = str(tmp_path / "split-audit")
    main(["delivery_plans.split_audit", small, out])
    written = spark.read.parquet(out)
    expected = delivery_plans.split_audit(spark, small)
    assert written.columns == expected.columns
    assert sorted(written.collect()) == sorted(expected.collect())
