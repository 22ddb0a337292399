"""The command-line entry runs a named job and writes its result."""

from __future__ import annotations

import pytest

from lendflow import run


def test_runs_a_report_to_parquet(spark, sf0001, scratch):
    run.main(["loan_payment_totals", "--raw", sf0001, "--out", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["loan_id", "payments", "paid", "first_paid", "last_paid"]
    assert written.count() > 0


def test_writing_job_uses_the_lake(spark, sf0001, scratch):
    run.main(["product_rate_range", "--raw", sf0001, "--lake", f"{scratch}/lake", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/lake/curated/prestamos_productos_tasa").count() == spark.read.parquet(f"{scratch}/out").count()


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        run.find_job("no_such_job")


def test_runs_a_streaming_job_twice(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{sf0001}/pagos.parquet").write.parquet(landing)
    args = ["land_loan_running_totals", "--landing", landing, "--sink", f"{scratch}/sink",
            "--checkpoint", f"{scratch}/chk", "--out", f"{scratch}/out"]
    run.main(args)
    first = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    run.main(args)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == first
    assert len(first) > 0
