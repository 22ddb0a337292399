"""Command-line entry for scheduled runs: ``spark-submit lendflow/run.py JOB ...``.

JOB is the name of any ``run_<JOB>`` function in :mod:`lendflow.plans`
(for example ``loan_payment_totals`` or ``curate_all_tables``), or
``full_refresh`` / ``stage_sources``, which read CSV source files given as
``--source table=path``, or ``land_<JOB>`` of :mod:`lendflow.streaming`,
which processes every file that has reached ``--landing`` since the last run
(progress kept in ``--checkpoint``, results in ``--sink``). The result is
written as Parquet to ``--out`` (replacing it) or shown on the console.

Examples::

    spark-submit lendflow/run.py curate_all_tables --raw /data/raw --lake /data/lake
    spark-submit lendflow/run.py loan_payment_totals --raw /data/raw --out /data/reports/loans
    spark-submit lendflow/run.py full_refresh --lake /data/lake \\
        --source pagos=/in/pagos.csv --source plazas=/in/plazas.csv ...
    spark-submit lendflow/run.py land_loan_running_totals --landing /in/pagos \\
        --sink /data/lake/stream/loans --checkpoint /data/chk/loans
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def find_job(name: str):
    from lendflow.plans import (
        borrowers,
        curate,
        debts,
        enrich,
        history,
        loans,
        matching,
        models,
        payments,
        people,
        portfolio,
        quality,
        refresh,
        release,
    )

    modules = (curate, enrich, payments, loans, debts, portfolio, borrowers, people, history, matching, quality, models, release, refresh)
    for module in modules:
        job = getattr(module, f"run_{name}", None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def run_stream(spark, args):
    from lendflow.sources.parquet import read_raw
    from lendflow.streaming import decisions, payments

    if not (args.landing and args.sink and args.checkpoint):
        raise SystemExit(f"{args.job} needs --landing, --sink and --checkpoint")
    if args.job == "land_enriched_decisions":
        if not args.raw:
            raise SystemExit("land_enriched_decisions needs --raw for the applications table")
        applications = read_raw(spark, args.raw, "solicitudes")
        return decisions.land_enriched_decisions(spark, args.landing, applications, args.sink, args.checkpoint)
    job = getattr(payments, args.job, None)
    if not callable(job):
        raise SystemExit(f"unknown job {args.job!r}")
    return job(spark, args.landing, args.sink, args.checkpoint)


def main(argv: list[str] | None = None) -> None:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--raw", help="folder holding <table>.parquet raw extracts")
    parser.add_argument("--lake", help="lake root for jobs that write tables")
    parser.add_argument("--source", action="append", default=[], help="table=path of a CSV source file")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--landing", help="folder receiving the files of a streaming job")
    parser.add_argument("--sink", help="result folder of a streaming job")
    parser.add_argument("--checkpoint", help="progress and state folder of a streaming job")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from lendflow.plans import refresh

    spark = SparkSession.builder.appName(f"lendflow-{args.job}").getOrCreate()
    if args.job.startswith("land_"):
        result = run_stream(spark, args)
    elif args.job in ("full_refresh", "stage_sources"):
        if not args.lake or not args.source:
            raise SystemExit(f"{args.job} needs --lake and --source table=path")
        files = dict(item.split("=", 1) for item in args.source)
        result = getattr(refresh, args.job)(spark, files, args.lake)
    else:
        if not args.raw:
            raise SystemExit("--raw is required")
        job = find_job(args.job)
        kwargs = {"lake_root": args.lake} if args.lake and "lake_root" in inspect.signature(job).parameters else {}
        result = job(spark, args.raw, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
