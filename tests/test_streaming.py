"""Streaming jobs on small hand-built feeds: copies across batches, restarts, late rows."""

from __future__ import annotations

import datetime as dt

from lendflow.sources.tables import RAW_SCHEMAS
from lendflow.streaming import payments as jobs


def _ts(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2019, 1, day, hour, 30)


# Made-up payment rows: folio 2 is delivered twice (second copy in the next
# file), folio 4 has no readable loan, folio 5 arrives 20 days after it was paid.
FIRST = [
    (1, "2019-01-01", 100.0, "[17]", "cajero", _ts(2)),
    (2, "2019-01-01", 50.0, "[17]", "ventanilla", _ts(2, 10)),
]
SECOND = [
    (2, "2019-01-01", 50.0, "[17]", "ventanilla", _ts(2, 10)),
    (3, "2019-01-02", None, "[8]", "cajero", _ts(3)),
    (4, "2019-01-02", 10.0, "[]", "cajero", _ts(3, 11)),
    (5, "2018-12-14", 70.0, "[8]", "transferencia", _ts(3, 12)),
]


def _land(spark, rows, source):
    spark.createDataFrame(rows, RAW_SCHEMAS["pagos"]).coalesce(1).write.mode("append").parquet(source)


def test_typed_payments_once_per_slip_across_restart(spark, scratch):
    source, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(spark, FIRST, source)
    first = jobs.land_typed_payments(spark, source, sink, ck)
    assert sorted(r.folio for r in first.collect()) == [1, 2]
    _land(spark, SECOND, source)
    again = jobs.land_typed_payments(spark, source, sink, ck)
    again = jobs.land_typed_payments(spark, source, sink, ck)
    rows = {r.folio: r for r in again.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[4].SOLICITUD_ID is None and rows[3].SOLICITUD_ID == 8


def test_loan_and_daily_totals(spark, scratch):
    source = f"{scratch}/src"
    _land(spark, FIRST, source)
    jobs.land_loan_running_totals(spark, source, f"{scratch}/loans", f"{scratch}/ck1")
    jobs.land_daily_payment_totals(spark, source, f"{scratch}/days", f"{scratch}/ck2")
    _land(spark, SECOND, source)
    loans = jobs.land_loan_running_totals(spark, source, f"{scratch}/loans", f"{scratch}/ck1", compact=True)
    days = jobs.land_daily_payment_totals(spark, source, f"{scratch}/days", f"{scratch}/ck2", compact=True)
    assert sorted(tuple(r) for r in loans.collect()) == [(8, 2, 70.0), (17, 2, 150.0)]
    assert sorted(tuple(r) for r in days.collect()) == [
        (dt.date(2018, 12, 14), 1, 70.0),
        (dt.date(2019, 1, 1), 2, 150.0),
        (dt.date(2019, 1, 2), 2, 10.0),
    ]


def test_late_audit_and_hourly_arrivals(spark, scratch):
    source = f"{scratch}/src"
    _land(spark, FIRST, source)
    _land(spark, SECOND, source)
    late = jobs.land_late_payment_audit(spark, source, f"{scratch}/late", f"{scratch}/ck1").collect()
    assert [(r.folio, r.days_late) for r in late] == [(5, 20)]
    hours = jobs.land_hourly_arrivals(spark, source, f"{scratch}/hours", f"{scratch}/ck2").collect()
    by_hour = {r.hour_start: (r.rows, r.folios) for r in hours}
    assert by_hour[dt.datetime(2019, 1, 2, 10)] == (2, 1)
    assert sum(v[0] for v in by_hour.values()) == 6


def test_decisions_enriched_on_arrival(spark, scratch):
    from lendflow.streaming.decisions import land_enriched_decisions

    # Made-up applications: id 10 appears twice (an amendment); decision 99 names no application.
    apps = spark.createDataFrame(
        [
            (10, "2017-01-03", "2017-01-04", "2018-01-03", 50000, "básico", 4.1, "3", "2018-01-03", "Dr. Ana"),
            (10, "2017-01-03", "2017-01-04", "2018-02-03", 50000, "básico", 4.1, "3", "2018-02-03", "Dr. Ana"),
            (11, "2017-02-01", "2017-02-02", "2018-02-01", 20000, "pyme", 9.5, None, "2018-02-01", "Luis"),
        ],
        RAW_SCHEMAS["solicitudes"],
    )
    first = [("2017-01-10", "2017-01-05", "2018-01-03", 50000.7, 50000.0, 10, True)]
    second = [
        ("2017-02-30", "2017-02-03", "2018-02-01", 20000.0, 0.0, 11, False),
        ("2017-01-11", "2017-01-05", "2018-01-03", 1.0, 1.0, 99, True),
    ]
    source, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    spark.createDataFrame(first, RAW_SCHEMAS["solicitudes_procesadas"]).write.mode("append").parquet(source)
    assert land_enriched_decisions(spark, source, apps, sink, ck).count() == 2
    spark.createDataFrame(second, RAW_SCHEMAS["solicitudes_procesadas"]).write.mode("append").parquet(source)
    rows = land_enriched_decisions(spark, source, apps, sink, ck).collect()
    got = sorted((r.SOLICITUD_ID, r.PRODUCTO, r.NOMBRE_SOLICITANTE, r.FECHA_APROBADO, r.MONTO_SOLICITADO) for r in rows)
    assert got == [
        (10, "basico", "Ana", dt.date(2017, 1, 10), 50000),
        (10, "basico", "Ana", dt.date(2017, 1, 10), 50000),
        (11, "pyme", "Luis", None, 20000),
        (99, None, None, dt.date(2017, 1, 11), 1),
    ]


def test_compacted_changes_read_the_same(spark, scratch):
    from lendflow.streaming.feed import compact_changes, latest_changes

    source, sink, ck = f"{scratch}/src", f"{scratch}/loans", f"{scratch}/ck"
    _land(spark, FIRST, source)
    jobs.land_loan_running_totals(spark, source, sink, ck)
    assert compact_changes(spark, sink, ["loan_id"]) == 0
    _land(spark, SECOND, source)
    after = sorted(tuple(r) for r in jobs.land_loan_running_totals(spark, source, sink, ck).collect())
    assert after == [(8, 2, 70.0), (17, 2, 150.0)]
    compact_changes(spark, sink, ["loan_id"])
    compact_changes(spark, sink, ["loan_id"])
    again = sorted(tuple(r) for r in latest_changes(spark, sink, ["loan_id"]).select("loan_id", "payments", "paid").collect())
    assert again == after


def test_event_time_ignores_the_session_zone(spark):
    from pyspark.sql import functions as F

    from lendflow.streaming.feed import arrival_instant, instant_to_wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        # 02:30 on 2017-04-02 does not exist in that zone (clocks moved forward).
        values = [dt.datetime(2017, 4, 2, 2, 30, 0, 123456), dt.datetime(2017, 10, 29, 1, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 1)]
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        rows = df.select(
            "t",
            F.unix_micros(arrival_instant("t")).alias("micros"),
            instant_to_wall_clock(arrival_instant("t")).alias("back"),
            instant_to_wall_clock(F.window(arrival_instant("t"), "1 hour").start).alias("hour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        assert r.micros == round(r.t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert r.back == r.t
        assert r.hour == r.t.replace(minute=0, second=0, microsecond=0)


def test_files_held_up_for_days_are_counted_and_replays_change_nothing(spark, scratch):
    """Made-up feed: a newest slip first, then one received four days earlier, then a copy of it."""
    source, held_up = f"{scratch}/src", (7, "2019-01-15", 30.0, "[17]", "cajero", _ts(16))
    totals = []
    for rows in ([(6, "2019-01-19", 20.0, "[17]", "cajero", _ts(20))], [held_up], [held_up], []):
        if rows:
            _land(spark, rows, source)
        loans = jobs.land_loan_running_totals(spark, source, f"{scratch}/loans", f"{scratch}/ck1").first()
        hours = jobs.land_hourly_arrivals(spark, source, f"{scratch}/hours", f"{scratch}/ck2").collect()
        totals.append((loans.payments, loans.paid, sum(r.rows for r in hours), sum(r.folios for r in hours)))
    assert totals == [(1, 20.0, 1, 1), (2, 50.0, 2, 2), (2, 50.0, 3, 2), (2, 50.0, 3, 2)]
