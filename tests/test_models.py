"""Models judged on held-out data: approval AUC, rate RMSE, segment coverage."""

from __future__ import annotations

import math

import pytest

from lendflow.plans import models
from tests.compare import duck_rows


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    ranked = sorted((s, y) for s, y in pairs)
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for _, y in ranked[i:j] if y)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_auc_helper():
    assert auc([(0.1, False), (0.9, True)]) == 1.0
    assert auc([(0.5, False), (0.5, True)]) == 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approval_model_quality(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = models.run_approval_model(spark, root).collect()
    _, expected = duck_rows(root, "SELECT count(*) FROM solicitudes_procesadas d "
                                  "WHERE solicitud_id % 5 = 0 AND solicitud_id IN (SELECT id FROM solicitudes)")
    assert len(rows) == expected[0][0]
    assert all(r["score"] is not None and 0.0 <= r["score"] <= 1.0 for r in rows)
    assert all(r["solicitud_id"] % 5 == 0 for r in rows)
    assert auc([(r["score"], r["respuesta"]) for r in rows]) >= 0.72


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_model_quality(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = models.run_rate_model(spark, root).collect()
    _, expected = duck_rows(root, "SELECT count(*) FROM (SELECT DISTINCT id, producto, monto, taza FROM solicitudes "
                                  "WHERE taza IS NOT NULL AND id % 5 = 0)")
    assert len(rows) == expected[0][0]
    assert all(r["predicted"] is not None for r in rows)
    rmse = math.sqrt(sum((r["taza"] - r["predicted"]) ** 2 for r in rows) / len(rows))
    assert rmse <= 1.6


def test_borrower_segments_cover_every_borrower(spark, sf001):
    rows = models.run_borrower_segments(spark, sf001).collect()
    _, ids = duck_rows(sf001, "SELECT DISTINCT id FROM destinatarios")
    assert sorted(r["borrower_id"] for r in rows) == sorted(i[0] for i in ids)
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}
    assert len({r["segment"] for r in rows}) > 1


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_repayment_model_quality(spark, data_dir, folder):
    rows = models.run_repayment_model(spark, f"{data_dir}/{folder}").collect()
    assert all(r.loan_id % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    assert len({r.loan_id for r in rows}) == len(rows)
    if len(rows) >= 500:
        assert auc([(r.score, r.repaid) for r in rows]) >= 0.85


def test_repayment_counts_payments_up_to_the_limit_date(spark):
    """Made-up loans: paid in time, a cent short, too late, and without application or limit date."""
    decision = "fecha_aprobado string, fecha_solicitud string, fecha_limite string, monto_solicitado double, monto_aprobado double, solicitud_id bigint, respuesta boolean"
    granted = [("2020-01-02", "2020-01-01", limit, 10.1, 10.1, loan, True) for loan, limit in [(0, "2020-03-01"), (5, "2020-03-01"), (10, "2020-03-01"), (15, None)]]
    paid = [(1, "2020-02-01", 5.05, "[0]"), (2, "2020-03-01", 5.05, "[0]"), (3, "2020-02-01", 10.09, "[5]"), (4, "2020-03-02", 10.1, "[10]"), (5, "2020-02-01", 10.1, "[15]")]
    tables = [
        spark.createDataFrame([(0, 10, "auto", 5.0)], "id bigint, monto bigint, producto string, taza double"),
        spark.createDataFrame(granted, decision),
        spark.createDataFrame(paid, "folio bigint, fecha string, cantidad double, prestamo string"),
    ]
    examples = models.repayment_examples(*tables)
    assert sorted((r.loan_id, r.repaid) for r in examples.collect()) == [(0, True), (5, False), (10, False)]
    assert {r.score for r in models.repayment_model(*tables).collect()} == {0.5}
