"""Cleaning and enrichment jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from lendflow.plans import curate, enrich
from tests.compare import assert_same_rows

CASES = {
    "clean_banks": (curate.run_clean_banks, curate.CLEAN_BANKS_SQL),
    "clean_plazas": (curate.run_clean_plazas, curate.CLEAN_PLAZAS_SQL),
    "clean_borrowers": (curate.run_clean_borrowers, curate.CLEAN_BORROWERS_SQL),
    "clean_applications": (curate.run_clean_applications, curate.CLEAN_APPLICATIONS_SQL),
    "clean_decisions": (curate.run_clean_decisions, curate.CLEAN_DECISIONS_SQL),
    "clean_payments": (curate.run_clean_payments, curate.CLEAN_PAYMENTS_SQL),
    "borrowers_expanded": (enrich.run_borrowers_expanded, enrich.BORROWERS_EXPANDED_SQL),
    "applications_expanded": (enrich.run_applications_expanded, enrich.APPLICATIONS_EXPANDED_SQL),
    "payments_typed": (enrich.run_payments_typed, enrich.PAYMENTS_TYPED_SQL),
    "product_rate_range": (enrich.run_product_rate_range, enrich.PRODUCT_RATE_RANGE_SQL),
    "plaza_name_per_code": (enrich.run_plaza_name_per_code, enrich.PLAZA_NAME_PER_CODE_SQL),
    "address_split": (enrich.run_address_split, enrich.ADDRESS_SPLIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    run, query = CASES[name]
    assert_same_rows(run(spark, sf001), sf001, query)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_dir, name):
    root = f"{data_dir}/odd"
    run, query = CASES[name]
    assert_same_rows(run(spark, root), root, query)
