"""Merged person records and the tables released to analysts."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from lendflow.functions.tokens import keyed_token
from lendflow.plans import people, release
from lendflow.plans.borrowers import application_borrower_link
from lendflow.sources.parquet import read_raw, read_table
from lendflow.sources.tables import RAW_SCHEMAS, schema_of
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(people.run_borrower_master(spark, root), root, people.BORROWER_MASTER_SQL)


def test_parts_of_a_record_stay_together(spark):
    """Two made-up registrations of one person through an account, and one without records."""

    def person(key, address=None, zip_code=None, mail=None, bank=None, account=None):
        return (key, "Ana", address, zip_code, None, " ", None, mail, bank, None, account)

    schema = RAW_SCHEMAS["destinatarios"]
    borrowers = spark.createDataFrame([person(5, account=77), person(3, account=77), person(9), person(9)], schema)
    records = [
        (2, dt.datetime(2020, 1, 1), *person(5, "old street", "01000", "a@example.com", 1, 77)),
        (3, dt.datetime(2020, 1, 1), *person(3, "new street", None, " ", None, 78)),
        (4, dt.datetime(2021, 1, 1), *person(3, " ", "99999", None, 5, None)),
    ]
    keys = schema_of("secuencia bigint, capturado timestamp_ntz")
    extracts = spark.createDataFrame(records + records[:1], type(schema)(keys.fields + schema.fields))
    got = {r.person_id: r for r in people.borrower_master(borrowers, extracts).collect()}
    assert {k: r.registrations for k, r in got.items()} == {3: 2, 9: 1}
    assert tuple(got[3])[2:] == ("Ana", "new street", None, None, None, None, "a@example.com", None, None, 78)
    assert set(tuple(got[9])[2:]) == {None}


@pytest.mark.parametrize("secret", ["made-up test secret", "long " * 30])
def test_tokens_are_keyed_digests(spark, secret):
    names = ["ana", "josé ñ", "", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", keyed_token("name", secret).alias("token")).collect()
    for row in rows:
        expected = None if row.name is None else hmac.new(secret.encode(), row.name.encode(), hashlib.sha256).hexdigest()
        assert row.token == expected
    with pytest.raises(ValueError):
        keyed_token("name", "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_tables_match_as_names_do(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    released = release.run_analyst_release(spark, root, scratch, "made-up test secret")
    borrowers = read_table(spark, scratch, "release", "destinatarios")
    assert released.columns == ["id", "fecha", "monto", "producto", "taza", "token"]
    assert borrowers.columns == ["id", "banco", "plaza", "state", "token"]
    raw = read_raw(spark, root, "solicitudes"), read_raw(spark, root, "destinatarios")
    assert (released.count(), borrowers.count()) == (raw[0].count(), raw[1].count())
    pairs = released.join(borrowers, "token").select(released["id"], borrowers["id"]).distinct()
    assert {tuple(r) for r in pairs.collect()} == {tuple(r) for r in application_borrower_link(*raw).collect()}
    other = release.run_analyst_release(spark, root)
    assert other.join(released, "token").count() == 0
