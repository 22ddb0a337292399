"""One record per real person, merged from all registrations that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.plans.borrowers import borrower_identity_clusters
from lendflow.plans.history import BORROWER_VALUES
from lendflow.sources.parquet import new_workspace, read_raw, read_table, write_table
from lendflow.sources.tables import BORROWER_EXTRACTS, BORROWERS, CURATED, PEOPLE, RAW_SCHEMAS

# Columns that come from one record together: the first decides which one, the others follow it.
PARTS = (
    ("nombre",),
    ("direccion", "cp"),
    ("fecha_nacimiento",),
    ("empleo",),
    ("empleador",),
    ("correo",),
    ("clabe", "banco", "plaza"),
)


def _filled(name: str) -> Column:
    is_text = isinstance(RAW_SCHEMAS[BORROWERS][name].dataType, T.StringType)
    return F.trim(name) != "" if is_text else F.col(name).isNotNull()


def borrower_master(borrowers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each person's registrations and, for each part of the record, its newest known value.

    Borrower ids belong to one person when they share an account or e-mail,
    also through others. Each part comes from the record saved last in which it
    is filled; parts filled in none are NULL. Records are reduced to one row per
    id before they meet their person, so a person with very many records costs
    a row per registration.
    """
    people = borrower_identity_clusters(borrowers).withColumnRenamed("cluster_id", "person_id")
    newest = {f"__{part[0]}": F.max(F.when(_filled(part[0]), F.struct("capturado", "secuencia", *part))) for part in PARTS}
    per_id = extracts.groupBy("id").agg(*[value.alias(name) for name, value in newest.items()])
    merged = (
        people.join(per_id, "id", "left").groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("registrations"), *[F.max(name).alias(name) for name in newest])
    )
    source = {column: f"__{part[0]}" for part in PARTS for column in part}
    return merged.select("person_id", "registrations", *[F.col(source[c])[c].alias(c) for c in BORROWER_VALUES])


def publish_borrower_master(borrowers: DataFrame, extracts: DataFrame, lake_root: str) -> DataFrame:
    """Replace the curated table of persons and return it as written."""
    write_table(borrower_master(borrowers, extracts), lake_root, CURATED, PEOPLE)
    return read_table(borrowers.sparkSession, lake_root, CURATED, PEOPLE)


def run_borrower_master(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    tables = read_raw(spark, root, BORROWERS), read_raw(spark, root, BORROWER_EXTRACTS)
    return publish_borrower_master(*tables, lake_root or new_workspace(spark, "people"))


# Reference SQL over the raw tables.


def _newest(column: str, filled: str) -> str:
    return f"first(e.{column} ORDER BY e.capturado DESC, e.secuencia DESC) FILTER (WHERE {filled}) AS {column}"


_TEXTS = {c: _newest(c, f"trim(e.{c}, ' ') <> ''") for c in ("nombre", "direccion", "fecha_nacimiento", "empleo", "empleador", "correo")}

BORROWER_MASTER_SQL = f"""
WITH RECURSIVE marks AS (
    SELECT id, 'account ' || clabe AS mark FROM destinatarios WHERE clabe IS NOT NULL
    UNION SELECT id, 'mail ' || lower(trim(correo, ' ')) FROM destinatarios WHERE trim(correo, ' ') <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM marks a JOIN marks b ON a.mark = b.mark),
reach AS (
    SELECT id, id AS other FROM destinatarios
    UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other
),
people AS (SELECT id, min(other) AS person_id FROM reach GROUP BY id)
SELECT p.person_id, count(DISTINCT p.id) AS registrations, {_TEXTS['nombre']}, {_TEXTS['direccion']},
       {_newest('cp', "trim(e.direccion, ' ') <> ''")}, {_TEXTS['fecha_nacimiento']}, {_TEXTS['empleo']},
       {_TEXTS['empleador']}, {_TEXTS['correo']}, {_newest('banco', 'e.clabe IS NOT NULL')},
       {_newest('plaza', 'e.clabe IS NOT NULL')}, {_newest('clabe', 'e.clabe IS NOT NULL')}
FROM people p LEFT JOIN extractos_destinatarios e ON e.id = p.id
GROUP BY p.person_id"""
