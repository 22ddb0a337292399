"""Likely borrowers of applications whose applicant is registered under a slightly different name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.similarity import similar_sets
from lendflow.plans import sql
from lendflow.plans.borrowers import name_keys
from lendflow.sources.parquet import cut_lineage, read_raw
from lendflow.sources.tables import APPLICATIONS, BORROWERS

LEAST_SIMILARITY = 0.75


def name_words(names: DataFrame) -> DataFrame:
    """``(name, words)``: every distinct name key with its distinct words."""
    words = F.array_distinct(F.filter(F.split("__key", " "), lambda w: w != F.lit("")))
    return names.select(F.col("__key").alias("name"), words.alias("words")).distinct()


def unlinked_applicant_matches(applications: DataFrame, borrowers: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Borrowers with a similar name for each application that no borrower's name equals.

    Names are compared as sets of words, so their order does not matter.
    Distinct names are compared, not rows: an applicant with a million
    applications is one name until the ids are joined back.
    """
    apps = name_keys(applications, "id", "solicitante", "solicitud_id")
    people = name_keys(borrowers, "id", "nombre", "borrower_id")
    linked = apps.join(people.select("__key").distinct(), "__key", "left_semi").select("solicitud_id").distinct()
    unlinked = cut_lineage(apps.join(linked, "solicitud_id", "left_anti"))
    names = cut_lineage(similar_sets(name_words(unlinked), name_words(people), least))
    pairs = (
        unlinked.join(names, F.col("__key") == F.col("left")).select("solicitud_id", "right", "similarity")
        .join(people, F.col("right") == F.col("__key"))
    )
    return pairs.groupBy("solicitud_id", "borrower_id").agg(F.max("similarity").alias("similarity"))


def run_unlinked_applicant_matches(spark: SparkSession, root: str) -> DataFrame:
    return unlinked_applicant_matches(read_raw(spark, root, APPLICATIONS), read_raw(spark, root, BORROWERS))


def _words(x: str) -> str:
    return f"list_distinct(list_filter(string_split({sql.person_key(x)}, ' '), lambda w: w <> ''))"


# Reference SQL over the raw tables: every unlinked name against every borrower's.
UNLINKED_APPLICANT_MATCHES_SQL = f"""
WITH a AS (SELECT DISTINCT id, {sql.person_key('solicitante')} AS k, {_words('solicitante')} AS w FROM solicitudes),
b AS (SELECT DISTINCT id, {sql.person_key('nombre')} AS k, {_words('nombre')} AS w FROM destinatarios),
unlinked AS (SELECT * FROM a WHERE k IS NOT NULL AND id NOT IN (SELECT a.id FROM a JOIN b ON a.k = b.k)),
x AS (SELECT DISTINCT k, w FROM unlinked),
y AS (SELECT DISTINCT k, w FROM b WHERE k IS NOT NULL),
pairs AS (
    SELECT x.k AS xk, y.k AS yk, len(list_intersect(x.w, y.w)) AS shared, len(x.w) + len(y.w) AS total
    FROM x JOIN y ON len(list_intersect(x.w, y.w)) >= 0.75 * greatest(len(x.w), len(y.w))
)
SELECT u.id AS solicitud_id, b.id AS borrower_id, max(shared / (total - shared)) AS similarity
FROM pairs JOIN unlinked u ON u.k = xk JOIN b ON b.k = yk
WHERE shared / (total - shared) >= 0.75
GROUP BY 1, 2"""
