"""Tables for analysts, without personal data.

Names are replaced by tokens of their name keys, so applications can still be
matched with borrowers. Every released row is computed from its own source row;
nothing is shuffled.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.text import last_segment, person_key
from lendflow.functions.tokens import keyed_token
from lendflow.sources.parquet import new_workspace, read_raw, read_table, write_table
from lendflow.sources.tables import APPLICATIONS, BORROWERS, RELEASE, RELEASED_APPLICATIONS, RELEASED_BORROWERS

# Session setting that holds the secret of the tokens. Spark hides settings of such names in its logs.
SECRET_SETTING = "spark.lendflow.release.secret"


def released_applications(applications: DataFrame, secret: str) -> DataFrame:
    """Every application row with its amounts and product, and a token for the applicant."""
    return applications.select("id", "fecha", "monto", "producto", "taza", keyed_token(person_key("solicitante"), secret).alias("token"))


def released_borrowers(borrowers: DataFrame, secret: str) -> DataFrame:
    """Every borrower row with bank, plaza and state (NULL for an address without a comma), and a token for the name."""
    state = F.when(F.col("direccion").contains(","), last_segment("direccion"))
    return borrowers.select("id", "banco", "plaza", state.alias("state"), keyed_token(person_key("nombre"), secret).alias("token"))


def publish_analyst_release(applications: DataFrame, borrowers: DataFrame, lake_root: str, secret: str) -> DataFrame:
    """Replace both released tables; returns the applications as written.

    Joining the tables on ``token`` links the same applications and borrowers as
    their names do.
    """
    write_table(released_borrowers(borrowers, secret), lake_root, RELEASE, RELEASED_BORROWERS)
    write_table(released_applications(applications, secret), lake_root, RELEASE, RELEASED_APPLICATIONS)
    return read_table(applications.sparkSession, lake_root, RELEASE, RELEASED_APPLICATIONS)


def run_analyst_release(spark: SparkSession, root: str, lake_root: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish the release under ``secret``, or that of the session setting.

    Without either, a new secret is drawn and forgotten: the two tables match
    each other, but no other release.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    tables = read_raw(spark, root, APPLICATIONS), read_raw(spark, root, BORROWERS)
    return publish_analyst_release(*tables, lake_root or new_workspace(spark, "release"), secret)
