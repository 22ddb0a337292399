"""Models over applications, decisions and payments, trained with Spark ML.

Training and scoring are distributed: feature preparation is DataFrame
expressions, and the estimators aggregate gradients or cluster statistics
across partitions. Examples are split by application id (ids divisible by
five are held out), so every row of an application falls on the same side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.convert import parse_date
from lendflow.functions.text import normalize_product
from lendflow.plans.borrowers import application_borrower_link
from lendflow.plans.loans import DEFAULT_AS_OF, granted_loans
from lendflow.plans.payments import distinct_payments, has_loan_and_date, loan_payment_totals, smallest_text
from lendflow.sources.parquet import cut_lineage, read_raw
from lendflow.sources.tables import APPLICATIONS, BORROWERS, DECISIONS, PAYMENTS

NO_PRODUCT = "(none)"
SEED = 7


def held_out(id_col: str = "id") -> Column:
    """Rows of applications whose id is divisible by five: the evaluation side."""
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def application_features(applications: DataFrame) -> DataFrame:
    """One feature row per application id; when rows of an id disagree the largest values are used."""
    return applications.groupBy("id").agg(
        F.max("monto").alias("monto"),
        F.max("taza").alias("taza"),
        F.coalesce(smallest_text(normalize_product("producto")), F.lit(NO_PRODUCT)).alias("product"),
    ).select(
        "id",
        "product",
        F.log1p(F.greatest(F.col("monto").cast("double"), F.lit(0.0))).alias("log_monto"),
        F.coalesce(F.col("taza"), F.lit(0.0)).alias("taza_filled"),
        F.col("taza").isNull().cast("double").alias("taza_missing"),
        "taza",
    )


def _product_encoding() -> list:
    return [
        StringIndexer(inputCol="product", outputCol="product_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["product_index"], outputCols=["product_vec"], handleInvalid="keep"),
    ]


def approval_model(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """Probability that each held-out decision approves, from its application's features.

    Logistic regression on the product (one-hot), the rate with a
    missing-value indicator and the log of the amount, standardised.
    """
    feats = application_features(applications)
    examples = decisions.select(F.col("solicitud_id").alias("id"), "respuesta").join(feats, "id", "inner")
    # Materialised once: the estimators make several passes over the examples.
    examples = cut_lineage(examples.withColumn("label", F.col("respuesta").cast("double")))
    stages = _product_encoding() + [
        VectorAssembler(inputCols=["product_vec", "taza_filled", "taza_missing", "log_monto"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(examples.filter(~held_out()))
    scored = model.transform(examples.filter(held_out()))
    return scored.select(
        F.col("id").alias("solicitud_id"),
        "respuesta",
        vector_to_array("probability")[1].alias("score"),
    )


def rate_model(applications: DataFrame) -> DataFrame:
    """Predicted interest rate of each held-out application from its product and amount."""
    examples = (
        applications.filter(F.col("taza").isNotNull())
        .select("id", "producto", "monto", "taza")
        .distinct()
        .select(
            "id",
            "taza",
            F.coalesce(normalize_product("producto"), F.lit(NO_PRODUCT)).alias("product"),
            F.log1p(F.greatest(F.col("monto").cast("double"), F.lit(0.0))).alias("log_monto"),
        )
    )
    examples = cut_lineage(examples)
    stages = _product_encoding() + [
        VectorAssembler(inputCols=["product_vec", "log_monto"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="taza", predictionCol="predicted", regParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(examples.filter(~held_out()))
    return model.transform(examples.filter(held_out())).select("id", "taza", "predicted")


SEGMENT_FEATURES = ("applications", "log_requested", "avg_rate", "approval_share", "log_paid", "payments")


def borrower_behaviour(applications: DataFrame, decisions: DataFrame, payments: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Borrowing and repayment figures per registered borrower, through the name link.

    Payments and decisions are first reduced to one row per loan, so joins
    move loans rather than payments.
    """
    per_loan_paid = loan_payment_totals(payments).select(F.col("loan_id").alias("id"), "paid", "payments")
    per_loan_decision = decisions.groupBy(F.col("solicitud_id").alias("id")).agg(
        F.max(F.col("respuesta").cast("int")).alias("approved")
    )
    per_app = applications.groupBy("id").agg(F.max("monto").alias("monto"), F.max("taza").alias("taza"))
    loans = per_app.join(per_loan_decision, "id", "left").join(per_loan_paid, "id", "left")
    links = application_borrower_link(applications, borrowers)
    loans = loans.withColumnRenamed("id", "solicitud_id")
    per_borrower = (
        links.join(loans, "solicitud_id")
        .groupBy("borrower_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum("monto").alias("requested"),
            F.avg("taza").alias("avg_rate"),
            F.avg("approved").alias("approval_share"),
            F.sum("paid").alias("paid"),
            F.sum("payments").alias("payments"),
        )
    )
    everyone = borrowers.select(F.col("id").alias("borrower_id")).distinct()
    return everyone.join(per_borrower, "borrower_id", "left").select(
        "borrower_id",
        F.coalesce("applications", F.lit(0)).cast("double").alias("applications"),
        F.log1p(F.greatest(F.coalesce("requested", F.lit(0)).cast("double"), F.lit(0.0))).alias("log_requested"),
        F.coalesce("avg_rate", F.lit(0.0)).alias("avg_rate"),
        F.coalesce("approval_share", F.lit(0.0)).cast("double").alias("approval_share"),
        F.log1p(F.greatest(F.coalesce("paid", F.lit(0.0)), F.lit(0.0))).alias("log_paid"),
        F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
    )


def borrower_segments(
    applications: DataFrame, decisions: DataFrame, payments: DataFrame, borrowers: DataFrame, k: int = 4
) -> DataFrame:
    """K-means segments of borrowers on standardised borrowing and repayment figures."""
    behaviour = cut_lineage(borrower_behaviour(applications, decisions, payments, borrowers))
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(behaviour)
    return model.transform(behaviour).select("borrower_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


REPAYMENT_FEATURES = (
    "term", "wait", "limit_month", "log_approved", "granted_share", "rate", "log_requested", "decisions", "product_index",
)


def repayment_examples(
    applications: DataFrame, decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Granted loans past their limit date, with what was known when they were granted and whether they were repaid in time.

    ``repaid`` compares payments up to the limit date with the approved amount,
    in cents. Features come from applications and decisions only; a missing one
    is -1, which lies outside all real values.
    """
    loans = granted_loans(decisions).filter(F.col("limit_date") <= F.lit(as_of))
    daily = (
        distinct_payments(payments, has_loan_and_date()).groupBy(F.col("loan_id").cast("long").alias("loan_id"), "paid_on")
        .agg(F.sum(F.round(F.col("amount") * 100)).alias("cents"))
    )
    in_time = (
        daily.join(loans.select("loan_id", "limit_date"), "loan_id").filter(F.col("paid_on") <= F.col("limit_date"))
        .groupBy("loan_id").agg(F.sum("cents").alias("cents"))
    )
    desk = decisions.groupBy(F.col("solicitud_id").alias("loan_id")).agg(
        F.min(parse_date("fecha_solicitud")).alias("asked_on"), F.count(F.lit(1)).cast("double").alias("decisions")
    )
    asked = application_features(applications).withColumnRenamed("id", "loan_id")
    known = loans.join(desk, "loan_id").join(asked, "loan_id", "left").join(in_time, "loan_id", "left")
    missing = F.lit(-1.0)
    return known.select(
        "loan_id",
        (F.coalesce("cents", F.lit(0.0)) >= F.round(F.col("approved") * 100)).alias("repaid"),
        F.coalesce(F.datediff("limit_date", "start_date").cast("double"), missing).alias("term"),
        F.coalesce(F.datediff("start_date", "asked_on").cast("double"), missing).alias("wait"),
        F.months_between("limit_date", F.lit("2000-01-01").cast("date")).alias("limit_month"),
        F.log1p(F.greatest("approved", F.lit(0.0))).alias("log_approved"),
        F.coalesce(F.col("approved") / F.nullif(F.expm1("log_monto"), F.lit(0.0)), missing).alias("granted_share"),
        F.coalesce("taza", missing).alias("rate"),
        F.coalesce("log_monto", missing).alias("log_requested"),
        "decisions",
        F.coalesce("product", F.lit(NO_PRODUCT)).alias("product"),
    )


def repayment_model(
    applications: DataFrame, decisions: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Score from 0 to 1 of each held-out loan for being repaid by its limit date, by boosted trees.

    Where the training loans all ended alike, every loan gets that outcome as score.
    """
    examples = cut_lineage(repayment_examples(applications, decisions, payments, as_of))
    train = examples.filter(~held_out("loan_id")).withColumn("label", F.col("repaid").cast("double"))
    outcomes = [r.label for r in train.select("label").distinct().collect()]
    tested = examples.filter(held_out("loan_id"))
    if len(outcomes) < 2:
        return tested.select("loan_id", "repaid", F.lit(outcomes[0] if outcomes else 0.5).alias("score"))
    stages = [
        StringIndexer(inputCol="product", outputCol="product_index", handleInvalid="keep"),
        VectorAssembler(inputCols=list(REPAYMENT_FEATURES), outputCol="features"),
        GBTClassifier(maxIter=20, maxDepth=4, seed=SEED),
    ]
    scored = Pipeline(stages=stages).fit(train).transform(tested)
    return scored.select("loan_id", "repaid", vector_to_array("probability")[1].alias("score"))


def run_repayment_model(spark: SparkSession, root: str) -> DataFrame:
    return repayment_model(*[read_raw(spark, root, t) for t in (APPLICATIONS, DECISIONS, PAYMENTS)])


def run_approval_model(spark: SparkSession, root: str) -> DataFrame:
    return approval_model(read_raw(spark, root, DECISIONS), read_raw(spark, root, APPLICATIONS))


def run_rate_model(spark: SparkSession, root: str) -> DataFrame:
    return rate_model(read_raw(spark, root, APPLICATIONS))


def run_borrower_segments(spark: SparkSession, root: str) -> DataFrame:
    return borrower_segments(
        read_raw(spark, root, APPLICATIONS),
        read_raw(spark, root, DECISIONS),
        read_raw(spark, root, PAYMENTS),
        read_raw(spark, root, BORROWERS),
    )
