"""Loan KPIs over enriched features, planned as partial and final hash aggregates.

Measures are per feature row: a customer with two loans in a group contributes their debt
twice, and defaulted snapshot values enter the means. Currencies are a grouping key and are
never converted. NULL keys form their own groups; NULL values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.cells import month_text

KPI_KEYS = ("date", "payment_period", "currency_type", "evaluation_chan", "category")
KPI_MEASURES = (
    "total_loan_amount",
    "avg_loan_amount",
    "sum_current_debt",
    "avg_interest_rate",
    "min_interest_rate",
    "max_interest_rate",
    "avg_score",
    "avg_monthly_salary",
)


def loan_kpis(features: DataFrame) -> DataFrame:
    """One row per (date, term, currency, channel, category) with the eight KPI measures."""
    return features.groupBy(*KPI_KEYS).agg(
        F.sum("loan_amount").cast("double").alias("total_loan_amount"),
        F.avg("loan_amount").cast("double").alias("avg_loan_amount"),
        F.sum("current_debt").cast("double").alias("sum_current_debt"),
        F.avg("interest_rate").cast("double").alias("avg_interest_rate"),
        F.min("interest_rate").cast("double").alias("min_interest_rate"),
        F.max("interest_rate").cast("double").alias("max_interest_rate"),
        F.avg("health_score").cast("double").alias("avg_score"),
        F.avg("monthly_salary").cast("double").alias("avg_monthly_salary"),
    )


# Feature columns whose sum and number of values a KPI state keeps.
STATE_VALUES = ("loan_amount", "current_debt", "interest_rate", "health_score", "monthly_salary")
STATE_COLUMNS = (*[f"{c}_{part}" for c in STATE_VALUES for part in ("sum", "count")], "interest_rate_min", "interest_rate_max")


def kpi_states(features: DataFrame) -> DataFrame:
    """Mergeable KPI state of each (date, term, currency, channel, category): sums and counts instead of means."""
    return features.groupBy(*KPI_KEYS).agg(
        F.count(F.lit(1)).alias("loans"),
        *[f(c).cast(kind).alias(f"{c}_{part}") for c in STATE_VALUES
          for f, kind, part in ((F.sum, "double", "sum"), (F.count, "long", "count"))],
        F.min("interest_rate").alias("interest_rate_min"),
        F.max("interest_rate").alias("interest_rate_max"),
    )


def measures() -> list[Column]:
    """The eight KPI measures of a state, or of merged states; a measure without values is NULL."""

    def mean(c: str) -> Column:
        return F.try_divide(F.col(f"{c}_sum"), F.col(f"{c}_count"))

    columns = (F.col("loan_amount_sum"), mean("loan_amount"), F.col("current_debt_sum"), mean("interest_rate"),
               F.col("interest_rate_min"), F.col("interest_rate_max"), mean("health_score"), mean("monthly_salary"))
    return [c.alias(name) for c, name in zip(columns, KPI_MEASURES)]


def loan_kpi_periods(states: DataFrame) -> DataFrame:
    """KPIs per calendar month and quarter, merged from daily states; every loan weighs alike.

    States without a date belong to no period.
    """
    period = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period_type"), F.trunc("date", p).alias("period_start")) for p in ("month", "quarter")]))
    keys = ("period_type", "period_start", *KPI_KEYS[1:])
    merge = {"min": F.min, "max": F.max}
    return states.where(F.col("date").isNotNull()).select("*", period.alias("period")).select("*", "period.*").groupBy(*keys).agg(
        F.sum("loans").alias("loans"), *[merge.get(c.rsplit("_", 1)[1], F.sum)(c).alias(c) for c in STATE_COLUMNS],
    ).select(*keys, "loans", *measures())


def loan_kpis_customer_join(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The KPIs of the date-blind join of every snapshot line with every loan line of a customer.

    The grouping key takes ``date`` and ``category`` from the snapshot and term, currency and
    channel from the loan, and every measure is a sum over pairs. Each side is therefore first
    reduced per customer to sums and counts by its own part of the key, and only these
    partial aggregates are joined on the customer: the work grows with customers times
    distinct key parts, never with loans times snapshots, and no pair of lines is built.
    """
    loans = loans.where(F.col("customer_id").isNotNull())
    snaps = snapshots.where(F.col("customer_id").isNotNull())
    loan_parts = loans.groupBy("customer_id", "payment_period", "currency_type", "evaluation_chan").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loan_amount").alias("amount_sum"),
        F.count("loan_amount").alias("amount_n"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rate_n"),
        F.min("interest_rate").alias("rate_min"),
        F.max("interest_rate").alias("rate_max"),
    )
    snap_parts = snaps.groupBy("customer_id", "date", "category").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("current_debt").alias("debt_sum"),
        F.count("current_debt").alias("debt_n"),
        F.sum("health_score").alias("score_sum"),
        F.count("health_score").alias("score_n"),
        F.sum("monthly_salary").alias("salary_sum"),
        F.count("monthly_salary").alias("salary_n"),
    )
    pairs = loan_parts.join(snap_parts, "customer_id", "inner")
    n, m = F.col("n"), F.col("m")
    return pairs.groupBy(*KPI_KEYS).agg(
        F.sum(m * F.col("amount_sum")).alias("total_loan_amount"),
        F.try_divide(F.sum(m * F.col("amount_sum")), F.sum(m * F.col("amount_n"))).alias("avg_loan_amount"),
        F.sum(n * F.col("debt_sum")).alias("sum_current_debt"),
        F.try_divide(F.sum(m * F.col("rate_sum")), F.sum(m * F.col("rate_n"))).alias("avg_interest_rate"),
        F.min("rate_min").alias("min_interest_rate"),
        F.max("rate_max").alias("max_interest_rate"),
        F.try_divide(F.sum(n * F.col("score_sum")).cast("double"), F.sum(n * F.col("score_n"))).alias("avg_score"),
        F.try_divide(F.sum(n * F.col("salary_sum")).cast("double"), F.sum(n * F.col("salary_n"))).alias("avg_monthly_salary"),
    ).select(
        *KPI_KEYS,
        *[F.col(c).cast("double").alias(c) for c in KPI_MEASURES],
    )


def loan_kpis_monthly(features: DataFrame) -> DataFrame:
    """Monthly KPIs per term and currency: loans, amount, mean rate and score, risky loans."""
    return features.groupBy(month_text("date").alias("month"), "payment_period", "currency_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").cast("double").alias("total_loan_amount"),
        F.avg("interest_rate").cast("double").alias("avg_interest_rate"),
        F.avg("health_score").cast("double").alias("avg_score"),
        F.count_if(F.col("risky_customer_flag")).alias("risky_loans"),
    )


def risky_loan_exposure(features: DataFrame) -> DataFrame:
    """Daily volume to risky customers against all enriched loans, per currency."""
    agg = features.groupBy("date", "currency_type").agg(
        F.sum("loan_amount").cast("double").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("risky_customer_flag"), F.col("loan_amount"))), F.lit(0.0))
        .cast("double")
        .alias("risky_amount"),
        F.count_if(F.col("risky_customer_flag")).alias("risky_loans"),
    )
    share = F.when(F.col("total_amount") != 0, F.col("risky_amount") / F.col("total_amount"))
    return agg.select("date", "currency_type", "total_amount", "risky_amount", share.alias("risky_share"), "risky_loans")


def kpi_restatement(published: DataFrame, current: DataFrame) -> DataFrame:
    """Loans and amount of each KPI group in two states of the features, with groups of either state.

    Both states go through one aggregate, so NULL keys meet without a join.
    """
    both = published.select(*KPI_KEYS, "loan_amount", F.lit(True).alias("_old")).unionByName(
        current.select(*KPI_KEYS, "loan_amount", F.lit(False).alias("_old")))
    old = F.col("_old")
    return both.groupBy(*KPI_KEYS).agg(
        F.count_if(old).alias("published_loans"),
        F.count_if(~old).alias("current_loans"),
        F.sum(F.when(old, F.col("loan_amount"))).alias("published_amount"),
        F.sum(F.when(~old, F.col("loan_amount"))).alias("current_amount"),
    )


def kpi_reconciliation(features: DataFrame, kpis: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per loan date: feature rows and amount against the KPI table's total amount."""
    f = features.groupBy("date").agg(
        F.count(F.lit(1)).alias("feature_rows"), F.sum("loan_amount").cast("double").alias("feature_amount")
    )
    k = kpis.groupBy("date").agg(F.sum("total_loan_amount").cast("double").alias("kpi_amount"))
    j = f.join(k, f["date"].eqNullSafe(k["date"]), "left").select(f["date"], "feature_rows", "feature_amount", "kpi_amount")
    a, b = F.col("feature_amount"), F.col("kpi_amount")
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    matches = F.when(a.isNull() & b.isNull(), True).when(a.isNull() | b.isNull(), False).otherwise(close)
    return j.select("date", "feature_rows", "feature_amount", "kpi_amount", matches.alias("matches"))
