"""Dashboard measures and the tables behind its visuals.

Measures are unrounded; ratio measures are fractions and null when the
denominator is 0 or null. They aggregate the reporting views, so a filter on
a dimension flows to a fact through a semi-join and never repeats fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import weekday_monday0


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _suspect() -> Column:
    return F.col("is_suspected_fraud") == 1


def fraud_band(suspects: Column, rows: Column, low: tuple[int, int] = (5, 1000), high: tuple[int, int] = (2, 100)) -> Column:
    """Traffic-light band of ``suspects / rows``, compared as exact fractions:
    green below ``low``, orange from ``low`` to ``high`` inclusive, red above."""
    s, n = suspects.cast("decimal(38,0)"), rows.cast("decimal(38,0)")
    below_low = s * low[1] < n * low[0]
    up_to_high = s * high[1] <= n * high[0]
    return F.when(n == 0, None).when(below_low, "green").when(up_to_high, "orange").otherwise("red")


def balance_measures(dim_account: DataFrame, customer_360: DataFrame) -> DataFrame:
    """Total balance, customer and account counts, balance per customer, active share."""
    acc = dim_account.agg(
        F.sum("Balance").cast("decimal(38,2)").alias("total_balance"),
        F.count_distinct("AccountID").alias("account_count"),
        F.count_distinct(F.when(F.lower(F.col("StatutCompte")) == "active", F.col("AccountID"))).alias("_active"),
    )
    cust = customer_360.agg(F.count_distinct("CustomerID").alias("customer_count"))
    both = acc.crossJoin(cust)  # one row each
    return both.select(
        "total_balance",
        "customer_count",
        "account_count",
        _ratio(F.col("total_balance"), F.col("customer_count")).alias("balance_per_customer"),
        _ratio(F.col("_active"), F.col("account_count")).alias("active_account_share"),
    )


def loan_measures(fact_loans: DataFrame) -> DataFrame:
    """Outstanding and overdue principal, their ratio and the mean rate."""
    overdue = F.lower(F.col("StatutPret")) == "overdue"
    agg = fact_loans.agg(
        F.sum("PrincipalAmount").cast("decimal(38,2)").alias("loan_outstanding"),
        F.sum(F.when(overdue, F.col("PrincipalAmount"))).cast("decimal(38,2)").alias("loan_overdue"),
        F.avg(F.col("InterestRate").cast("double")).alias("avg_interest_rate"),
    )
    return agg.select(
        "loan_outstanding",
        "loan_overdue",
        _ratio(F.col("loan_overdue"), F.col("loan_outstanding")).alias("npl_ratio"),
        "avg_interest_rate",
    )


def _transaction_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount").cast("decimal(38,2)").alias("total_amount"),
        F.avg(F.col("Amount").cast("double")).alias("avg_amount"),
        F.count_if(_suspect()).alias("suspect_count"),
        F.sum(F.when(_suspect(), F.col("Amount"))).cast("decimal(38,2)").alias("suspect_amount"),
        F.avg(F.col("fraud_risk_score").cast("double")).alias("avg_risk_score"),
    ).withColumn("fraud_rate", _ratio(F.col("suspect_count"), F.col("transaction_count")))


def transaction_measures_by_month(fact: DataFrame) -> DataFrame:
    """Transaction and fraud measures per calendar month of dated rows."""
    dated = fact.filter(F.col("TransactionDate").isNotNull())
    out = _transaction_measures(dated.groupBy("AnneeMois"))
    return out.select(
        "AnneeMois", "transaction_count", "total_amount", "avg_amount", "suspect_count", "fraud_rate",
        "suspect_amount", "avg_risk_score",
    )


def _calendar_months(dim_date: DataFrame) -> DataFrame:
    return dim_date.groupBy("AnneeMois").agg(F.trunc(F.min("DateKey"), "month").alias("_month_start"))


def _monthly_amounts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    totals = (
        fact.filter(F.col("TransactionDate").isNotNull())
        .groupBy(F.col("AnneeMois").alias("_m"))
        .agg(F.sum("Amount").cast("decimal(38,2)").alias("total_amount"))
    )
    months = _calendar_months(dim_date)
    return months.join(totals, F.col("AnneeMois") == F.col("_m"), "left").drop("_m")


def amount_month_over_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly total, the previous calendar month's total and the change.

    The previous month is a calendar shift (``add_months``), not the previous
    month with data, so gaps are handled; an empty month after a busy one
    gives a change of -1.
    """
    months = _monthly_amounts(fact, dim_date)
    prev = months.select(
        F.add_months(F.col("_month_start"), 1).alias("_next_start"),
        F.col("total_amount").alias("amount_prev_month"),
    )
    df = months.join(prev, F.col("_month_start") == F.col("_next_start"), "left")
    prev_amt = F.col("amount_prev_month")
    change = F.when(
        prev_amt.isNotNull() & (prev_amt != 0),
        (F.coalesce(F.col("total_amount"), F.lit(0)) - prev_amt).cast("double") / prev_amt.cast("double"),
    )
    return df.select("AnneeMois", "total_amount", "amount_prev_month", change.alias("amount_mom"))


def amount_ytd(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Year-to-date running total per calendar month, restarting each January."""
    months = _monthly_amounts(fact, dim_date)
    w = Window.partitionBy(F.year("_month_start")).orderBy("_month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return months.select("AnneeMois", F.sum("total_amount").over(w).cast("decimal(38,2)").alias("amount_ytd"))


def slice_by_branch_type(
    fact: DataFrame,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59, 999999),
) -> DataFrame:
    """Measures per (branch, transaction type) for transactions dated in [start, end]."""
    ts = F.col("TransactionDate")
    in_range = fact.filter(
        (ts >= F.lit(start).cast("timestamp_ntz")) & (ts <= F.lit(end).cast("timestamp_ntz"))
    )
    out = _transaction_measures(in_range.groupBy("Agence", "TypeTransaction"))
    return out.select(
        "Agence", "TypeTransaction", "transaction_count", "total_amount", "suspect_count", "fraud_rate",
        "avg_risk_score",
    )


def slice_by_customer_type(
    fact: DataFrame, dim_account: DataFrame, customer_360: DataFrame, customer_type: str = "Small Business"
) -> DataFrame:
    """Monthly measures of transactions whose origin account belongs to a
    customer of ``customer_type``. The filter flows dimension -> fact by semi-joins."""
    customers = customer_360.filter(F.col("TypeClient") == customer_type).select(F.col("CustomerID").alias("_cid"))
    accounts = dim_account.join(customers, F.col("CustomerID") == F.col("_cid"), "left_semi").select(
        F.col("AccountID").alias("_aid")
    )
    kept = fact.filter(F.col("TransactionDate").isNotNull()).join(
        accounts, F.col("AccountOriginID") == F.col("_aid"), "left_semi"
    )
    return kept.groupBy("AnneeMois").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_if(_suspect()).alias("suspect_count"),
    )


def activity_heatmap(fact: DataFrame) -> DataFrame:
    """Count and amount per (weekday Monday 0, hour) of dated transactions."""
    dated = fact.filter(F.col("TransactionDate").isNotNull())
    return dated.groupBy(
        weekday_monday0("TransactionDate").alias("weekday"), F.hour("TransactionDate").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("Amount").cast("decimal(38,2)").alias("total_amount"),
    )


def customer_geography(customer_360: DataFrame) -> DataFrame:
    """Customer count and total balance per (country, city)."""
    return customer_360.groupBy("Pays", "Ville").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("BalanceTotale").cast("decimal(38,2)").alias("total_balance"),
    )


def fraud_rate_band_by_branch(fact: DataFrame) -> DataFrame:
    """Fraud rate per branch with its traffic-light band."""
    agg = fact.groupBy("Agence").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if(_suspect()).alias("suspect_count")
    )
    return agg.select(
        "Agence", "transaction_count", "suspect_count",
        _ratio(F.col("suspect_count"), F.col("transaction_count")).alias("fraud_rate"),
        fraud_band(F.col("suspect_count"), F.col("transaction_count")).alias("band"),
    )


def branch_monthly_fraud_trend(fact: DataFrame) -> DataFrame:
    """Fraud rate and band per (branch, month) of dated transactions."""
    dated = fact.filter(F.col("TransactionDate").isNotNull())
    agg = dated.groupBy("Agence", "AnneeMois").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if(_suspect()).alias("suspect_count")
    )
    return agg.select(
        "Agence", "AnneeMois", "transaction_count", "suspect_count",
        _ratio(F.col("suspect_count"), F.col("transaction_count")).alias("fraud_rate"),
        fraud_band(F.col("suspect_count"), F.col("transaction_count")).alias("band"),
    )


def top_risk_per_branch(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-risk transactions of each branch.

    ``row_number() <= n`` plans as a WindowGroupLimit that also runs before the
    shuffle, so a busy branch sends only its local top rows.
    """
    w = Window.partitionBy("Agence").orderBy(
        F.col("fraud_risk_score").desc(), F.col("Amount").desc_nulls_last(), F.col("TransactionID").asc()
    )
    ranked = fact.select(
        "Agence", "TransactionID", "fraud_risk_score", "Amount", "TransactionDate"
    ).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "Agence", "rank", "TransactionID", "fraud_risk_score", "Amount", "TransactionDate"
    )
