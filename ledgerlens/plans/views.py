"""The six reporting views and the daily calendar.

Views are functions of cleaned and scored DataFrames; ``publish_views``
in ``ledgerlens.plans.jobs`` registers and exports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key, weekday_monday0
from ledgerlens.functions.rounding import percent, round_mean, round_money
from ledgerlens.operators.keys import broadcast_if_small, keep_first, lookup_join


def placed_transactions(tx: DataFrame, types: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions with a known type and branch, their names and the month key; undated rows stay.

    These are the rows of ``vw_fact_transactions`` without the need to score them, for reports that read no score.
    """
    df = lookup_join(tx, types, "TransactionTypeID", {"TypeName": "TypeTransaction"})
    br = broadcast_if_small(branches.select(F.col("BranchID").alias("_bid"), F.col("BranchName").alias("Agence")))
    df = df.join(br, F.col("BranchID") == F.col("_bid"), "inner").drop("_bid")
    return df.withColumn("AnneeMois", month_key("TransactionDate"))


def vw_fact_transactions(flagged: DataFrame, types: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per scored transaction with a known type and branch; undated rows stay."""
    return placed_transactions(flagged, types, branches).select(
        "TransactionID",
        "TransactionDate",
        "AnneeMois",
        "Amount",
        "TypeTransaction",
        "Agence",
        "AccountOriginID",
        "AccountDestinationID",
        "is_weekend",
        "is_night",
        "is_self_transfer",
        "fraud_risk_score",
        "is_suspected_fraud",
    )


def vw_dim_customer_360(
    customers: DataFrame, types: DataFrame, addresses: DataFrame, accounts: DataFrame
) -> DataFrame:
    """One row per cleaned customer: full name, type, city, country, account count, balance.

    Accounts are aggregated per customer before the join, and one address row
    is chosen per ``AddressID`` (lowest ``SourceLine``), so neither repeats a customer.
    """
    per_customer = accounts.groupBy(F.col("CustomerID").alias("_cid")).agg(
        F.count(F.lit(1)).alias("NbComptes"),
        F.sum("Balance").alias("_bal"),
    )
    one_address = keep_first(addresses, ["AddressID"], ["SourceLine"]).select(
        F.col("AddressID").alias("_adr"), F.col("City").alias("Ville"), F.col("Country").alias("Pays")
    )
    df = lookup_join(customers, types, "CustomerTypeID", {"TypeName": "TypeClient"}, how="left")
    df = df.join(one_address, F.col("AddressID") == F.col("_adr"), "left")
    df = df.join(per_customer, F.col("CustomerID") == F.col("_cid"), "left")
    return df.select(
        "CustomerID",
        F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("NomComplet"),
        "DateOfBirth",
        "TypeClient",
        "Ville",
        "Pays",
        F.coalesce(F.col("NbComptes"), F.lit(0)).cast("long").alias("NbComptes"),
        F.coalesce(F.col("_bal"), F.lit(0)).cast("decimal(38,2)").alias("BalanceTotale"),
    )


def vw_dim_account(accounts: DataFrame, types: DataFrame, statuses: DataFrame) -> DataFrame:
    """Accounts whose type and status both match, with their names."""
    df = lookup_join(accounts, types, "AccountTypeID", {"TypeName": "TypeCompte"})
    df = lookup_join(df, statuses, "AccountStatusID", {"StatusName": "StatutCompte"})
    return df.select("AccountID", "CustomerID", "TypeCompte", "StatutCompte", "Balance", "OpeningDate")


def vw_fact_loans(loans: DataFrame, statuses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loans with a known status and account, with the account's customer."""
    df = lookup_join(loans, statuses, "LoanStatusID", {"StatusName": "StatutPret"})
    acc = accounts.select(F.col("AccountID").alias("_aid"), F.col("CustomerID"))
    df = df.join(acc, F.col("AccountID") == F.col("_aid"), "inner")
    return df.select(
        "LoanID", "AccountID", "CustomerID", "StatutPret", "PrincipalAmount", "InterestRate",
        "StartDate", "EstimatedEndDate",
    )


def vw_kpi_monthly_summary(flagged: DataFrame) -> DataFrame:
    """Per month of dated rows: count, total, mean amount, suspects and suspect %."""
    dated = flagged.filter(F.col("TransactionDate").isNotNull())
    agg = dated.groupBy(month_key("TransactionDate").alias("AnneeMois")).agg(
        F.count(F.lit(1)).alias("NbTransactions"),
        F.sum("Amount").alias("_sum"),
        F.count("Amount").alias("_n"),
        F.sum("is_suspected_fraud").cast("long").alias("NbSuspectes"),
    )
    return agg.select(
        "AnneeMois",
        "NbTransactions",
        round_money(F.col("_sum")).alias("MontantTotal"),
        round_mean(F.col("_sum"), F.col("_n")).alias("MontantMoyen"),
        "NbSuspectes",
        percent(F.col("NbSuspectes"), F.col("NbTransactions"), 3).alias("TauxFraudePct"),
    )


def vw_fraud_summary(flagged: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch name: transactions, suspects, mean score and suspect amount."""
    br = broadcast_if_small(branches.select(F.col("BranchID").alias("_bid"), F.col("BranchName").alias("Agence")))
    df = flagged.join(br, F.col("BranchID") == F.col("_bid"), "inner")
    suspect = F.col("is_suspected_fraud") == 1
    agg = df.groupBy("Agence").agg(
        F.count(F.lit(1)).alias("NbTransactions"),
        F.sum("is_suspected_fraud").cast("long").alias("NbSuspectes"),
        F.sum("fraud_risk_score").alias("_score"),
        F.sum(F.when(suspect, F.col("Amount"))).alias("_susp"),
    )
    return agg.select(
        "Agence",
        "NbTransactions",
        "NbSuspectes",
        round_mean(F.col("_score"), F.col("NbTransactions"), value_scale=0).alias("ScoreRisqueMoyen"),
        round_money(F.coalesce(F.col("_susp"), F.lit(0))).alias("MontantSuspectTotal"),
    )


def dim_date(tx: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest transaction date, with
    calendar attributes (weekday Monday 0, full English names)."""
    span = tx.agg(
        F.min(F.to_date("TransactionDate")).alias("_lo"), F.max(F.to_date("TransactionDate")).alias("_hi")
    )
    days = span.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("DateKey")
    )
    d = F.col("DateKey")
    dow = weekday_monday0(d)
    return days.select(
        d,
        F.year(d).alias("Year"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.dayofmonth(d).alias("Day"),
        dow.alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayName"),
        F.quarter(d).alias("Quarter"),
        dow.isin(5, 6).alias("IsWeekend"),
        month_key(d).alias("AnneeMois"),
    )
