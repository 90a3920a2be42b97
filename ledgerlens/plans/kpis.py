"""The fifteen KPI statements over cleaned and scored tables.

Amounts are rounded to 2 places and percentages as stated, half away from
zero on exact values. Joins are inner unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key
from ledgerlens.functions.rounding import percent, round_mean, round_money, round_ratio
from ledgerlens.operators.keys import broadcast_if_small, lookup_join
from ledgerlens.operators.risk import RULE_COLUMNS


def _amount_metrics(prefix_count: str, total: str, mean: str, amount: str = "Amount"):
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.sum(amount).alias(f"_{total}"),
        F.count(amount).alias(f"_{mean}_n"),
    ]


def _finish_amounts(df: DataFrame, total: str, mean: str) -> DataFrame:
    return df.withColumns(
        {
            total: round_money(F.col(f"_{total}")),
            mean: round_mean(F.col(f"_{total}"), F.col(f"_{mean}_n")),
        }
    )


def kpi_portfolio_overview(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers with accounts, their accounts, total and mean balance."""
    cust = customers.select(F.col("CustomerID").alias("_cid"))
    df = accounts.join(cust, F.col("CustomerID") == F.col("_cid"), "inner")
    agg = df.agg(
        F.count_distinct("_cid").alias("nb_clients"),
        F.count_distinct("AccountID").alias("nb_comptes"),
        F.sum("Balance").alias("_sum"),
        F.count("Balance").alias("_n"),
    )
    return agg.select(
        "nb_clients",
        "nb_comptes",
        round_money(F.col("_sum")).alias("balance_totale"),
        round_mean(F.col("_sum"), F.col("_n")).alias("balance_moyenne_compte"),
    )


def kpi_balance_by_type_status(accounts: DataFrame, types: DataFrame, statuses: DataFrame) -> DataFrame:
    """Accounts and balances per (account type, status)."""
    df = lookup_join(accounts, types, "AccountTypeID", {"TypeName": "type_compte"})
    df = lookup_join(df, statuses, "AccountStatusID", {"StatusName": "statut_compte"})
    agg = df.groupBy("type_compte", "statut_compte").agg(*_amount_metrics("nb_comptes", "balance_totale", "balance_moyenne", "Balance"))
    agg = _finish_amounts(agg, "balance_totale", "balance_moyenne")
    return agg.select("type_compte", "statut_compte", "nb_comptes", "balance_totale", "balance_moyenne").orderBy(
        F.col("balance_totale").desc_nulls_last(), "type_compte", "statut_compte"
    )


def kpi_account_status_share(accounts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of all cleaned accounts (unknown statuses included in the total) per status."""
    total = accounts.agg(F.count(F.lit(1)).alias("_total"))  # one row
    df = lookup_join(accounts, statuses, "AccountStatusID", {"StatusName": "statut_compte"})
    agg = df.groupBy("statut_compte").agg(F.count(F.lit(1)).alias("nb_comptes"))
    agg = agg.crossJoin(F.broadcast(total))
    return agg.select(
        "statut_compte", "nb_comptes", percent(F.col("nb_comptes"), F.col("_total"), 2).alias("pct_du_total")
    ).orderBy(F.col("nb_comptes").desc(), "statut_compte")


def kpi_loan_portfolio(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Loans per status: count, outstanding principal, mean rate (%), share of the count."""
    total = loans.agg(F.count(F.lit(1)).alias("_total"))
    df = lookup_join(loans, statuses, "LoanStatusID", {"StatusName": "statut_pret"})
    agg = df.groupBy("statut_pret").agg(
        F.count(F.lit(1)).alias("nb_prets"),
        F.sum("PrincipalAmount").alias("_principal"),
        F.sum("InterestRate").alias("_rate_sum"),
        F.count("InterestRate").alias("_rate_n"),
    )
    agg = agg.crossJoin(F.broadcast(total))
    return agg.select(
        "statut_pret",
        "nb_prets",
        round_money(F.col("_principal")).alias("encours_total"),
        round_ratio(F.col("_rate_sum") * F.lit(100_000_000), F.col("_rate_n") * F.lit(1_000_000), 2).alias(
            "taux_interet_moyen_pct"
        ),
        percent(F.col("nb_prets"), F.col("_total"), 2).alias("pct_du_portefeuille"),
    ).orderBy(F.col("encours_total").desc_nulls_last(), "statut_pret")


def kpi_npl_ratio(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of principal in loans whose status mentions overdue or default."""
    df = lookup_join(loans, statuses, "LoanStatusID", {"StatusName": "_status"})
    bad = F.col("_status").rlike("(?i)(overdue|default)")
    agg = df.agg(
        F.sum(F.when(bad, F.col("PrincipalAmount"))).alias("_bad"),
        F.sum("PrincipalAmount").alias("_all"),
    )
    cents = F.lit(100)
    return agg.select(
        round_ratio(
            F.coalesce(F.col("_bad"), F.lit(0)) * cents * F.lit(100), F.col("_all") * cents, 2
        ).alias("npl_ratio_pct")
    )


def kpi_monthly_transactions(tx: DataFrame) -> DataFrame:
    """Per month of dated rows: count, total and mean amount."""
    dated = tx.filter(F.col("TransactionDate").isNotNull())
    agg = dated.groupBy(month_key("TransactionDate").alias("mois")).agg(
        *_amount_metrics("nb_transactions", "montant_total", "montant_moyen")
    )
    agg = _finish_amounts(agg, "montant_total", "montant_moyen")
    return agg.select("mois", "nb_transactions", "montant_total", "montant_moyen").orderBy("mois")


def kpi_transactions_by_type(tx: DataFrame, types: DataFrame) -> DataFrame:
    """Per transaction type: count, total and mean amount."""
    df = lookup_join(tx, types, "TransactionTypeID", {"TypeName": "type_transaction"})
    agg = df.groupBy("type_transaction").agg(*_amount_metrics("nb_transactions", "montant_total", "montant_moyen"))
    agg = _finish_amounts(agg, "montant_total", "montant_moyen")
    return agg.select("type_transaction", "nb_transactions", "montant_total", "montant_moyen").orderBy(
        F.col("montant_total").desc_nulls_last(), "type_transaction"
    )


def kpi_top_customers(customers: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total balance, ties by ``CustomerID``."""
    per = accounts.groupBy(F.col("CustomerID").alias("_cid")).agg(
        F.count(F.lit(1)).alias("nb_comptes"), F.sum("Balance").alias("_sum")
    )
    df = customers.join(per, F.col("CustomerID") == F.col("_cid"), "inner")
    df = df.select(
        "CustomerID",
        F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("client"),
        "nb_comptes",
        round_money(F.col("_sum")).alias("balance_totale"),
    )
    top = df.orderBy(F.col("balance_totale").desc_nulls_last(), F.col("CustomerID").asc()).limit(n)
    w = Window.orderBy(F.col("balance_totale").desc_nulls_last(), F.col("CustomerID").asc())
    return top.select(F.row_number().over(w).alias("rank"), "*")


def kpi_branch_performance(tx: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch name: count, total and mean amount."""
    br = broadcast_if_small(branches.select(F.col("BranchID").alias("_bid"), "BranchName"))
    df = tx.join(br, F.col("BranchID") == F.col("_bid"), "inner")
    agg = df.groupBy("BranchName").agg(*_amount_metrics("nb_transactions", "montant_total", "montant_moyen"))
    agg = _finish_amounts(agg, "montant_total", "montant_moyen")
    return agg.select("BranchName", "nb_transactions", "montant_total", "montant_moyen").orderBy(
        F.col("montant_total").desc_nulls_last(), "BranchName"
    )


def kpi_fraud_rate(flagged: DataFrame) -> DataFrame:
    """Headline: transactions, suspects, suspect % (3 places), suspect amount."""
    suspect = F.col("is_suspected_fraud") == 1
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(suspect).alias("nb_suspectes"),
        F.sum(F.when(suspect, F.col("Amount"))).alias("_amt"),
    )
    return agg.select(
        "total_transactions",
        "nb_suspectes",
        percent(F.col("nb_suspectes"), F.col("total_transactions"), 3).alias("taux_fraude_pct"),
        round_money(F.coalesce(F.col("_amt"), F.lit(0))).alias("montant_suspect_total"),
    )


def kpi_rule_occurrences(flagged: DataFrame) -> DataFrame:
    """How often each rule fires over all scored rows: one aggregate, then unpivoted."""
    names = [c.removeprefix("rule_") for c in RULE_COLUMNS]
    agg = flagged.agg(*[F.count_if(F.col(c)).alias(n) for c, n in zip(RULE_COLUMNS, names)])
    long = agg.unpivot([], names, "regle", "occurrences")
    return long.orderBy(F.col("occurrences").desc(), "regle")


def kpi_top_risk_transactions(flagged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-risk transactions (score, then amount, then id)."""
    order = [F.col("fraud_risk_score").desc(), F.col("Amount").desc_nulls_last(), F.col("TransactionID").asc()]
    top = flagged.select(
        "TransactionID", "AccountOriginID", "AccountDestinationID", "Amount", "TransactionDate", "fraud_risk_score"
    ).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def kpi_branch_risk(flagged: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch name: mean risk score and suspect count."""
    br = broadcast_if_small(branches.select(F.col("BranchID").alias("_bid"), "BranchName"))
    df = flagged.join(br, F.col("BranchID") == F.col("_bid"), "inner")
    agg = df.groupBy("BranchName").agg(
        F.sum("fraud_risk_score").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_suspected_fraud").cast("long").alias("nb_suspectes"),
    )
    return agg.select(
        "BranchName", round_mean(F.col("_s"), F.col("_n"), value_scale=0).alias("score_risque_moyen"), "nb_suspectes"
    ).orderBy(F.col("score_risque_moyen").desc(), "BranchName")


def kpi_customer_segments(customers: DataFrame, types: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer type: distinct customers, total balance and mean balance per account."""
    cust = lookup_join(customers, types, "CustomerTypeID", {"TypeName": "type_client"}).select(
        F.col("CustomerID").alias("_cid"), "type_client"
    )
    df = accounts.join(cust, F.col("CustomerID") == F.col("_cid"), "inner")
    agg = df.groupBy("type_client").agg(
        F.count_distinct("_cid").alias("nb_clients"),
        F.sum("Balance").alias("_balance_totale"),
        F.count("Balance").alias("_balance_moyenne_n"),
    )
    agg = _finish_amounts(agg, "balance_totale", "balance_moyenne")
    return agg.select("type_client", "nb_clients", "balance_totale", "balance_moyenne").orderBy(
        F.col("balance_totale").desc_nulls_last(), "type_client"
    )


def kpi_new_accounts_monthly(accounts: DataFrame) -> DataFrame:
    """Accounts opened per month (dated accounts only)."""
    dated = accounts.filter(F.col("OpeningDate").isNotNull())
    return (
        dated.groupBy(month_key("OpeningDate").alias("mois_ouverture"))
        .agg(F.count(F.lit(1)).alias("nb_nouveaux_comptes"))
        .orderBy("mois_ouverture")
    )


def loan_portfolio_by_vintage(loans: DataFrame, statuses: DataFrame) -> DataFrame:
    """Loans, principal, default share and non-performing share by the year in which loans started.

    Loans of an unknown status count and add to the principal, but have no part in the shares.
    """
    df = lookup_join(loans, statuses, "LoanStatusID", {"StatusName": "_status"}, how="left")
    known, amount = F.col("_status").isNotNull(), F.col("PrincipalAmount")
    agg = df.groupBy(F.year("StartDate").alias("start_year")).agg(
        F.count(F.lit(1)).alias("nb_prets"),
        F.sum("PrincipalAmount").cast("decimal(38,2)").alias("encours_total"),
        F.count_if(F.col("_status").ilike("%default%")).alias("_defaults"),
        F.count_if(known).alias("_known"),
        F.coalesce(F.sum(F.when(F.col("_status").rlike("(?i)(overdue|default)"), amount)), F.lit(0)).alias("_bad"),
        F.sum(F.when(known, amount)).alias("_all"),
    )
    cents = F.lit(100)
    return agg.select(
        "start_year", "nb_prets", "encours_total",
        percent(F.col("_defaults"), F.col("_known"), 2).alias("default_share_pct"),
        percent(F.col("_bad") * cents, F.col("_all") * cents, 2).alias("npl_ratio_pct"),
    )
