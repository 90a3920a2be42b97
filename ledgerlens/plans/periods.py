"""Activity of any month, quarter or year from small daily summaries.

A summary holds counts and two sketches, which merge without reading transactions
again: one of the accounts seen, one of the amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key

# Standard errors: 0.8 % of a distinct count; about 0.3 % of all rows in a quantile's rank.
ACCOUNT_BITS, AMOUNT_ITEMS = 14, 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_activity(tx: DataFrame) -> DataFrame:
    """One mergeable summary per day and branch of the dated transactions."""
    dated = tx.where(F.col("TransactionDate").isNotNull())
    return dated.groupBy(F.to_date("TransactionDate").alias("day"), "BranchID").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count("Amount").alias("amount_count"),
        F.hll_sketch_agg("AccountOriginID", ACCOUNT_BITS).alias("origins"),
        F.kll_sketch_agg_double(F.col("Amount").cast("double"), AMOUNT_ITEMS).alias("amounts"),
    )


def activity_by_period(daily: DataFrame) -> DataFrame:
    """Transactions, active accounts and amount percentiles per month, quarter and year,
    for each branch and over all branches, from daily summaries alone."""
    year = F.date_format("day", "yyyy")
    names = {"month": month_key("day"), "quarter": F.concat(year, F.lit("-Q"), F.quarter("day")), "year": year}
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), name.alias("period")) for kind, name in names.items()])
    summaries = daily.withColumn("_period", F.explode(periods)).withColumn("all_branches", F.explode(F.array(F.lit(False), F.lit(True))))
    merged = summaries.groupBy(
        "_period.period_type", "_period.period", "all_branches", F.when(~F.col("all_branches"), F.col("BranchID")).alias("BranchID")
    ).agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("amount_count").alias("amount_count"),
        F.hll_sketch_estimate(F.hll_union_agg("origins")).alias("distinct_origins"),
        F.kll_merge_agg_double("amounts", AMOUNT_ITEMS).alias("_amounts"),
    )
    return merged.select(
        "period_type", "period", "all_branches", "BranchID", "tx_count", "amount_count", "distinct_origins",
        *[F.when(F.col("amount_count") > 0, F.kll_sketch_get_quantile_double("_amounts", F.lit(q))).alias(p) for p, q in QUANTILES.items()],
    )
