"""What accounts did before and after a transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.bursts import epoch_micros
from ledgerlens.operators.risk import DEFAULT_CONFIG, RiskConfig
from ledgerlens.operators.running import MICROS_PER_DAY, dealt_by_period

DAYS = (1, 7, 30)


def pass_through_payments(tx: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments of which the receiver sent on most within a day.

    What an account sent in that day is the difference of two running sums. A sum
    sent on counts for every payment that it follows. Each payment is dealt twice, to
    its sender and to its receiver, by months that also see the first day of the next.
    """
    origin, destination = F.col("AccountOriginID"), F.col("AccountDestinationID")
    paid = tx.where(F.col("TransactionDate").isNotNull() & (F.col("Amount") > 0) & (origin != destination)).select(
        "TransactionID", "AccountOriginID", "AccountDestinationID", "Amount", epoch_micros("TransactionDate").alias("_us"), "TransactionDate"
    )
    month = 30 * MICROS_PER_DAY
    sent = paid.select(origin.alias("AccountID"), "_us", F.col("Amount").alias("_sent"), F.lit(1).alias("_step"))
    received = paid.select("TransactionID", "AccountOriginID", destination.alias("AccountID"), "Amount", "TransactionDate", "_us", F.lit(0).alias("_step"))
    rows = dealt_by_period(received, "_us", month).unionByName(dealt_by_period(sent, "_us", month, after=MICROS_PER_DAY), allowMissingColumns=True)
    by_time = Window.partitionBy("AccountID", "_bucket").orderBy("_us")

    def sent_on(column: str) -> Column:
        first = Window.unboundedPreceding
        until_then, until_now = by_time.rangeBetween(first, MICROS_PER_DAY), by_time.rangeBetween(first, Window.currentRow)
        return F.coalesce(F.sum(column).over(until_then), F.lit(0)) - F.coalesce(F.sum(column).over(until_now), F.lit(0))

    followed = rows.withColumns({"sent_count": sent_on("_step").cast("long"), "sent_amount": sent_on("_sent").cast("decimal(38,2)")})
    passed_on = (F.col("_step") == 0) & (F.col("sent_amount") >= F.lit(cfg.drain_ratio).cast("decimal(3,2)") * F.col("Amount"))
    return followed.where(passed_on).select(
        "TransactionID", "AccountOriginID", "AccountID", "Amount", "TransactionDate", "sent_count", "sent_amount"
    )


def transaction_behavior_features(tx: DataFrame) -> DataFrame:
    """What the origin account of each transaction had done before it, by (time, TransactionID).

    Counts and sums over the last days are differences of running sums. Payments to one
    destination that follow each other within the window form a run: a destination counts
    from the first payment of a run until the last one leaves the window. Rows are dealt once,
    by account and quarter, and each quarter also sees the window before it; only the first
    time of each pair of accounts comes from the whole past.
    All features are null for a transaction without a date or an origin.
    """
    window = DAYS[-1] * MICROS_PER_DAY
    quarter = 3 * window
    known = F.col("AccountOriginID").isNotNull() & F.col("TransactionDate").isNotNull()
    paid = tx.where(known).select(
        "TransactionID", "AccountOriginID", "AccountDestinationID", "Amount", epoch_micros("TransactionDate").alias("_us"), F.lit(1).alias("_step")
    )
    # A marker (step 0) stands right before the first payment of each pair of accounts.
    first = paid.where(F.col("AccountDestinationID").isNotNull()).groupBy("AccountOriginID", "AccountDestinationID").agg(F.min("_us").alias("_us"))
    first = dealt_by_period(first.withColumn("_step", F.lit(0)), "_us", quarter)
    rows = dealt_by_period(paid, "_us", quarter, before=window).unionByName(first, allowMissingColumns=True)
    rows = rows.repartition("AccountOriginID", "_bucket")

    order = ["_us", "_step", "TransactionID"]
    of_pair = Window.partitionBy("AccountOriginID", "_bucket", "AccountDestinationID").orderBy(*order)
    rows = rows.withColumns({
        "_last_step": F.lag("_step").over(of_pair), "_last_us": F.lag("_us").over(of_pair), "_next_us": F.lead("_us").over(of_pair),
    })
    to_known = (F.col("_step") == 1) & F.col("AccountDestinationID").isNotNull()
    goes_on = (F.col("_last_step") == 1) & (F.col("_last_us") + window >= F.col("_us"))
    followed = F.col("_next_us") <= F.col("_us") + window
    rows = rows.select(
        "TransactionID", "AccountOriginID", "_bucket", "_own", "_us", "_step", "Amount",
        F.col("Amount").isNotNull().cast("int").alias("_amounts"),
        (to_known & ~F.coalesce(goes_on, F.lit(False))).cast("int").alias("_starts"),
        (to_known & ~F.coalesce(followed, F.lit(False))).cast("int").alias("_ends"),
        (to_known & F.coalesce(F.col("_last_step") == 0, F.lit(False))).alias("is_new_destination"),
    )

    of_account = Window.partitionBy("AccountOriginID", "_bucket")
    earlier = of_account.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column: str, over) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0))

    rows = rows.withColumns({f"{c}_before": so_far(c, earlier) for c in ("_step", "Amount", "_amounts", "_starts")})
    left = {days: of_account.orderBy("_us").rangeBetween(Window.unboundedPreceding, -days * MICROS_PER_DAY - 1) for days in DAYS}
    rows = rows.withColumns(
        {f"{c}_{days}": F.col(f"{c}_before") - so_far(c, left[days]) for days in DAYS for c in ("_step", "Amount", "_amounts")}
        | {"destinations_30d": F.col("_starts_before") - so_far("_ends", left[30])}
    )

    def total(days: int) -> Column:
        return F.when(F.col(f"_amounts_{days}") > 0, F.col(f"Amount_{days}")).cast("decimal(38,2)")

    mean = total(30).cast("double") / F.col("_amounts_30")
    features = rows.where("_own and _step = 1").select(
        "TransactionID",
        *[F.col(f"_step_{days}").cast("long").alias(f"count_{days}d") for days in DAYS],
        *[total(days).alias(f"amount_{days}d") for days in DAYS],
        F.col("destinations_30d").cast("long"),
        F.when(total(30) != 0, F.col("Amount").cast("double") / mean).alias("amount_ratio_30d"),
        "is_new_destination",
    )
    return features.unionByName(tx.where(~known).select("TransactionID"), allowMissingColumns=True)
