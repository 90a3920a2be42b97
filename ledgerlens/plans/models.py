"""Learned scores that complement the fixed rules, trained with Spark ML.

* ``fraud_anomaly_model``: unsupervised. Each transaction is described by its
  log amount, its deviation from its account's mean, hour and night/weekend
  flags, its trailing-hour count and the gap since the account's previous
  transaction. Features are standardised and clustered with k-means; the
  anomaly score is the distance to the nearest centre of a large cluster, so
  rare combinations rank first even when they form a small cluster of their own.
* ``loan_default_model``: supervised. The label is whether a loan's current
  status name mentions overdue or default; features are principal, rate,
  planned term and the activity of the loan's account. A logistic regression
  is fitted on a seeded training split and scored on every loan; the
  held-out area under the ROC curve is reported beside each prediction.

Training and scoring run as distributed Spark ML jobs over the whole tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.bursts import HALF_YEAR_MINUTES, MICROS_PER_MINUTE, SPREAD_BUCKETS, epoch_micros
from ledgerlens.operators.ranking import with_rank
from ledgerlens.operators.risk import account_amount_stats, fired_rule_codes

ANOMALY_FEATURES = (
    "log_amount", "amount_z", "hour", "is_night_f", "is_weekend_f", "rows_in_hour_f", "log_gap_minutes",
)


def transaction_features(tx: DataFrame) -> DataFrame:
    """Per cleaned transaction: numeric features of amount, time and account behaviour.

    Transactions are dealt once, by account and half-year, and each half-year also sees the hour before it.
    The account's amounts and its last transaction before the half-year come from a table with one row for each of both.
    """
    hour = 60 * MICROS_PER_MINUTE

    def half_year(us: Column) -> Column:
        return F.floor(us / F.lit(HALF_YEAR_MINUTES * MICROS_PER_MINUTE)).cast("long")

    rows = tx.select(
        "TransactionID", "AccountOriginID", "Amount", F.hour("TransactionDate").alias("_hour"), "is_night", "is_weekend",
        F.when(F.col("AccountOriginID").isNotNull(), epoch_micros("TransactionDate")).alias("_us"),
    )
    at, undated = F.col("_us"), -1 - F.pmod(F.xxhash64("TransactionID"), F.lit(SPREAD_BUCKETS))
    own = F.coalesce(half_year(at), undated)
    seen_by = F.when(at.isNull(), F.array(undated)).otherwise(F.sequence(half_year(at), half_year(at + hour)))
    dealt = rows.select("*", F.explode(seen_by).alias("_bucket")).withColumn("_own", F.col("_bucket") == own)
    of_account = Window.partitionBy("AccountOriginID", "_bucket")
    in_order, first = of_account.orderBy("_us", "TransactionID"), Window.unboundedPreceding
    dealt = dealt.withColumns({
        "_so_far": F.count("_us").over(in_order.rowsBetween(first, Window.currentRow)),
        "_previous": F.lag("_us").over(in_order),
    }).withColumn("_left", F.count("_us").over(of_account.orderBy("_us").rangeBetween(first, -hour - 1)))

    past = rows.where("AccountOriginID is not null").groupBy(F.col("AccountOriginID").alias("_aid"), own.alias("_ab")).agg(F.max("_us").alias("_last"))
    earlier = Window.partitionBy("_aid").orderBy("_ab").rowsBetween(first, -1)
    past = past.select("_aid", "_ab", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    stats = account_amount_stats(tx).select(F.col("AccountOriginID").alias("_sid"), "amount_mean", "amount_std")
    past = past.join(stats, F.col("_aid") == F.col("_sid")).drop("_sid")

    df = dealt.where("_own").join(past, (F.col("AccountOriginID") == F.col("_aid")) & (F.col("_bucket") == F.col("_ab")), "left")
    amount = F.col("Amount").cast("double")
    minutes = (at - F.coalesce("_previous", "_before")) / F.lit(float(MICROS_PER_MINUTE))
    return df.select(
        "TransactionID",
        F.log1p(F.abs(amount)).alias("log_amount"),
        F.when(F.col("amount_std") > 0, (amount - F.col("amount_mean")) / F.col("amount_std")).otherwise(0.0).alias("amount_z"),
        F.coalesce("_hour", F.lit(0)).cast("double").alias("hour"),
        F.col("is_night").cast("double").alias("is_night_f"),
        F.col("is_weekend").cast("double").alias("is_weekend_f"),
        F.when(at.isNull(), 0).otherwise(F.col("_so_far") - F.col("_left")).cast("double").alias("rows_in_hour_f"),
        F.log1p(F.greatest(minutes, F.lit(0.0))).alias("log_gap_minutes"),
    )


def fraud_anomaly_model(
    tx: DataFrame, k: int = 8, seed: int = 42, min_cluster_share: float = 0.01, materialize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Per transaction: its cluster and anomaly score.

    The score is the distance to the nearest centre of a *large* cluster (one
    holding at least ``min_cluster_share`` of the rows), after the
    cluster-based local outlier factor of He, Xu and Deng (2003): a rare,
    extreme transaction that forms its own small cluster still scores high.
    ``materialize`` stores the features, which every stage of the training reads.
    """
    feats = materialize(transaction_features(tx))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(ANOMALY_FEATURES), outputCols=[f"{c}_i" for c in ANOMALY_FEATURES], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_i" for c in ANOMALY_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    centers = model.stages[-1].clusterCenters()
    sizes = model.stages[-1].summary.clusterSizes
    total = float(sum(sizes)) or 1.0
    large = [i for i, size in enumerate(sizes) if size / total >= min_cluster_share] or list(range(len(centers)))
    scored = model.transform(feats)
    vec = vector_to_array("features")

    def distance_to(center) -> F.Column:
        diffs = F.zip_with(vec, F.array(*[F.lit(float(v)) for v in center]), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))

    score = F.least(*[distance_to(centers[i]) for i in large]) if len(large) > 1 else distance_to(centers[large[0]])
    return scored.select("TransactionID", F.col("cluster").cast("int").alias("cluster"), score.alias("anomaly_score"))


def transaction_anomaly_top_cases(flagged: DataFrame, anomalies: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All scored transactions ranked by anomaly score, with the rules that fired beside it.

    The score is learned without the rules, so it also ranks cases that no rule names. Ranks have no gaps; equal
    scores rank by ``TransactionID``. ``materialize`` stores the rows once they are dealt by rank.
    """
    scores = anomalies.select(F.col("TransactionID").alias("_id"), "anomaly_score")
    rows = flagged.join(scores, F.col("TransactionID") == F.col("_id")).select(
        "TransactionID", "AccountOriginID", "Amount", "TransactionDate", "BranchID", "anomaly_score", "fraud_risk_score", fired_rule_codes().alias("fired_rules")
    )
    ranked = with_rank(rows, [F.desc("anomaly_score"), F.asc("TransactionID")], "anomaly_rank", materialize)
    return ranked.select("anomaly_rank", *rows.columns)


def loan_features(loans: DataFrame, statuses: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Per cleaned loan with a known status: label and numeric features."""
    activity = tx.filter(F.col("AccountOriginID").isNotNull()).groupBy(F.col("AccountOriginID").alias("_aid")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("Amount").cast("double").alias("tx_amount"),
        F.avg(F.col("is_night").cast("double")).alias("night_share"),
    )
    st = statuses.select(F.col("LoanStatusID").alias("_sid"), F.col("StatusName"))
    acc = accounts.select(F.col("AccountID").alias("_acc"), F.col("Balance").cast("double").alias("balance"))
    df = loans.join(st, F.col("LoanStatusID") == F.col("_sid"), "inner")
    df = df.join(acc, F.col("AccountID") == F.col("_acc"), "left").join(activity, F.col("AccountID") == F.col("_aid"), "left")
    return df.select(
        "LoanID",
        F.col("StatusName").rlike("(?i)(overdue|default)").cast("double").alias("label"),
        F.log1p(F.abs(F.col("PrincipalAmount").cast("double"))).alias("log_principal"),
        F.col("InterestRate").cast("double").alias("rate"),
        F.datediff("EstimatedEndDate", "StartDate").cast("double").alias("term_days"),
        F.log1p(F.abs(F.col("balance"))).alias("log_balance"),
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("double").alias("tx_count"),
        F.log1p(F.abs(F.coalesce(F.col("tx_amount"), F.lit(0.0)))).alias("log_tx_amount"),
        F.coalesce(F.col("night_share"), F.lit(0.0)).alias("night_share"),
    )


LOAN_FEATURES = ("log_principal", "rate", "term_days", "log_balance", "tx_count", "log_tx_amount", "night_share")


def loan_default_model(
    loans: DataFrame, statuses: DataFrame, accounts: DataFrame, tx: DataFrame, seed: int = 7, train_share: float = 0.7
) -> DataFrame:
    """Per loan: label, predicted probability of overdue/default, split and held-out AUC."""
    feats = loan_features(loans, statuses, accounts, tx).withColumn(
        "split", F.when(F.pmod(F.xxhash64("LoanID", F.lit(seed)), F.lit(1000)) < 1000 * train_share, "train").otherwise("test")
    )
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(LOAN_FEATURES), outputCols=[f"{c}_i" for c in LOAN_FEATURES], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_i" for c in LOAN_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(feats.filter(F.col("split") == "train"))
    scored = model.transform(feats)
    test = scored.filter(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return scored.select(
        "LoanID", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("default_probability"),
        "split", F.lit(float(auc)).alias("test_auc"),
    )
