"""Named measures over the reporting star, sliceable by any grouping and filters.

The star: the transaction fact (``vw_fact_transactions``), the account and
customer dimensions (``vw_dim_account``, ``vw_dim_customer_360``), the loan
fact (``vw_fact_loans``) and the daily calendar (``dim_date``).

``evaluate(star, names, by, filters)`` returns one row per ``by`` group with
the requested measures. Filters are ``{"view.Column": allowed}`` where
``allowed`` is a list of values or an inclusive ``(low, high)`` range. They
flow from a dimension to the facts only, through semi-joins, so a filter
never repeats fact rows:

* ``customers.*`` filters customers, then accounts by ``CustomerID``;
* ``accounts.*`` (and the customer filter through it) filters the
  transactions by ``AccountOriginID`` and the loans by ``AccountID``;
* ``calendar.*`` filters the transactions by the day of ``TransactionDate``;
* ``fact.*`` and ``loans.*`` filter that fact only.

A measure whose definition fixes a column (overdue loans fix ``StatutPret``,
active accounts ``StatutCompte``, suspect measures ``is_suspected_fraud``)
ignores filters and groupings on that column in its fixed part, as a
dashboard's filter-replacing calculation does. Month measures (previous
month, month-over-month, year to date) are computed per calendar month
before any calendar filter, since they read outside it, and then the months
are filtered. Ratios are fractions and null when the denominator is 0 or null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key
from ledgerlens.operators.keys import broadcast_if_small


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    accounts: DataFrame
    customers: DataFrame
    loans: DataFrame
    calendar: DataFrame


# Measure name -> (home view, fixed column or None). Ratio and month measures are derived below.
BASE_MEASURES = {
    "m_total_balance": ("accounts", None),
    "m_customer_count": ("customers", None),
    "m_account_count": ("accounts", None),
    "m_transaction_count": ("fact", None),
    "m_total_amount": ("fact", None),
    "m_avg_amount": ("fact", None),
    "m_loan_outstanding": ("loans", None),
    "m_loan_overdue": ("loans", "StatutPret"),
    "m_avg_interest_rate": ("loans", None),
    "m_suspect_count": ("fact", "is_suspected_fraud"),
    "m_suspect_amount": ("fact", "is_suspected_fraud"),
    "m_avg_risk_score": ("fact", None),
    "m_active_accounts": ("accounts", "StatutCompte"),
}
RATIO_MEASURES = {
    "m_npl_ratio": ("m_loan_overdue", "m_loan_outstanding"),
    "m_fraud_rate": ("m_suspect_count", "m_transaction_count"),
    "m_balance_per_customer": ("m_total_balance", "m_customer_count"),
    "m_active_account_share": ("m_active_accounts", "m_account_count"),
}
MONTH_MEASURES = ("m_amount_prev_month", "m_amount_mom", "m_amount_ytd")
MEASURES = tuple(BASE_MEASURES) + tuple(RATIO_MEASURES) + MONTH_MEASURES


def _aggregate(name: str) -> Column:
    suspect = F.col("is_suspected_fraud") == 1
    return {
        "m_total_balance": F.sum("Balance").cast("decimal(38,2)"),
        "m_customer_count": F.count_distinct("CustomerID"),
        "m_account_count": F.count_distinct("AccountID"),
        "m_transaction_count": F.count(F.lit(1)),
        "m_total_amount": F.sum("Amount").cast("decimal(38,2)"),
        "m_avg_amount": F.avg(F.col("Amount").cast("double")),
        "m_loan_outstanding": F.sum("PrincipalAmount").cast("decimal(38,2)"),
        "m_loan_overdue": F.sum(F.when(F.lower("StatutPret") == "overdue", F.col("PrincipalAmount"))).cast("decimal(38,2)"),
        "m_avg_interest_rate": F.avg(F.col("InterestRate").cast("double")),
        "m_suspect_count": F.count_if(suspect),
        "m_suspect_amount": F.sum(F.when(suspect, F.col("Amount"))).cast("decimal(38,2)"),
        "m_avg_risk_score": F.avg(F.col("fraud_risk_score").cast("double")),
        "m_active_accounts": F.count_distinct(F.when(F.lower("StatutCompte") == "active", F.col("AccountID"))),
    }[name]


def _predicate(col: str, allowed) -> Column:
    if isinstance(allowed, tuple):
        low, high = allowed
        return (F.col(col) >= F.lit(low)) & (F.col(col) <= F.lit(high))
    return F.col(col).isin(list(allowed))


def _apply(df: DataFrame, view: str, filters: Mapping[str, object], skip: str | None = None) -> DataFrame:
    for key, allowed in filters.items():
        v, col = key.split(".", 1)
        if v == view and col != skip:
            df = df.filter(_predicate(col, allowed))
    return df


def filtered_views(star: Star, filters: Mapping[str, object] | None = None, skip: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The star's views after filters flow from dimensions to facts.

    ``skip`` maps a view to one column whose filters are ignored there.
    """
    filters = dict(filters or {})
    skip = skip or {}
    customers = _apply(star.customers, "customers", filters, skip.get("customers"))
    accounts = _apply(star.accounts, "accounts", filters, skip.get("accounts"))
    if any(k.startswith("customers.") for k in filters):
        accounts = accounts.join(customers.select(F.col("CustomerID").alias("_c")), F.col("CustomerID") == F.col("_c"), "left_semi")
    calendar = _apply(star.calendar, "calendar", filters)
    fact = _apply(star.fact, "fact", filters, skip.get("fact"))
    loans = _apply(star.loans, "loans", filters, skip.get("loans"))
    if any(k.startswith(("customers.", "accounts.")) for k in filters):
        keys = accounts.select(F.col("AccountID").alias("_a"))
        fact = fact.join(keys, F.col("AccountOriginID") == F.col("_a"), "left_semi")
        loans = loans.join(keys, F.col("AccountID") == F.col("_a"), "left_semi")
    if any(k.startswith("calendar.") for k in filters):
        days = calendar.select(F.col("DateKey").alias("_d"))
        fact = fact.join(days, F.to_date("TransactionDate") == F.col("_d"), "left_semi")
    return {"customers": customers, "accounts": accounts, "calendar": calendar, "fact": fact, "loans": loans}


CUSTOMER_ATTRIBUTES = ("TypeClient", "Pays", "Ville")
ACCOUNT_ATTRIBUTES = ("TypeCompte", "StatutCompte")


def account_attributes(accounts: DataFrame, customers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """``_account`` and its ``attributes``, its customer's included; one row per account.

    This is the bridge over which transactions and loans are grouped by what is known of their account.
    """
    of_customer = [c for c in attributes if c in CUSTOMER_ATTRIBUTES]
    rows = accounts
    if of_customer:
        rows = accounts.join(customers.select(F.col("CustomerID").alias("_c"), *of_customer), F.col("CustomerID") == F.col("_c"), "left")
    return rows.select(F.col("AccountID").alias("_account"), *attributes)


def _with_attributes(rows: DataFrame, star: Star, view: str, by: Sequence[str]) -> DataFrame:
    """Add the account and customer attributes that ``by`` asks for; rows without a match get nulls."""
    key = {"fact": "AccountOriginID", "loans": "AccountID", "accounts": "AccountID"}.get(view)
    wanted = [c for c in by if c in CUSTOMER_ATTRIBUTES + ACCOUNT_ATTRIBUTES and c not in rows.columns]
    if not wanted or not key:
        return rows
    return rows.join(account_attributes(star.accounts, star.customers, wanted), F.col(key) == F.col("_account"), "left").drop("_account")


def measures_by_attribute(customers: DataFrame, accounts: DataFrame, fact: DataFrame, loans: DataFrame) -> DataFrame:
    """Measures of all four views by every value of every customer and account attribute.

    Each fact is first added up per account, so the bridge is joined to one row an
    account however busy it is, and then per combination of attributes, which is
    what is repeated for each of them. Rows without a matching account or customer
    count under the null value, so the counts of every attribute add up to the whole input.
    """
    attributes = CUSTOMER_ATTRIBUTES + ACCOUNT_ATTRIBUTES
    bridge = account_attributes(accounts, customers, attributes)
    money = "decimal(38,2)"
    suspect = F.sum(F.col("is_suspected_fraud").cast("long")).alias("suspect_count")
    per_account = [
        accounts.groupBy(F.col("AccountID").alias("_key")).agg(F.count(F.lit(1)).alias("account_count"), F.sum("Balance").cast(money).alias("total_balance")),
        fact.groupBy(F.col("AccountOriginID").alias("_key")).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("Amount").cast(money).alias("total_amount"), suspect),
        loans.groupBy(F.col("AccountID").alias("_key")).agg(F.sum("PrincipalAmount").cast(money).alias("loan_outstanding")),
    ]
    facts = per_account[0].unionByName(per_account[1], allowMissingColumns=True).unionByName(per_account[2], allowMissingColumns=True)
    facts = facts.join(bridge, F.col("_key") == F.col("_account"), "left")
    sums = ["account_count", "total_balance", "transaction_count", "total_amount", "suspect_count", "loan_outstanding", "customer_count"]
    people = customers.groupBy(*CUSTOMER_ATTRIBUTES).agg(F.count(F.lit(1)).alias("customer_count"))

    def by_each(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in names]))
        return rows.select("*", values).drop(*names)

    combined = facts.groupBy(*attributes).agg(*[F.sum(c).alias(c) for c in sums[:-1]])
    rows = by_each(combined, attributes).unionByName(by_each(people, CUSTOMER_ATTRIBUTES), allowMissingColumns=True)
    total = rows.groupBy("attribute", "value").agg(*[F.sum(c).alias(c) for c in sums])
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in sums if c.endswith("_count")}
    of_customer = F.col("attribute").isin(*CUSTOMER_ATTRIBUTES)
    total = total.select(
        "attribute", "value", F.when(of_customer, count["customer_count"]).alias("customer_count"),
        *[count[c].alias(c) if c in count else F.col(c).cast(money).alias(c) for c in sums[:-1]],
    )
    return total.select(
        "attribute", "value", "customer_count", "account_count", "total_balance",
        F.try_divide(F.col("total_balance").cast("double"), F.col("customer_count").cast("double")).alias("balance_per_customer"),
        "transaction_count", "total_amount", "suspect_count",
        F.try_divide(F.col("suspect_count").cast("double"), F.col("transaction_count").cast("double")).alias("fraud_rate"),
        "loan_outstanding",
    )


def _with_calendar(fact: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the calendar columns that ``by`` asks for, joined on the transaction day."""
    cal_cols = [c for c in by if c in calendar.columns and c not in fact.columns]
    if not cal_cols:
        return fact
    cal = calendar.select(F.col("DateKey").alias("_day"), *cal_cols)
    return fact.join(broadcast_if_small(cal), F.to_date("TransactionDate") == F.col("_day"), "left").drop("_day")


def slice_star(star: Star, view: str = "fact", by: Sequence[str] = (), filters: Mapping[str, object] | None = None) -> DataFrame:
    """Rows of one view after the filters, with the columns that ``by`` asks for: those of the calendar for
    the transaction fact (joined on the day), and those of accounts and customers for every view below them."""
    df = _with_attributes(filtered_views(star, filters)[view], star, view, by)
    return _with_calendar(df, star.calendar, by) if view == "fact" else df


def _base(star: Star, name: str, by: Sequence[str], filters: Mapping[str, object]) -> DataFrame:
    view, fixed = BASE_MEASURES[name]
    keep_by = [c for c in by if c != fixed]
    rows = filtered_views(star, filters, {view: fixed} if fixed else None)[view]
    rows = _with_attributes(rows, star, view, keep_by)
    if view == "fact":
        rows = _with_calendar(rows, star.calendar, keep_by)
        if "AnneeMois" in keep_by:
            rows = rows.filter(F.col("TransactionDate").isNotNull())
    if keep_by:
        return rows.groupBy(*keep_by).agg(_aggregate(name).alias(name))
    return rows.agg(_aggregate(name).alias(name))


def _months(star: Star, by: Sequence[str], filters: Mapping[str, object]) -> DataFrame:
    """Per calendar month: total, previous month, change and year to date.

    With ``by``, a group has the months from its first transaction to the end of the year of its
    last one, and the month after that; in all others there is nothing to tell.
    """
    non_calendar = {k: v for k, v in filters.items() if not k.startswith("calendar.")}
    fact = slice_star(star, "fact", by, non_calendar).filter(F.col("TransactionDate").isNotNull())
    totals = fact.groupBy(F.to_date(F.trunc("TransactionDate", "month")).alias("_start"), *by).agg(F.sum("Amount").cast("decimal(38,2)").alias("_total"))
    grid = star.calendar.select(F.trunc("DateKey", "month").alias("_start")).distinct()
    if by:
        spans = totals.groupBy(*by).agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"))
        end = F.greatest(F.add_months("_last", 1), F.make_date(F.year("_last"), F.lit(12), F.lit(1)))
        told = spans.select(*by, F.explode(F.sequence("_first", end, F.expr("interval 1 month"))).alias("_start"))
        grid = told.join(grid, "_start", "left_semi")
    both = grid.unionByName(totals, allowMissingColumns=True).groupBy("_start", *by).agg(F.sum("_total").cast("decimal(38,2)").alias("_total"))
    in_order = Window.partitionBy(*by).orderBy("_start")
    follows = F.lag("_start").over(in_order) == F.add_months("_start", -1)
    both = both.withColumn("m_amount_prev_month", F.when(follows, F.lag("_total").over(in_order)))
    change = F.when(
        F.col("m_amount_prev_month").isNotNull() & (F.col("m_amount_prev_month") != 0),
        (F.coalesce(F.col("_total"), F.lit(0)) - F.col("m_amount_prev_month")).cast("double")
        / F.col("m_amount_prev_month").cast("double"),
    )
    ytd = Window.partitionBy(*by, F.year("_start")).orderBy("_start").rowsBetween(Window.unboundedPreceding, 0)
    out = both.select(
        month_key("_start").alias("AnneeMois"), *by, "_start", "m_amount_prev_month", change.alias("m_amount_mom"),
        F.sum("_total").over(ytd).cast("decimal(38,2)").alias("m_amount_ytd"),
    )
    calendar_filters = {k: v for k, v in filters.items() if k.startswith("calendar.")}
    if calendar_filters:
        kept = filtered_views(star, calendar_filters)["calendar"].select("AnneeMois").distinct()
        out = out.join(kept, "AnneeMois", "left_semi")
    return out.drop("_start")


def evaluate(
    star: Star,
    names: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """The named measures per ``by`` group (one row per group; month measures
    add a row per calendar month that has any). Measures from different views are joined
    on the grouping columns, nulls matching nulls."""
    filters = dict(filters or {})
    unknown = [n for n in names if n not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    needed = set()
    for n in names:
        if n in RATIO_MEASURES:
            needed.update(RATIO_MEASURES[n])
        elif n in BASE_MEASURES:
            needed.add(n)
    by = list(by)
    result = None
    keys = list(by)
    if any(n in MONTH_MEASURES for n in names):
        result = _months(star, by, filters)
        keys = ["AnneeMois", *by]
    for n in sorted(needed):
        part = _base(star, n, [c for c in keys if c != "AnneeMois" or BASE_MEASURES[n][0] == "fact"], filters)
        if result is None:
            result = part
            continue
        shared = [c for c in keys if c in part.columns]
        if shared:
            renamed = part.select(*[F.col(c).alias(f"_k_{c}") for c in shared], n)
            cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in shared]
            result = result.join(renamed, cond, "full_outer").select(
                *[F.coalesce(F.col(c), F.col(f"_k_{c}")).alias(c) for c in shared],
                *[c for c in result.columns if c not in shared], n,
            )
        else:
            result = result.crossJoin(part)  # a one-row total
    for n in names:
        if n in RATIO_MEASURES:
            num, den = RATIO_MEASURES[n]
            result = result.withColumn(n, F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))
    return result.select(*[c for c in keys if c in result.columns], *names)
