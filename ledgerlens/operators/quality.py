"""Data-quality profiles: missing values, surplus rows, broken references and
the cleaning job's issue report.

Every profile reads each table once with a single aggregate and unpivots the
counters, instead of one pass per counter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.dates import parse_mixed_dates
from ledgerlens.functions.numbers import MONEY_TYPE, parse_number
from ledgerlens.functions.text import is_missing_token
from ledgerlens.operators.keys import flag_orphans


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _missing(df: DataFrame, col: str):
    if isinstance(df.schema[col].dataType, StringType):
        return is_missing_token(col)
    return F.col(col).isNull()


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows and missing values (null, or a missing token in text)."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        )
        long = agg.unpivot(["row_count"], [f"_m{i}" for i in range(len(cols))], "_col", "missing_count")
        names = F.element_at(F.array(*[F.lit(c) for c in cols]), F.substring("_col", 3, 10).cast("int") + 1)
        frames.append(
            long.select(
                F.lit(name).alias("table_name"), names.alias("column_name"), "row_count", "missing_count"
            )
        )
    return _union_all(frames)


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, surplus exact repeats and surplus first-column keys."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        distinct_rows = df.dropDuplicates().agg(F.count(F.lit(1)).alias("_rows"))
        distinct_keys = df.select(key).dropDuplicates().agg(F.count(F.lit(1)).alias("_keys"))
        one = rows.crossJoin(distinct_rows).crossJoin(distinct_keys)  # one row each
        frames.append(
            one.select(
                F.lit(name).alias("table_name"),
                "row_count",
                (F.col("row_count") - F.col("_rows")).alias("exact_surplus"),
                (F.col("row_count") - F.col("_keys")).alias("key_surplus"),
            )
        )
    return _union_all(frames)


def reference_checks(child: DataFrame, name: str, references: Mapping[str, tuple[str, str, DataFrame | str]]) -> DataFrame:
    """For each foreign key of ``child`` a row: child rows, null references, orphans (nulls included).

    ``references`` gives for each foreign key the parent's name and key, and the parent itself, or
    the flag of ``child`` that already marks its orphans. The child is read once for all of them.
    """
    flags = {}
    for fk, (_, key, parent) in references.items():
        flags[fk] = parent if isinstance(parent, str) else f"_orphan_{fk}"
        if not isinstance(parent, str):
            child = flag_orphans(child, fk, parent, key, flags[fk])
    counted = child.agg(F.array(*[
        F.struct(
            F.lit(f"{name}.{fk}").alias("child"),
            F.lit(f"{parent}.{key}").alias("parent"),
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col(fk).isNull()).alias("null_refs"),
            F.count_if(flags[fk]).alias("orphan_refs"),
        )
        for fk, (parent, key, _) in references.items()
    ]).alias("_checks"))
    return counted.select(F.inline("_checks"))


def issue_rows(table: str, counters: DataFrame, issues: Sequence[str]) -> DataFrame:
    """Unpivot a one-row frame of counters into (table, issue, count) rows, in order."""
    long = counters.select(*[F.col(i).cast("long").alias(i) for i in issues]).unpivot([], list(issues), "issue", "count")
    return long.select(F.lit(table).alias("table"), "issue", "count")


def _future(ts_col, as_of: dt.datetime):
    return ts_col > F.lit(as_of).cast("timestamp_ntz")


def quality_report(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """The 26-row (table, issue, count) report of the cleaning job, zeros included.

    Missing counts read raw text; future and negative counts read parsed raw
    rows before deduplication; duplicates are rows removed; orphans and
    self-transfers are flags of the cleaned rows.
    """
    def removed(name: str, clean_name: str) -> DataFrame:
        return raw[name].agg(F.count(F.lit(1)).alias("_raw")).crossJoin(
            clean[clean_name].agg(F.count(F.lit(1)).alias("_clean"))
        ).select((F.col("_raw") - F.col("_clean")).alias("_removed"))

    parts = []
    a = raw["addresses"].agg(
        F.count_if(is_missing_token("Street")).alias("null_street"),
        F.count_if(is_missing_token("City")).alias("null_city"),
        F.count_if(is_missing_token("Country")).alias("null_country"),
    ).crossJoin(removed("addresses", "addresses").withColumnRenamed("_removed", "exact_duplicates"))
    parts.append(issue_rows("addresses", a, ["null_street", "null_city", "null_country", "exact_duplicates"]))

    b = removed("branches", "branches").withColumnRenamed("_removed", "exact_duplicates")
    parts.append(issue_rows("branches", b, ["exact_duplicates"]))

    c = raw["customers"].agg(
        F.count_if(is_missing_token("FirstName")).alias("null_first_name"),
        F.count_if(is_missing_token("LastName")).alias("null_last_name"),
        F.count_if(_future(parse_mixed_dates("DateOfBirth"), as_of)).alias("future_birth_date"),
        F.count_if(is_missing_token("DateOfBirth")).alias("null_birth_date"),
    ).crossJoin(removed("customers", "customers").withColumnRenamed("_removed", "duplicate_key"))
    parts.append(issue_rows("customers", c, [
        "null_first_name", "null_last_name", "future_birth_date", "null_birth_date", "duplicate_key",
    ]))

    ac = raw["accounts"].agg(
        F.count_if(_future(parse_mixed_dates("OpeningDate"), as_of)).alias("future_opening_date"),
        F.count_if(is_missing_token("OpeningDate")).alias("null_opening_date"),
        F.count_if(parse_number("Balance", MONEY_TYPE) < 0).alias("negative_balance"),
    ).crossJoin(removed("accounts", "accounts").withColumnRenamed("_removed", "duplicate_key")).crossJoin(
        clean["accounts"].agg(F.count_if("is_orphan_customer").alias("orphan_customer"))
    )
    parts.append(issue_rows("accounts", ac, [
        "future_opening_date", "null_opening_date", "negative_balance", "duplicate_key", "orphan_customer",
    ]))

    lo = raw["loans"].agg(
        F.count_if(is_missing_token("StartDate")).alias("null_start_date"),
        F.count_if(is_missing_token("EstimatedEndDate")).alias("null_end_date"),
    ).crossJoin(removed("loans", "loans").withColumnRenamed("_removed", "duplicate_key")).crossJoin(
        clean["loans"].agg(F.count_if("is_orphan_account").alias("orphan_account"))
    )
    parts.append(issue_rows("loans", lo, ["null_start_date", "null_end_date", "duplicate_key", "orphan_account"]))

    tx = raw["bank_transactions"].agg(
        F.count_if(is_missing_token("TransactionDate")).alias("null_date"),
        F.count_if(_future(parse_mixed_dates("TransactionDate"), as_of)).alias("future_date"),
        F.count_if(parse_number("Amount", MONEY_TYPE) < 0).alias("negative_amount"),
    ).crossJoin(removed("bank_transactions", "transactions").withColumnRenamed("_removed", "duplicate_key")).crossJoin(
        clean["transactions"].agg(
            F.count_if("is_self_transfer").alias("self_transfer"),
            F.count_if("origin_orphan").alias("orphan_origin"),
            F.count_if("destination_orphan").alias("orphan_destination"),
        )
    )
    parts.append(issue_rows("transactions", tx, [
        "null_date", "future_date", "negative_amount", "duplicate_key", "self_transfer", "orphan_origin",
        "orphan_destination",
    ]))
    return _union_all(parts)


# The issues that a row of a cleaned table shows: its flag, and the reference at fault.
FLAGGED_ISSUES = {
    "accounts": {"orphan_customer": ("is_orphan_customer", "CustomerID")},
    "loans": {"orphan_account": ("is_orphan_account", "AccountID")},
    "transactions": {
        "self_transfer": ("is_self_transfer", None),
        "orphan_origin": ("origin_orphan", "AccountOriginID"),
        "orphan_destination": ("destination_orphan", "AccountDestinationID"),
    },
}


def raw_issues(as_of: dt.datetime) -> dict[str, dict[str, tuple[Callable[[str], Column], str]]]:
    """The issues that a raw row shows by itself: their tests, and the columns tested."""
    def future(column: str) -> Column:
        return _future(parse_mixed_dates(column), as_of)

    def negative(column: str) -> Column:
        return parse_number(column, MONEY_TYPE) < 0

    missing = is_missing_token
    return {
        "addresses": {"null_street": (missing, "Street"), "null_city": (missing, "City"), "null_country": (missing, "Country")},
        "customers": {
            "null_first_name": (missing, "FirstName"), "null_last_name": (missing, "LastName"),
            "future_birth_date": (future, "DateOfBirth"), "null_birth_date": (missing, "DateOfBirth"),
        },
        "accounts": {"future_opening_date": (future, "OpeningDate"), "null_opening_date": (missing, "OpeningDate"), "negative_balance": (negative, "Balance")},
        "loans": {"null_start_date": (missing, "StartDate"), "null_end_date": (missing, "EstimatedEndDate")},
        "transactions": {"null_date": (missing, "TransactionDate"), "future_date": (future, "TransactionDate"), "negative_amount": (negative, "Amount")},
    }


def quality_issue_rows(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """The rows behind every count of ``quality_report``, each with the text or reference at fault.

    ``raw`` and ``clean`` hold the tables under the names that the report gives them. Rows removed
    as duplicates are those that a table holds more often before cleaning than after.
    """
    def line(df: DataFrame) -> Column:
        return (F.col("SourceLine") if "SourceLine" in df.columns else F.lit(None).cast("long")).alias("SourceLine")

    def shown(df: DataFrame, issues: Mapping[str, tuple[Column, Column]]) -> DataFrame:
        found = [F.when(holds, F.struct(F.lit(issue).alias("issue"), value.cast("string").alias("raw_value"))) for issue, (holds, value) in issues.items()]
        each = df.select(F.col(df.columns[0]).alias("record_id"), line(df), F.explode(F.array_compact(F.array(*found))).alias("_found"))
        counted = each.groupBy("_found.issue", "record_id", "SourceLine")
        return counted.agg(F.count(F.lit(1)).alias("row_count"), F.max("_found.raw_value").alias("raw_value"))

    parts = []
    by_itself = raw_issues(as_of)
    for table, rows in raw.items():
        found = []
        if table in by_itself:
            found.append(shown(rows, {issue: (test(column), F.col(column)) for issue, (test, column) in by_itself[table].items()}))
        if table in FLAGGED_ISSUES:
            flags = {issue: (F.col(flag), F.col(column) if column else F.lit(None)) for issue, (flag, column) in FLAGGED_ISSUES[table].items()}
            found.append(shown(clean[table], flags))
        before, after = (df.select(F.col(df.columns[0]).alias("record_id"), line(df), F.lit(n).alias("_n")) for df, n in ((rows, 1), (clean[table], -1)))
        removed = before.unionByName(after).groupBy("record_id", "SourceLine").agg(F.sum("_n").alias("row_count")).where("row_count > 0")
        issue = "exact_duplicates" if table in ("addresses", "branches") else "duplicate_key"
        found.append(removed.select(F.lit(issue).alias("issue"), "record_id", "SourceLine", "row_count", F.lit(None).cast("string").alias("raw_value")))
        parts += [df.select(F.lit(table).alias("table"), "issue", "record_id", "SourceLine", "row_count", "raw_value") for df in found]
    return _union_all(parts)
