"""Cleaning jobs for the raw banking tables, plus parse audits.

Each job is a pure function from raw DataFrames to a cleaned DataFrame.
"First line per key" means the lowest ``SourceLine`` (file order); rows that
share a ``SourceLine`` are identical copies, so the choice is deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import time_features
from ledgerlens.functions.dates import parse_mixed_dates
from ledgerlens.functions.numbers import MONEY_TYPE, RATE_TYPE, parse_number
from ledgerlens.functions.text import clean_name, is_missing_token, normalize_text
from ledgerlens.operators.keys import flag_orphans, keep_first
from ledgerlens.sources.raw import RawTables

# Default run date: values strictly later than this are "in the future".
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def _as_of_lit(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def null_after(ts, as_of: dt.datetime):
    """Null a time strictly later than ``as_of``."""
    return F.when(ts <= _as_of_lit(as_of), ts)


def clean_branches(raw: DataFrame) -> DataFrame:
    """Text rule on ``BranchName`` (no case change, no fill), then exact repeats dropped."""
    cleaned = raw.select("BranchID", normalize_text("BranchName").alias("BranchName"), "AddressID")
    return cleaned.dropDuplicates(["BranchID", "BranchName", "AddressID"])


def clean_addresses(raw: DataFrame) -> DataFrame:
    """Street, City, Country: text rule, 'Inconnu' for missing, title rule; exact
    repeats collapse to one row carrying their lowest ``SourceLine``."""
    cleaned = raw.select(
        "AddressID",
        clean_name("Street").alias("Street"),
        clean_name("City").alias("City"),
        clean_name("Country").alias("Country"),
        "SourceLine",
    )
    return cleaned.groupBy("AddressID", "Street", "City", "Country").agg(
        F.min("SourceLine").alias("SourceLine")
    )


def clean_customers(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Names cleaned and title-cased; birth date parsed, future dates nulled;
    first line per ``CustomerID``."""
    cleaned = raw.select(
        "CustomerID",
        clean_name("FirstName").alias("FirstName"),
        clean_name("LastName").alias("LastName"),
        F.to_date(null_after(parse_mixed_dates("DateOfBirth"), as_of)).alias("DateOfBirth"),
        "AddressID",
        "CustomerTypeID",
        "SourceLine",
    )
    return keep_first(cleaned, ["CustomerID"], ["SourceLine"])


def clean_accounts(raw: DataFrame, customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Balance and opening date parsed; first line per ``AccountID``;
    ``is_orphan_customer`` when the customer is null or unknown."""
    cleaned = raw.select(
        "AccountID",
        "CustomerID",
        "AccountTypeID",
        "AccountStatusID",
        parse_number("Balance", MONEY_TYPE).alias("Balance"),
        F.to_date(null_after(parse_mixed_dates("OpeningDate"), as_of)).alias("OpeningDate"),
        "SourceLine",
    )
    first = keep_first(cleaned, ["AccountID"], ["SourceLine"])
    return flag_orphans(first, "CustomerID", customers, "CustomerID", "is_orphan_customer")


def clean_loans(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Dates, principal and rate parsed (no future check); first line per
    ``LoanID``; ``is_orphan_account`` when the account is null or unknown."""
    cleaned = raw.select(
        "LoanID",
        "AccountID",
        "LoanStatusID",
        parse_number("PrincipalAmount", MONEY_TYPE).alias("PrincipalAmount"),
        parse_number("InterestRate", RATE_TYPE).alias("InterestRate"),
        F.to_date(parse_mixed_dates("StartDate")).alias("StartDate"),
        F.to_date(parse_mixed_dates("EstimatedEndDate")).alias("EstimatedEndDate"),
        "SourceLine",
    )
    first = keep_first(cleaned, ["LoanID"], ["SourceLine"])
    return flag_orphans(first, "AccountID", accounts, "AccountID", "is_orphan_account")


TRANSACTION_COLUMNS = (
    "TransactionID", "AccountOriginID", "AccountDestinationID", "TransactionTypeID",
    "Amount", "TransactionDate", "BranchID", "Description", "SourceLine",
)

CLEAN_TRANSACTION_COLUMNS = TRANSACTION_COLUMNS + (
    "is_future_date", "is_self_transfer", "origin_orphan", "destination_orphan",
    "TransactionYear", "TransactionMonth", "TransactionHour", "TransactionDOW",
    "is_weekend", "is_night",
)


def _typed_transaction_columns(raw: DataFrame) -> dict:
    return {
        "Amount": parse_number(raw["Amount"], MONEY_TYPE),
        "TransactionDate": parse_mixed_dates(raw["TransactionDate"]),
        "Description": normalize_text(raw["Description"]),
    }


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed transaction rows (number, date and text rules), one per raw row."""
    typed = _typed_transaction_columns(raw)
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in TRANSACTION_COLUMNS])


def unknown_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per transaction with any, the account ids on its ``lines`` that ``accounts`` lacks."""
    ids = lines.select("TransactionID", F.explode(F.array("AccountOriginID", "AccountDestinationID")).alias("_account"))
    known = accounts.select(F.col("AccountID").alias("_known"))
    unknown = ids.filter(F.col("_account").isNotNull()).join(known, F.col("_account") == F.col("_known"), "left_anti")
    return unknown.groupBy(F.col("TransactionID").alias("_id")).agg(F.collect_set("_account").alias("_unknown"))


def flag_transactions(
    tx: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, lines: DataFrame | None = None
) -> DataFrame:
    """Future, self-transfer and orphan flags plus calendar features of typed rows.

    Accounts are looked up by ids alone, and what is unknown comes back by ``TransactionID``. Rows that
    are already dealt by it, as after the choice of first lines, are not shuffled again for either account.
    ``lines`` are the lines that ``tx`` was chosen from, which saves choosing them twice.
    """
    tx = tx.withColumns(
        {
            "is_future_date": F.coalesce(F.col("TransactionDate") > _as_of_lit(as_of), F.lit(False)),
            "is_self_transfer": F.coalesce(
                F.col("AccountOriginID") == F.col("AccountDestinationID"), F.lit(False)
            ),
        }
    )
    unknown = unknown_accounts(tx if lines is None else lines, accounts)
    tx = tx.join(unknown, F.col("TransactionID") == F.col("_id"), "left")
    for account, flag in (("AccountOriginID", "origin_orphan"), ("AccountDestinationID", "destination_orphan")):
        missing = F.coalesce(F.array_contains("_unknown", F.col(account)), F.lit(False))
        tx = tx.withColumn(flag, F.col(account).isNull() | missing)
    return time_features(tx).select(*CLEAN_TRANSACTION_COLUMNS)


def clean_transactions(raw: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Parse, keep the first line per ``TransactionID``, flag and add calendar features.

    Undated, future, negative and orphan rows are all kept.
    """
    # Deduplicate on the raw lines first: the parsing then runs once per kept
    # row, spread over the shuffle partitions rather than the scan splits.
    first = keep_first(raw, ["TransactionID"], ["SourceLine"])
    return flag_transactions(parse_transactions(first), accounts, as_of, lines=raw)


def ingest_transactions_typed(raw: DataFrame) -> DataFrame:
    """Typed read of every raw transaction row with parse-failure flags; nothing dropped.

    A flag is set when the raw text is present (not a missing token) but does
    not parse.
    """
    typed = _typed_transaction_columns(raw)
    return raw.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in TRANSACTION_COLUMNS],
        (~is_missing_token(raw["Amount"]) & typed["Amount"].isNull()).alias("amount_invalid"),
        (~is_missing_token(raw["TransactionDate"]) & typed["TransactionDate"].isNull()).alias("date_invalid"),
    )


def invalid_value_counts(typed: DataFrame) -> DataFrame:
    """Side report of an ingest: rows, invalid amounts and invalid dates."""
    return typed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("amount_invalid").alias("invalid_amounts"),
        F.count_if("date_invalid").alias("invalid_dates"),
    )


DATE_SOURCES = (
    ("customers", "DateOfBirth"),
    ("accounts", "OpeningDate"),
    ("loans", "StartDate"),
    ("loans", "EstimatedEndDate"),
    ("bank_transactions", "TransactionDate"),
)

NUMBER_SOURCES = (
    ("accounts", "Balance", MONEY_TYPE),
    ("loans", "PrincipalAmount", MONEY_TYPE),
    ("loans", "InterestRate", RATE_TYPE),
    ("bank_transactions", "Amount", MONEY_TYPE),
)


def _distinct_texts(raw: RawTables, table: str, column: str) -> DataFrame:
    return (
        raw[table]
        .select(F.lit(f"{table}.{column}").alias("source"), F.col(column).alias("raw_text"))
        .filter(F.col("raw_text").isNotNull())
        .dropDuplicates(["source", "raw_text"])
    )


def date_parse_audit(raw: RawTables) -> DataFrame:
    """Every distinct raw date text per source column, with its parsed value."""
    parts = [
        _distinct_texts(raw, t, c).withColumn("parsed", parse_mixed_dates("raw_text"))
        for t, c in DATE_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amount_parse_audit(raw: RawTables) -> DataFrame:
    """Every distinct raw money or rate text per source column, with its value."""
    parts = [
        _distinct_texts(raw, t, c).withColumn(
            "value", parse_number("raw_text", dtype).try_cast("decimal(18,6)")
        )
        for t, c, dtype in NUMBER_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class CleanTables:
    """The cleaned tables of one raw data set, built lazily and shared within a plan.

    ``materialize``, when given, is applied to the cleaned accounts and
    transactions: both feed several branches of the scoring and reporting
    plans, and column pruning gives each branch a differently projected scan,
    so without a materialised copy every branch would repeat the
    deduplication shuffle. Pass e.g. ``lambda df: df.checkpoint()`` to write
    them once to the shared checkpoint folder.
    """

    raw: RawTables
    as_of: dt.datetime = DEFAULT_AS_OF
    materialize: Callable[[DataFrame], DataFrame] | None = None
    _built: dict[str, DataFrame] = field(default_factory=dict)

    def _shared(self, name: str, build) -> DataFrame:
        if self.materialize is None:
            return self._get(name, build)
        return self._get(f"shared_{name}", lambda: self.materialize(self._get(name, build)))

    def _get(self, name, build):
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def branches(self) -> DataFrame:
        return self._get("branches", lambda: clean_branches(self.raw.branches))

    @property
    def addresses(self) -> DataFrame:
        return self._get("addresses", lambda: clean_addresses(self.raw.addresses))

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: clean_customers(self.raw.customers, self.as_of))

    def _build_accounts(self) -> DataFrame:
        return clean_accounts(self.raw.accounts, self.customers, self.as_of)

    def _build_transactions(self) -> DataFrame:
        return clean_transactions(self.raw.bank_transactions, self.shared_accounts, self.as_of)

    @property
    def accounts(self) -> DataFrame:
        return self._get("accounts", self._build_accounts)

    @property
    def shared_accounts(self) -> DataFrame:
        """Cleaned accounts, materialised when the plan reads them in several branches."""
        return self._shared("accounts", self._build_accounts)

    @property
    def loans(self) -> DataFrame:
        return self._get("loans", lambda: clean_loans(self.raw.loans, self.accounts))

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", self._build_transactions)

    @property
    def shared_transactions(self) -> DataFrame:
        """Cleaned transactions, materialised when the plan reads them in several branches."""
        return self._shared("transactions", self._build_transactions)

    def lookup(self, name: str) -> DataFrame:
        """Lookup tables pass through unchanged."""
        return self.raw[name]
