"""Declared schemas of the raw banking extracts.

Keys are ``bigint``; money, rates and dates arrive as raw text and are parsed
by the cleaning jobs. Every non-lookup table carries ``SourceLine``, the
line's position in the delivered extract (lower came first).
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, str]) -> StructType:
    types = {"long": LongType(), "string": StringType()}
    return StructType([StructField(name, types[t], True) for name, t in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "customer_types": _schema(("CustomerTypeID", "long"), ("TypeName", "string")),
    "account_types": _schema(("AccountTypeID", "long"), ("TypeName", "string")),
    "account_statuses": _schema(("AccountStatusID", "long"), ("StatusName", "string")),
    "loan_statuses": _schema(("LoanStatusID", "long"), ("StatusName", "string")),
    "transaction_types": _schema(("TransactionTypeID", "long"), ("TypeName", "string")),
    "addresses": _schema(
        ("AddressID", "long"), ("Street", "string"), ("City", "string"),
        ("Country", "string"), ("SourceLine", "long"),
    ),
    "branches": _schema(("BranchID", "long"), ("BranchName", "string"), ("AddressID", "long")),
    "customers": _schema(
        ("CustomerID", "long"), ("FirstName", "string"), ("LastName", "string"),
        ("DateOfBirth", "string"), ("AddressID", "long"), ("CustomerTypeID", "long"),
        ("SourceLine", "long"),
    ),
    "accounts": _schema(
        ("AccountID", "long"), ("CustomerID", "long"), ("AccountTypeID", "long"),
        ("AccountStatusID", "long"), ("Balance", "string"), ("OpeningDate", "string"),
        ("SourceLine", "long"),
    ),
    "loans": _schema(
        ("LoanID", "long"), ("AccountID", "long"), ("LoanStatusID", "long"),
        ("PrincipalAmount", "string"), ("InterestRate", "string"), ("StartDate", "string"),
        ("EstimatedEndDate", "string"), ("SourceLine", "long"),
    ),
    "bank_transactions": _schema(
        ("TransactionID", "long"), ("AccountOriginID", "long"),
        ("AccountDestinationID", "long"), ("TransactionTypeID", "long"),
        ("Amount", "string"), ("TransactionDate", "string"), ("BranchID", "long"),
        ("Description", "string"), ("SourceLine", "long"),
    ),
    "account_changes": _schema(
        ("ChangeID", "long"), ("AccountID", "long"), ("AccountStatusID", "long"),
        ("Balance", "string"), ("ChangedAt", "string"), ("SourceLine", "long"),
    ),
}

LOOKUP_TABLES = (
    "customer_types", "account_types", "account_statuses", "loan_statuses", "transaction_types",
)

# The extracts that are cleaned, profiled and refreshed together; the log of account changes stands apart.
RAW_TABLES = tuple(name for name in RAW_SCHEMAS if name != "account_changes")
