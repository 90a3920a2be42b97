"""Incremental maintenance of the cleaned transactions table.

A batch of raw transaction lines is cleaned exactly as the full cleaning job
does (parse, first line per ``TransactionID``, flags against the cleaned
accounts, calendar features) and merged into the stored table by key; for
every ``TransactionID`` the line with the lowest ``SourceLine`` over all
batches wins. The result equals cleaning the whole table at once, whatever
the split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.keys import keep_first
from ledgerlens.plans.cleaning import DEFAULT_AS_OF, flag_transactions, parse_transactions
from ledgerlens.sources.keyed_store import KeyedStore


def cleaned_transactions_store(spark: SparkSession, path: str, buckets: int = 16) -> KeyedStore:
    return KeyedStore(spark, path, key="TransactionID", order_by=["SourceLine"], buckets=buckets)


def clean_batch(raw_batch: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clean one batch of raw lines, keeping its first line per ``TransactionID``."""
    first = keep_first(raw_batch, ["TransactionID"], ["SourceLine"])
    return flag_transactions(parse_transactions(first), accounts, as_of, lines=raw_batch)


def upsert_transactions(
    store: KeyedStore, raw_batch: DataFrame, accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> int:
    """Clean ``raw_batch`` and merge it into ``store``; returns the new version."""
    return store.merge(clean_batch(raw_batch, accounts, as_of))
