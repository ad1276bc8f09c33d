"""Declared schemas of the landed inputs.

Readers always apply these instead of inferring, so a bad file fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNT_EXTRACTS = StructType(
    [
        StructField("account_id", LongType()),
        StructField("extracted_at", TimestampNTZType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("tier", StringType()),
        StructField("country_code", StringType()),
        StructField("balance", DecimalType(18, 2)),
        StructField("signup_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("referral_code", StringType()),
        StructField("notes", StringType()),
    ]
)

# The source accounts table gained columns over time; a dump taken before a
# column existed does not carry it.  Column name -> first dump that has it.
ACCOUNT_COLUMNS_ADDED = {"referral_code": dt.datetime(2026, 3, 20, 2, 0)}

LEDGER_ENTRIES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("account_id", LongType()),
        StructField("entry_ts", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("load_date", StringType()),
        StructField("kind", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("memo", StringType()),
        StructField("attrs", StringType()),
    ]
)

FX_RATES = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate_date", DateType()),
        StructField("usd_per_unit", DecimalType(18, 8)),
        StructField("provider", StringType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

SEED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

DECLARED = {
    "account_extracts": ACCOUNT_EXTRACTS,
    "ledger_entries": LEDGER_ENTRIES,
    "ledger_corrections": LEDGER_ENTRIES,
    "fx_rates": FX_RATES,
    "seed_lines": SEED_LINES,
    "partner_rate_lines": SEED_LINES,
}

# Accepted code sets of the ledger feed, exactly as the feed should write them.
LEDGER_KINDS = ("charge", "refund", "fee", "payout", "adjustment")
LEDGER_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "BRL", "INR", "MXN", "NGN")
LEDGER_STATUSES = ("pending", "settled", "reversed")
