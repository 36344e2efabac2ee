"""Declared schemas of the ledger tables.

Every reader applies one of these instead of inferring types, so a file whose
columns drift fails loudly or reads as null rather than silently changing type.
Money is ``decimal(18,2)`` everywhere: distributed sums of decimals do not
depend on the order in which partitions are combined, which sums of doubles do.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER_ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("account_code", StringType()),
    ("account_name", StringType()),
    ("account_type", StringType()),
    ("category", StringType()),
)

POSTING_RULES = _schema(
    ("rule_no", IntegerType()),
    ("driver", StringType()),
    ("account_code", StringType()),
    ("txn_type", StringType()),
    ("day_offset", IntegerType()),
    ("voucher_type", StringType()),
    ("description", StringType()),
)

BOOKS = _schema(
    ("book_id", LongType()),
    ("book_code", StringType()),
    ("book_name", StringType()),
    ("currency", StringType()),
    ("fy_start_month", IntegerType()),
    ("opening_balance", MONEY),
    ("created_at", TimestampNTZType()),
)

JOURNAL_LINES = _schema(
    ("txn_id", LongType()),
    ("revision", IntegerType()),
    ("book_id", LongType()),
    ("voucher_no", StringType()),
    ("txn_date", DateType()),
    ("month", StringType()),
    ("year", IntegerType()),
    ("account_code", StringType()),
    ("account_name", StringType()),
    ("txn_type", StringType()),
    ("debit", MONEY),
    ("credit", MONEY),
    ("description", StringType()),
    ("voucher_type", StringType()),
    ("posted_at", TimestampNTZType()),
)

PERIOD_DRIVERS = _schema(
    ("book_id", LongType()),
    ("period", DateType()),
    ("sales", MONEY),
    ("service", MONEY),
    ("cogs", MONEY),
    ("salaries", MONEY),
    ("rent", MONEY),
    ("marketing", MONEY),
    ("depreciation", MONEY),
    ("interest", MONEY),
    ("misc", MONEY),
    ("loaded_at", TimestampNTZType()),
)

PERIOD_SUMMARIES = _schema(
    ("summary_id", LongType()),
    ("book_id", LongType()),
    ("month", StringType()),
    ("year", IntegerType()),
    ("total_debit", MONEY),
    ("total_credit", MONEY),
    ("closing_balance", MONEY),
    ("net_profit_loss", MONEY),
    ("exported_at", TimestampNTZType()),
)

STATEMENT_FILES = _schema(
    ("path", StringType()),
    ("modified_at", TimestampNTZType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

VOUCHER_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("book_id", LongType()),
    ("voucher_no", StringType()),
    ("voucher_type", StringType()),
    ("voucher_date", StringType()),
    ("account_code", StringType()),
    ("debit", MONEY),
    ("credit", MONEY),
    ("exported_at", TimestampNTZType()),
)

FX_RATES = _schema(
    ("rate_id", LongType()),
    ("currency", StringType()),
    ("period", DateType()),
    ("rate", DecimalType(18, 6)),
    ("published_at", TimestampNTZType()),
)

TABLES = {
    "ledger_accounts": LEDGER_ACCOUNTS,
    "posting_rules": POSTING_RULES,
    "books": BOOKS,
    "journal_lines": JOURNAL_LINES,
    "period_drivers": PERIOD_DRIVERS,
    "period_summaries": PERIOD_SUMMARIES,
    "statement_files": STATEMENT_FILES,
    "voucher_entries": VOUCHER_ENTRIES,
    "fx_rates": FX_RATES,
}

# The nine planning drivers a period_drivers row carries, in table order.
BASE_DRIVERS = (
    "sales", "service", "cogs", "salaries", "rent",
    "marketing", "depreciation", "interest", "misc",
)

# Columns of a parsed statement row.
STATEMENT_ROW = _schema(
    ("path", StringType()),
    ("period_no", IntegerType()),
    ("month", StringType()),
    ("debit_amount", MONEY),
    ("credit_amount", MONEY),
    ("closing_balance", MONEY),
)
