"""Load a double-entry voucher export: sound vouchers into a ledger table, faulty ones aside, whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.vouchers import accepted_entries, checked_entries, rejected_entries
from ledgerloom.sinks.tables import materialize, write_table


def load_vouchers(entries: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/ledger`` and ``out_dir/rejected``; return the ledger read back."""
    checked = materialize(checked_entries(entries, accounts), f"{out_dir}/checked")
    write_table(rejected_entries(checked), f"{out_dir}/rejected")
    return materialize(accepted_entries(checked), f"{out_dir}/ledger")
