"""DataFrame operators: ledger transforms, reports, audits and statements."""
