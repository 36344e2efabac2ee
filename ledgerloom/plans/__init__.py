"""Multi-step jobs that load, post, merge and publish ledger tables."""
