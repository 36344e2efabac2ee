"""Readers for the ledger tables and the raw XML statement files."""
