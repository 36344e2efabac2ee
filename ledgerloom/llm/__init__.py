"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, redaction, sharding, tokenization, scoring and search."""
