"""Preparing text corpora for language-model training: filters, deduplication, audits and mixing."""
