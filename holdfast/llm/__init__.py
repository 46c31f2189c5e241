"""Corpus jobs for language-model training data: filters, deduplication,
scoring, search, archives and mixing."""
