"""Preparation of text corpora for language-model training: one operator per module, ready-to-run jobs in ``jobs``."""
