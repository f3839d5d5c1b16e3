"""Operators for preparing training corpora: deduplication, tokenization, quality and contamination."""
