"""Operators for preparing text corpora: filtering, deduplication, language
and toxicity scoring, mixing and tokenization of a ``documents`` table."""
