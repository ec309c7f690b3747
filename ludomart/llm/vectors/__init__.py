"""Operators on embeddings: exact top-k search and near-duplicate detection."""
