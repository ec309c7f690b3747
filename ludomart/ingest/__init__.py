"""Ingestion of landed pages into keyed operational tables, and audits for diagnosing loads."""
