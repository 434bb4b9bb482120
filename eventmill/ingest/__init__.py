"""Ingestion of raw messages into silver: decoding, contract validation, merging and audits."""
