"""Structured Streaming loads: arriving raw rows kept current in the cleaned layer."""
from goldleaf.streaming.customers import customer_upsert_stream

__all__ = ["customer_upsert_stream"]
