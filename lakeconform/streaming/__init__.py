"""Structured Streaming versions of the loads and summaries.

Events can arrive weeks late or be superseded by a higher-ranked duplicate at any time, so no watermark could safely
evict state. State is stored in tables instead, and every sink handles replayed micro-batches idempotently.
"""
