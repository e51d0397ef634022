"""Tables maintained incrementally with Structured Streaming.

Rows may be duplicated or arrive days apart, so no watermark could safely evict state from a state
store. State is kept in Parquet tables instead, which each micro-batch updates idempotently.
"""
