"""Structured Streaming jobs that update tables incrementally as files land.

Data can arrive years late and must never be dropped, so no watermark could safely evict state.
Jobs with unbounded state therefore keep it in Parquet tables rather than in the executors' state
store. Each micro-batch reads and rewrites only the affected date partitions.
"""
