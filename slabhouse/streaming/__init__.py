"""Structured Streaming versions of the loads, for file-based sources.

Corrections must be applied however late they arrive, so no watermark could safely evict state. To avoid
unbounded state store growth, these streams keep their state in warehouse tables, and each micro-batch
reads only the affected partitions. Batch writes are idempotent, which turns the at-least-once
guarantee of Spark's `foreachBatch` into exactly-once results.
"""
