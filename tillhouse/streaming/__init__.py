"""Structured Streaming jobs that keep warehouse tables up to date as input files arrive.

Each job processes the available input and stops; when rerun with the same warehouse, it resumes from
its checkpoint. No job sets a watermark, because corrections can arrive arbitrarily late and must still
be applied. Per-item, per-order and per-customer state would therefore never be evicted from Spark's
state store, so it is stored in tables instead.
"""
