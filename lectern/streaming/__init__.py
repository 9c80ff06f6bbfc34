"""Marts and lists updated incrementally with Structured Streaming.

CRM rows can arrive months late and must still be counted, so no watermark could safely evict state. State
is therefore stored in warehouse tables instead of on the executors, and committed atomically with the results.
"""
