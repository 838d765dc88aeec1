"""Structured Streaming jobs that incrementally update signals, scores and alerts.

Till lines can arrive weeks late and must still be counted, so watermarks cannot be used to evict
state. The jobs persist state in Parquet tables instead of the state store. Each micro-batch appends
its changes to keyed tables and rewrites only the affected periods of aggregate tables.
"""
