"""Structured Streaming versions of the running audits and totals.

Each stream keeps its progress and aggregation state in a checkpoint folder
and writes every micro-batch's updated rows to a changelog table partitioned
by batch id. A replayed batch (after a stop or a lost executor) rewrites its
own partition, so output is exactly once; the current table is the latest
row per key.
"""
