"""Batch jobs that write tables: loading, building the warehouse and publishing reports.

Every job is safe to rerun after an interruption. Each table is updated in a single atomic
write, and each step derives its remaining work from persisted state.
"""
