"""Batch jobs that write tables and report a run summary.

Concurrent writes to a table are not supported. All jobs except plain appends are safe to rerun
after an interruption.
"""
