"""Structured Streaming jobs.

Each function takes a streaming DataFrame, an output path and a checkpoint path, and returns an
unstarted :class:`~tokentrail.streaming.job.StreamJob`. Recreating a job with the same paths
resumes it from its checkpoint without data loss or duplicates. Late data is always included
unless the job is configured with a watermark.
"""
