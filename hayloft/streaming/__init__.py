"""Structured Streaming jobs that update tables incrementally as rows arrive.

None of them uses a watermark: like the batch loads, they accept arbitrarily late data.
"""
