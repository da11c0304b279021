"""Structured Streaming jobs that keep stored tables up to date.

Data can arrive arbitrarily late, so no stream uses a watermark. Each converges to the result of its
batch counterpart regardless of duplicates, arrival order, batch boundaries and restarts.
"""
