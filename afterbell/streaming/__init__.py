"""Structured Streaming jobs that keep warehouse tables up to date as quotes arrive.

Corrections and backfills can arrive arbitrarily late, so no job sets a watermark by default.
Each job stores its checkpoint in the warehouse and writes idempotently, so replayed batches have no effect and
any job can be stopped and restarted at any time.
"""
