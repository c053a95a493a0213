"""Structured Streaming jobs over the event log.

No job sets a watermark, because events can arrive weeks late and must not be dropped. Each job applies its
micro-batches to stored tables idempotently, so a restarted stream neither loses nor duplicates data.
"""
