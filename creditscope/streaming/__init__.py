"""Structured Streaming jobs that keep running totals current as deliveries arrive."""
