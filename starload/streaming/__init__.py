"""Structured Streaming versions of the load jobs, which track progress with checkpoints instead of the watermark."""
