"""Structured Streaming jobs that keep per-session results current as events arrive."""
