"""Structured Streaming jobs that keep stored tables current as log rows arrive."""
