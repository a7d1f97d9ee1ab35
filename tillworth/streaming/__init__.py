"""Streaming jobs that incrementally update stored tables as purchase lines arrive."""
