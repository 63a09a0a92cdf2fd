"""Structured Streaming jobs that process available data and resume from a checkpoint on restart."""
