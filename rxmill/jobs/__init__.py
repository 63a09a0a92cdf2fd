"""Idempotent batch jobs that write their output and report run metrics."""
