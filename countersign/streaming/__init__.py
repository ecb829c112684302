"""Structured Streaming jobs: live discovery, counters, metering and reconciliation."""
