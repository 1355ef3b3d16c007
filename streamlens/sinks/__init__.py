"""Replay-safe sinks: every micro-batch writes its own partition, overwritten on retry."""
