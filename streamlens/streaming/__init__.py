"""Structured Streaming jobs. Every job takes its source frame, output folders
and a checkpoint folder, and returns the started query."""
