"""Structured Streaming jobs that clean and count arriving log files, restartable from checkpoints."""
