"""Incremental jobs on Structured Streaming that resume from their checkpoints."""
