"""Incremental jobs on Structured Streaming: click counts kept current, and
reviews scored as they arrive; both resume from their checkpoints."""
