"""Structured Streaming versions of the merge, the running counts and the line parser."""
