"""Structured Streaming jobs over landed export lines.

Lines stream in from the landing tables. A line replaces the stored version of its resource only if it landed
later, so re-sent and out-of-order lines never count twice, and a replayed micro-batch changes nothing.
"""
