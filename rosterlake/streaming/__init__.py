"""Structured Streaming versions of the transform and of the feed monitors."""
