"""Structured Streaming jobs over arriving scores and logits."""
