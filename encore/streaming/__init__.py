"""Structured Streaming: dropped export files merged into the store, results kept current."""
