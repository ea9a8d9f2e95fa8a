"""Structured Streaming jobs that incrementally update a store as new data arrives."""
