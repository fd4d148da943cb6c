"""Structured Streaming jobs. Each takes streaming DataFrames and returns its running queries."""
