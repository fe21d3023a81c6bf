"""Structured Streaming jobs over landed response files and the lake."""
