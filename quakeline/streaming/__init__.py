"""Structured Streaming jobs that keep raw, operational and mart layers current."""
