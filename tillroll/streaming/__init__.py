"""Structured Streaming jobs over the arriving sales feed."""
