"""Structured Streaming jobs over the invoice and survey feeds."""
